"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch keeps its smallest values.
Inverted lists of retained values bring documents together, the sketch of a pair's union
estimates their similarity, and the full sets of the pairs that remain decide.

Equal sets are one class from the start, so copies cost nothing. A document stands only in
the lists of its rarest retained values, so many that two similar ones must meet in one;
passages that many documents share therefore make no lists of their own. In a short list
every pair is a candidate. In a long one, as a large group of near copies makes, all members
are compared with the most typical one. Those that this leaves outside its component are then
compared with all other members on full sets, in blocks, so no link is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.components import components
from aerolog.llm.shingle_sets import Shingler, node_of, remaining_links, similar_pairs, sizes_fit, whole_texts
from aerolog.llm.texts import map_texts, saved
from aerolog.sources.tables import read_table

SHINGLE_WORDS = 5

# Least percentage of shared shingles that links two texts, unless another is asked for.
SIMILAR_PERCENT = 80

# Values in a sketch.
RETAINED = 32

# How often a pair at the threshold may share too few values to be verified.
MISSED = 1 / 200_000

# Lists up to this length have all their pairs compared.
SHORT_LIST = 16


def least_estimate(similar: int) -> float:
    """The least estimate that is verified: pairs that share ``similar`` percent of their
    shingles fall below it less often than ``MISSED``."""
    chance, shared = similar / 100, 0
    below = (1 - chance) ** RETAINED
    while below < MISSED:
        shared += 1
        below += math.comb(RETAINED, shared) * chance ** shared * (1 - chance) ** (RETAINED - shared)
    return shared / RETAINED


def sketches(docs: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, the set's size ``n``, its hash ``node``, and its sketch."""
    def make():
        shingler = Shingler(SHINGLE_WORDS)

        def of_texts(texts):
            sets = [shingler.shingles(t) for t in texts]
            return {"n": list(map(len, sets)), "node": list(map(node_of, sets)), "sketch": [s[:RETAINED] for s in sets]}
        return of_texts

    return map_texts(docs, make, "n long, node long, sketch array<long>", text, keep)


def _rarest(classes: DataFrame, similar: int) -> DataFrame:
    """Per node its size ``n``, the ``shared`` values of its sketch, those of them that are
    ``listed``, and its ``weight``: how many nodes hold its values, all values added up."""
    values = classes.select("node", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    holders = values.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    nodes = values.join(holders, "value").groupBy("node", "n", "kept").agg(
        F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("by_rarity"), F.sum("holders").alias("weight"))
    # Values that nobody else holds are the rarest, and take their places in the prefix.
    listed = F.col("kept") - F.ceil(F.col("kept") * least_estimate(similar)) + 1 - (F.col("kept") - F.size("by_rarity"))
    return nodes.select("node", "n", "weight", F.col("by_rarity.value").alias("shared"),
                        F.slice("by_rarity.value", F.lit(1), F.greatest(listed, F.lit(0)).cast("int")).alias("listed"))


def _short_list_pairs(lists: DataFrame, similar: int) -> DataFrame:
    """All pairs ``a, b`` within short lists whose sizes fit."""
    return (lists.where(F.col("length").between(2, SHORT_LIST)).groupBy("value")
            .agg(F.collect_list(F.struct("node", "n")).alias("nodes"))
            .select("nodes", F.explode("nodes").alias("a"))
            .select("a", F.explode(F.filter("nodes", lambda b: (b["node"] > F.col("a.node")) & sizes_fit(b["n"], F.col("a.n"), similar))).alias("b"))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def _long_lists(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, n`` of the members of long lists, with the ``typical`` node of their list and its size.

    All nodes that hold a list's value stand for election, so the lists of one group of near
    copies choose the same one and count as one.
    """
    long = lists.where(F.col("length") > SHORT_LIST)
    chosen = (nodes.select("node", "n", "weight", F.explode("shared").alias("value"))
              .join(long.select("value").distinct(), "value").groupBy("value")
              .agg(F.max(F.struct("weight", "node", "n")).alias("most")))
    return long.join(chosen, "value").select(
        F.col("most.node").alias("typical"), F.col("most.n").alias("typical_n"), "node", "n").distinct()


def _similar(pairs: DataFrame, classes: DataFrame, docs: DataFrame, text: str, id_col: str, similar: int) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    side = lambda name: classes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                                       F.col("sketch").alias(f"sketch_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, RETAINED)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    near = saved(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(shared >= F.size(union) * least_estimate(similar)).select("a", "b", "n_a", "n_b"), "near-pairs")
    texts = whole_texts(near.select(F.col("a").alias("node")).union(near.select("b")), classes, docs, text, id_col, SHINGLE_WORDS)
    return similar_pairs(near, texts, similar, SHINGLE_WORDS)


def near_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                    similar: int = SIMILAR_PERCENT, keep: tuple[str, ...] = ()) -> DataFrame:
    """For every row its id, the ``keep`` columns, ``n_shingles``, its ``group``, and
    ``component_id``, the group's smallest id.

    A group is all that is reachable over links of similar texts. Texts are similar if they
    share ``similar`` percent of their shingles. Texts that are null, empty or without words
    are linked with nothing, and so are rows without an id; their group is null. Repeated
    rows stay repeated, in one group. Different texts under one id can be in different groups.
    """
    every = saved(sketches(docs, text, (id_col, *keep)).withColumnRenamed(id_col, "id"), "sketches")
    classes = saved(every.where("n > 0 and id is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "classes")
    nodes = saved(_rarest(classes, similar), "nodes")
    listed = nodes.select("node", "n", F.explode("listed").alias("value"))
    lists = listed.join(listed.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where("length > 1"), "value")
    long = saved(_long_lists(lists, nodes), "long-lists")
    with_typical = long.where((F.col("node") != F.col("typical")) & sizes_fit(F.col("n"), F.col("typical_n"), similar)).select(
        F.least("node", "typical").alias("a"), F.greatest("node", "typical").alias("b"))
    links = _similar(_short_list_pairs(lists, similar).union(with_typical).distinct(), classes, docs, text, id_col, similar)
    groups = components(links)
    more = saved(remaining_links(long, groups, classes, docs, text, id_col, similar, SHINGLE_WORDS), "remaining-links")
    if not more.isEmpty():
        groups = components(more.union(groups))
    groups = saved(groups, "groups")
    least = groups.join(classes.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("least"))
    placed = (every.join(classes.select("node", F.col("id").alias("own")), "node", "left")
              .join(groups.join(least, "component"), "node", "left"))
    linked = (F.col("n") > 0) & F.col("id").isNotNull()
    return placed.select(
        F.col("id").alias(id_col), *keep, F.col("n").alias("n_shingles"),
        F.when(linked, F.coalesce("component", "node")).alias("group"),
        F.when(linked, F.coalesce("least", "own")).otherwise(F.col("id")).alias("component_id"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85% shared shingles; one document of each group is ``kept``."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"), similar=85).drop("group")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
