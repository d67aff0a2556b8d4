"""Whole shingle sets of texts, and exact links between sets that are similar enough.

Operators that find candidates in different ways confirm them here. A node is a distinct
set, named by its hash; its ``classes`` row says which document to take the set from. Texts are
shuffled, and their sets made where they are compared, since a set is several times as large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.texts import ROWS_AT_ONCE, likely_in, map_texts, saved

# Members of a group on either side of a block.
BLOCK = 256

MAX_WORDS = 500_000

# Places on which the shingles of a set are counted as odd or even.
PARITY_BITS = 1024


class Shingler:
    """Distinct shingles of ``size`` words as sorted 64-bit hashes."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.known: dict[bytes, int] = {}

    def shingles(self, text: str | None) -> np.ndarray:
        """The whole text's set: A-Z in lower case, words split at ASCII white space. Fewer
        words than a shingle's are one shingle; no words give an empty set."""
        words = (text or "").encode("utf-8").lower().split()
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        numbers = np.array([known[w] for w in words], np.uint64)
        size = min(self.size, len(words))
        if not size:
            return numbers
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ numbers[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique((mixed * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64))


def node_of(shingles: np.ndarray) -> int:
    """The hash that names a set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def parity_of(shingles: np.ndarray) -> list[int]:
    """Which of ``PARITY_BITS`` places an odd number of the set's shingles fall on, 64 in each number."""
    places = (shingles.view(np.uint64) % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=PARITY_BITS) & 1).astype(np.uint8)).view(np.int64).tolist()


def possible_pairs(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` that may share ``similar`` percent of their shingles, told without their texts.

    ``sets`` has each ``node`` with its size ``n`` and ``parity``. A shingle that only one set
    holds changes one place, so two sets differ in at least as many shingles as places.
    """
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    its = saved(likely_in(sets.select("node", "n", "parity"), nodes, "node").dropDuplicates(["node"]), "parities")
    side = lambda name: its.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("parity").alias(f"parity_{name}"))
    places = F.aggregate(F.zip_with("parity_a", "parity_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(places * (100 + similar) <= (F.col("n_a") + F.col("n_b")) * (100 - similar)).select("a", "b"))


def sizes_fit(a: Column, b: Column, similar: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * similar


def whole_texts(nodes: DataFrame, classes: DataFrame, docs: DataFrame, text: str, id_col: str, words: int) -> DataFrame:
    """``node`` and the ``text`` of a document that has its set, for the distinct ``nodes``."""
    wanted = saved(nodes.distinct().join(classes.select("node", "id"), "node"), "wanted")
    texts = likely_in(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), wanted, "id").join(wanted, "id")

    def make():
        shingler = Shingler(words)
        return lambda texts: {"is": [node_of(shingler.shingles(t)) for t in texts], "text": texts}

    # An id may stand on several rows; only a row that has the class's set counts.
    return saved(map_texts(texts, make, "is long, text string", "text", ("node",))
                 .where("is = node").dropDuplicates(["node"]).select("node", "text"), "whole-texts")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similar: int, words: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose ``texts`` share ``similar`` percent of their shingles."""
    both = (pairs.select("a", "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, last, its = Shingler(words), None, None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, found = batch.slice(at, ROWS_AT_ONCE), []
                for b, text_a, text_b in zip(*(part.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                    if b != last:  # pairs with the same b mostly follow each other
                        last, its = b, shingler.shingles(text_b)
                    other = shingler.shingles(text_a)
                    common = len(np.intersect1d(other, its, assume_unique=True))
                    found.append(common * 100 >= (len(other) + len(its) - common) * similar)
                yield part.select([0, 1]).filter(pa.array(found, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _links_in_block(block: pd.DataFrame, percent: int, words: int) -> pd.DataFrame:
    """Links between the ``asking`` rows of a block and the others, as many as join components."""
    block = block.assign(set=list(map(Shingler(words).shingles, block["text"])))
    asking, others = block[block["asking"]], block[~block["asking"]]
    found, joined = [], {}

    def root(component):
        while component in joined:
            component = joined[component]
        return component

    if len(asking) and len(others):
        sizes = asking["set"].map(len).to_numpy()
        values = np.concatenate(asking["set"].to_list())
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(asking)), sizes)[order]
        nodes, components_of = asking["node"].to_list(), asking["component"].to_numpy()
        for node, component, its in zip(others["node"], others["component"], others["set"]):
            start, end = np.searchsorted(values, its, "left"), np.searchsorted(values, its, "right")
            held = end - start
            places = np.repeat(end - np.cumsum(held), held) + np.arange(held.sum())
            common = np.bincount(owners[places], minlength=len(asking))
            similar = common * 100 >= (sizes + len(its) - common) * percent
            for k in np.flatnonzero(similar & (components_of != component)):
                one, other = root(components_of[k]), root(component)
                if one != other:
                    joined[one] = other
                    found.append((nodes[k], node))
    return pd.DataFrame(found, columns=["a", "b"])


def remaining_links(long: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame, text: str, id_col: str,
                    similar: int, words: int) -> DataFrame:
    """Links within long lists that join different components of ``groups``.

    Of two such members at least one is outside the typical node's component. Those ask all
    members; both sides are dealt into blocks of bounded size.
    """
    of = lambda name, column: groups.select(F.col("node").alias(name), F.col("component").alias(column))
    members = (long.join(of("node", "component"), "node", "left").join(of("typical", "main"), "typical", "left")
               .select("typical", "node", F.coalesce("component", "node").alias("component"),
                       (F.coalesce("component", "node") != F.coalesce("main", "typical")).alias("outside")))
    members = saved(members, "members")
    blocks = members.groupBy("typical").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_others"), F.ceil(F.count_if("outside") / BLOCK).alias("n_asking")).where("n_asking > 0")
    members = members.join(blocks, "typical")
    texts = whole_texts(members.select("node"), classes, docs, text, id_col, words)
    dealt = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asking = members.where("outside").select("typical", "node", "component", F.lit(True).alias("asking"),
                                             dealt("n_asking").alias("i"), every("n_others").alias("j"))
    others = members.select("typical", "node", "component", F.lit(False).alias("asking"),
                            every("n_asking").alias("i"), dealt("n_others").alias("j"))
    return (asking.union(others).join(texts, "node").groupBy("typical", "i", "j")
            .applyInPandas(lambda block: _links_in_block(block, similar, words), "a long, b long"))
