"""Ranked lexical search of many queries over all documents, by classes of equal bags.

Only terms that some query holds can score, so a document is reduced to how often it has each
of them. Documents that agree in these frequencies and in their length factor get the same
score for every query. They form one class, found by hash and confirmed by comparing the
frequencies themselves. Each class is scored once, and the best classes give their documents
back in order of id. Passages that many documents share cost no more than one document does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolog.llm.texts import map_texts, saved
from aerolog.sources.tables import read_table

RANKED = 10

# How much a document's length counts against it, in percent.
LENGTH_PERCENT = 75

# Distinct terms of the queries that are answered in one pass over the documents. All queries
# of most tables fit; more take further passes.
TERMS_AT_ONCE = 1_000_000

# Classes and queries whose scores a task holds at once.
CLASSES_AT_ONCE = 1024
ITEMS_AT_ONCE = 1024

# ASCII letters (in lower case) and digits make terms, as do all bytes of other characters.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

RESULT = "item_id long, rank int, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order; none for null."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


class Queries:
    """Some queries, their vocabulary, and which queries hold each of its terms."""

    def __init__(self) -> None:
        self.ids: list[int | None] = []
        self.vocabulary: dict[bytes, int] = {}
        self.held: list[tuple[int, int]] = []

    def add(self, item_id: int | None, words: list[bytes]) -> None:
        number = self.vocabulary.setdefault
        self.held += [(number(word, len(self.vocabulary)), len(self.ids)) for word in words]
        self.ids.append(item_id)

    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries by term and how often each holds it; the third array says where a term's begin."""
        pairs, times = np.unique(np.array(self.held, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        return pairs[:, 1], times, np.searchsorted(pairs[:, 0], np.arange(len(self.vocabulary) + 1))


def _blocks(items: DataFrame, id_col: str, text: str) -> Iterator[Queries]:
    """The distinct queries that have terms, as many at once as the vocabulary allows."""
    now = Queries()
    for item_id, whole in items.select(F.col(id_col).cast("long"), F.col(text).cast("string")).distinct().toLocalIterator():
        if words := terms(whole):
            now.add(item_id, words)
        if len(now.vocabulary) >= TERMS_AT_ONCE:
            yield now
            now = Queries()
    if now.ids:
        yield now


def _bags(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text: str) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and the ``bag``: for each term of the vocabulary
    that the text has, its number in the upper and its frequency in the lower 32 bits."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        number = shared.value.get

        def bag(words: list[bytes]) -> np.ndarray:
            known = np.array([i for i in map(number, words) if i is not None], np.int64)
            found, times = np.unique(known, return_counts=True)
            return found << 32 | times

        def of_texts(texts):
            words = [terms(t) for t in texts]
            return {"n": list(map(len, words)), "bag": list(map(bag, words))}
        return of_texts

    return map_texts(docs.withColumn(id_col, F.col(id_col).cast("long")), make, "n long, bag array<long>", text, (id_col,)
                     ).withColumnRenamed(id_col, "doc_id")


def _classes(bags: DataFrame, count: int, total: int, most: int) -> DataFrame:
    """``m, bag`` of every class of documents that score alike, and the first ``most`` of its
    ``members`` by id; later ones can't be among the first of any ranking."""
    of_length = (100 - LENGTH_PERCENT + F.expr(f"({LENGTH_PERCENT}L * n * {count}L) div {total}L")).alias("m")
    rows = bags.where((F.size("bag") > 0) & F.col("doc_id").isNotNull()).select("doc_id", of_length, "bag")
    alike = ("mark", "m", "bag")
    first = Window.partitionBy(*alike).orderBy("doc_id")
    return (rows.withColumn("mark", F.xxhash64("m", "bag")).withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= most).groupBy(*alike).agg(F.array_sort(F.collect_list("doc_id")).alias("members"))
            .select("m", "bag", "members"))


class Ranking:
    """The best classes of each query among those scored so far."""

    def __init__(self, weights: np.ndarray, lists: tuple, n_items: int, most: int):
        self.weights, self.lists, self.n_items, self.most = weights, lists, n_items, most
        self.least = np.ones(n_items, np.int64)
        self.item, self.score, self.first, self.members = (np.empty(0, t) for t in ("i8", "i8", "i8", object))

    def _scores(self, m: np.ndarray, rows: np.ndarray, bags: np.ndarray, low: int, high: int) -> np.ndarray:
        """Scores of classes (rows) for the queries from ``low`` to ``high`` (columns)."""
        items, times, starts = self.lists
        term, tf = bags >> 32, bags & 0xFFFFFFFF
        part = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[rows]))
        order = np.argsort(term, kind="stable")
        rows, part = rows[order], part[order]
        found, at = np.unique(term[order], return_index=True)
        scores = np.zeros((len(m), high - low), np.int64)
        for t, begin, end in zip(found, at, [*at[1:], len(order)], strict=True):
            held = slice(*(starts[t] + np.searchsorted(items[starts[t]:starts[t + 1]], (low, high))))
            if held.start < held.stop:
                scores[rows[begin:end, None], items[held] - low] += part[begin:end, None] * times[held]
        return scores

    def add(self, m: np.ndarray, rows: np.ndarray, bags: np.ndarray, members: np.ndarray) -> None:
        first = np.array([ids[0] for ids in members], np.int64)
        for low in range(0, self.n_items, ITEMS_AT_ONCE):
            high = min(low + ITEMS_AT_ONCE, self.n_items)
            scores = self._scores(m, rows, bags, low, high)
            least = self.least[low:high]
            if len(m) > self.most:
                least = np.maximum(least, np.partition(scores, -self.most, axis=0)[-self.most])
            row, item = np.nonzero(scores >= least)
            self._keep(item + low, scores[row, item], first[row], members[row])

    def _keep(self, item: np.ndarray, score: np.ndarray, first: np.ndarray, members: np.ndarray) -> None:
        """Merge newly scored classes and keep each query's best."""
        item, score, first, members = (np.concatenate(pair) for pair in (
            (self.item, item), (self.score, score), (self.first, first), (self.members, members)))
        order = np.lexsort((first, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[place < self.most]
        last = order[place == self.most - 1]
        self.item, self.score, self.first, self.members = item[place < self.most], score[kept], first[kept], members[kept]
        self.least[item[place == self.most - 1]] = score[last]


def _rank(classes: DataFrame, queries: Queries, weights: np.ndarray, most: int) -> DataFrame:
    """``RESULT`` rows from classes: the best of each task, then the best of all, then their members."""
    shared = classes.sparkSession.sparkContext.broadcast((queries.ids, weights, queries.lists()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, w, lists = shared.value
        best = Ranking(w, lists, len(ids), most)
        for batch in batches:
            for at in range(0, batch.num_rows, CLASSES_AT_ONCE):
                m, bags, members = batch.slice(at, CLASSES_AT_ONCE).columns
                sizes = bags.value_lengths().to_numpy()
                own = np.empty(len(m), object)
                own[:] = members.to_pylist()
                best.add(m.to_numpy(), np.repeat(np.arange(len(m)), sizes), bags.flatten().to_numpy(), own)
        yield pa.RecordBatch.from_pydict({
            "item": pa.array(best.item, pa.int64()), "item_id": pa.array([ids[i] for i in best.item], pa.int64()),
            "score": pa.array(best.score, pa.int64()), "members": pa.array(list(best.members), pa.list_(pa.int64()))})

    found = classes.mapInArrow(run, "item long, item_id long, score long, members array<long>")
    of_item = Window.partitionBy("item")
    return (found.withColumn("place", F.row_number().over(of_item.orderBy(F.desc("score"), F.col("members")[0])))
            .where(F.col("place") <= most).select("item", "item_id", "score", F.explode("members").alias("doc_id"))
            .withColumn("rank", F.row_number().over(of_item.orderBy(F.desc("score"), "doc_id")))
            .where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, text: str = "text", id_col: str = "doc_id", item_id: str = "item_id",
           item_text: str = "text", most: int = RANKED) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` documents that score highest for each query.

    A document scores for each term of the query, repeats included, by the term's rarity and
    by its frequency in the document, less in long documents. Documents that score 0 are left
    out; equal scores rank by ascending id. Null and empty texts have no terms. Repeated
    documents are ranked each by itself; ones without an id count in the statistics but are
    no results. A query that repeats is answered once, different texts under one id each by
    itself. Empty tables give no rows; other columns aren't read.
    """
    found = None
    for queries in _blocks(items, item_id, item_text):
        bags = saved(_bags(docs, queries.vocabulary, id_col, text), "bags")
        count, total = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not count:
            break
        holders = np.zeros(len(queries.vocabulary), np.int64)
        for term, n in bags.select(F.explode("bag").alias("b")).groupBy(F.shiftright("b", 32)).count().collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
        ranked = saved(_rank(_classes(bags, count, total, most), queries, weights, most), "ranked")
        found = ranked if found is None else found.union(ranked)
    return docs.sparkSession.createDataFrame([], RESULT) if found is None else found


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item, to look for what resembles it."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
