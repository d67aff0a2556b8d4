"""Hard negatives for contrastive training, found with coordinate lists in length buckets.

For an anchor, a good negative has another label, yet scores nearly as high as a positive.
Scores are inner products, so a vector can reach a wanted score only if it is long enough and
points the right way. Vectors are dealt into buckets of similar length. A bucket asks for a
least cosine, which grows as lengths shrink; once it passes 1, all shorter vectors are out.
Two directions within that angle differ little in every coordinate, so each of the anchor's
largest coordinates allows a range of values. The ranges are looked up in sorted lists, and
only vectors within all of them are multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.texts import saved

POSITIVES = 5
NEGATIVES = 5

# A negative scores at least this share of its positive, in percent.
LEAST_PERCENT = 80

# Components are rounded down to whole numbers of this fraction.
STEPS = 256

# Coordinates of an anchor whose ranges are looked up.
FOCUS = 4

# A bucket ends where vectors are shorter than this share of its longest.
BUCKET_SPAN = 0.9
BUCKET_LEAST = 64

# Components of the vectors in one set of buckets, and of the anchors that are sent along.
COMPONENTS_AT_ONCE = 8_000_000
ANCHOR_COMPONENTS = 4_000_000

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate of their directions."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.longest = rows, lengths[0]
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Rows whose direction can have at least this ``cosine`` with the anchor's."""
        if cosine <= 0:
            return self.rows
        angle, own = np.arccos(min(cosine, 1.0)), np.arccos(direction[focus])
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle, 0)) + 1e-9
        starts = [np.searchsorted(self.sorted[:, f], a, "left") for f, a in zip(focus, low, strict=True)]
        ends = [np.searchsorted(self.sorted[:, f], b, "right") for f, b in zip(focus, high, strict=True)]
        shortest = int(np.argmin(np.subtract(ends, starts)))
        found = self.order[starts[shortest]:ends[shortest], focus[shortest]]
        values = self.units[found[:, None], focus]
        return self.rows[found[((values >= low) & (values <= high)).all(axis=1)]]


class Buckets:
    """All vectors of one table part and size, longest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        real = vectors.astype(np.float64)
        lengths = np.sqrt(np.einsum("ij,ij->i", real, real))
        order = np.argsort(-lengths, kind="stable")
        lengths, self.buckets, at = lengths[order], [], 0
        while at < len(order):
            end = max(np.searchsorted(-lengths, -BUCKET_SPAN * lengths[at], "right"), at + BUCKET_LEAST)
            self.buckets.append(Bucket(order[at:end], real[order[at:end]], lengths[at:end]))
            at = end

    def search(self, anchor: np.ndarray, usable: np.ndarray, least: float,
               take: Callable[[np.ndarray, np.ndarray], float]) -> None:
        """Hand ``take`` the ids and exact scores of ``usable`` rows that may score ``least`` or
        more; it returns the least score that still matters."""
        length = np.sqrt((anchor.astype(np.float64) ** 2).sum())
        direction = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        for bucket in self.buckets:
            reach = length * bucket.longest
            if least > reach * (1 + 1e-9):
                break
            rows = bucket.candidates(direction, focus, (least / reach if reach else 0) - 1e-9)
            rows = rows[usable[rows]]
            if len(rows):
                least = take(self.ids[rows], self.vectors[rows] @ anchor)


class Best:
    """The ``most`` highest scores, each id once, ties to the smaller id."""

    def __init__(self, most: int):
        self.most, self.ids, self.scores = most, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        order = np.lexsort((ids, -scores))
        first = np.sort(np.unique(ids[order], return_index=True)[1])[:self.most]
        self.ids, self.scores = ids[order[first]], scores[order[first]]

    def least(self, otherwise: float) -> float:
        return self.scores[-1] if len(self.scores) == self.most else otherwise


def _positives(of: Buckets, anchor: dict, most: int) -> list[tuple]:
    """``(None, None, id, score)`` of the best others with the anchor's label."""
    best = Best(most)

    def take(ids: np.ndarray, scores: np.ndarray) -> float:
        best.add(ids, scores)
        return best.least(-np.inf)

    of.search(anchor["vector"], (of.labels == anchor["label"]) & (of.ids != anchor["id"]), -np.inf, take)
    return [(None, None, i, s) for i, s in zip(best.ids, best.scores, strict=True)]


def _negatives(of: Buckets, anchor: dict, most: int, percent: int) -> list[tuple]:
    """``(positive, its score, id, score)`` of the best rows of other labels below each positive."""
    bests = [(i, s, Best(most)) for i, s in anchor["positives"] if s >= 0]
    if not bests:
        return []
    least = lambda: min(best.least(s * percent / 100) for _, s, best in bests)

    def take(ids: np.ndarray, scores: np.ndarray) -> float:
        for _, s, best in bests:
            fit = (scores * 100 >= s * percent) & (scores <= s)
            if fit.any():
                best.add(ids[fit], scores[fit])
        return least()

    of.search(anchor["vector"], (of.labels != anchor["label"]) & (of.ids != anchor["id"]), least(), take)
    return [(i, s, n, score) for i, s, best in bests for n, score in zip(best.ids, best.scores, strict=True)]


def _search(vectors: DataFrame, anchors: list[dict], find: Callable[[Buckets, dict], list[tuple]]) -> DataFrame:
    """What ``find`` gives for every anchor and every part of the table."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)
    schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])

    def answers(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table, found = pa.Table.from_batches(parts).combine_chunks(), []
        sizes = np.array([0 if v is None else v for v in table["vector"].chunk(0).value_lengths().to_pylist()])
        for size in np.unique(sizes):
            same = table.filter(pa.array(sizes == size)).combine_chunks()
            rows = same["vector"].chunk(0).flatten().to_numpy().reshape(same.num_rows, size)
            of = Buckets(same["vec_id"].to_numpy(), same["label"].to_numpy(), rows)
            for anchor in shared.value:
                if len(anchor["vector"]) == size:
                    found += [(anchor["id"], *row) for row in find(of, anchor)]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, map(lambda v: None if v is None else int(v), row), strict=True))
                                           for row in found], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            if batch.num_rows:
                parts.append(batch)
                held += len(batch.column(2).flatten())
            if held >= COMPONENTS_AT_ONCE:
                yield answers(parts)
                parts, held = [], 0
        if parts:
            yield answers(parts)

    return vectors.mapInArrow(run, ", ".join(f"{name} long" for name in schema.names))


def _best(found: DataFrame, keys: tuple[str, ...], most: int) -> DataFrame:
    """The ``most`` best of all parts for each of ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return (found.groupBy(*keys, "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def hard_negatives(vectors: DataFrame, is_anchor: str, id_col: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor, where the SQL condition ``is_anchor`` holds, and each of its best
    ``positives``: the ``negatives`` best rows of other labels that score at least ``percent``
    of the positive's score and no more than it.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Components become whole numbers, rounded down from ``STEPS`` times their value, and scores
    are their 64-bit inner products, best first, ties to the smaller id. Rows with a null id,
    label or vector, or with a null or non-finite component, take no part. Vectors are compared
    with those of their own size only. An id that repeats is returned once for each positive,
    with its best score; an anchor that repeats counts as its first label and vector. Anchors are
    answered in blocks of bounded size against all rows. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * STEPS))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & finite)
    rows = usable.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), whole.alias("vector"))
    asking = (usable.where(is_anchor).select(F.col(id_col).cast("long").alias("id"), F.struct(
        F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row")).groupBy("id").agg(F.min("row").alias("row")))
    components = asking.agg(F.sum(F.size("row.vector") + 1)).first()[0] or 0
    blocks, found = -(-components // ANCHOR_COMPONENTS), None
    for block in range(blocks):
        anchors = [{"id": r["id"], "label": r["row"]["label"], "vector": np.array(r["row"]["vector"], np.int64)}
                   for r in asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()]
        best: dict[int, list] = {}
        for r in _best(_search(rows, anchors, lambda of, a: _positives(of, a, positives)), ("anchor_id",), positives).collect():
            best.setdefault(r["anchor_id"], []).append((r["vec_id"], r["score"]))
        anchors = [a | {"positives": best[a["id"]]} for a in anchors if a["id"] in best]
        mined = _best(_search(rows, anchors, lambda of, a: _negatives(of, a, negatives, percent)),
                      ("anchor_id", "positive_id", "positive_score"), negatives)
        mined = saved(mined.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                                   F.col("score").alias("negative_score")), "hard-negatives")
        found = mined if found is None else found.union(mined)
    return spark.createDataFrame([], RESULT) if found is None else found
