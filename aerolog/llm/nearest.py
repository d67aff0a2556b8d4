"""Nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of bits, the sides of random hyperplanes it lies
on, and keeps the strings in a sorted array. Vectors with a long common prefix are
neighbours there and likely near each other. A search first descends to the longest matches
in all trees, which bounds the distance of its answers. Then all trees ascend together to
shorter prefixes, as far as it takes to miss a vector within that bound with a small chance
only, and every vector met is measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from aerolog.llm.texts import saved
from aerolog.sources.tables import read_table

TREES = 10
BITS = 62
NEIGHBOURS = 10

# The chance of missing a vector that is as near as the farthest answer.
MISS = 0.02

# Vectors in one set of sorted arrays, and queries that are answered together.
FOREST_ROWS = 50_000
QUERIES_AT_ONCE = 20_000


class Forest:
    """Sorted arrays of hash strings over some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        codes = hash_strings(vectors)
        self.order = np.argsort(codes, axis=1)
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _nearest(self, query: np.ndarray, own: int, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact distances of the nearest of ``rows``, ties by id."""
        rows = rows[self.ids[rows] != own]
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[rows], distance))[:most]
        return self.ids[rows[best]], distance[best]

    def descend(self, query: np.ndarray, own: int, codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest among the longest prefix matches, which surround the query's string."""
        near = []
        for sorted_codes, order, code in zip(self.codes, self.order, codes, strict=True):
            at = np.searchsorted(sorted_codes, code)
            near.append(order[max(0, at - most):at + most + 1])
        return self._nearest(query, own, np.unique(np.concatenate(near)), most)

    def ascend(self, query: np.ndarray, own: int, codes: np.ndarray, level: int, radius: float,
               most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest within ``radius`` that share ``level`` leading bits in some tree."""
        if level:
            low = codes >> (BITS - level) << (BITS - level)
            rows = np.unique(np.concatenate([
                order[slice(*np.searchsorted(sorted_codes, (start, start + (1 << BITS - level))))]
                for sorted_codes, order, start in zip(self.codes, self.order, low, strict=True)]))
            vectors, squares = self.vectors[rows], self.squares[rows]
        else:
            rows, vectors, squares = np.arange(len(self.ids)), self.vectors, self.squares
        size = query @ query
        rough = squares - 2 * (vectors @ query) + size
        return self._nearest(query, own, rows[rough <= radius ** 2 + 1e-9 * (size + squares)], most)


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """A row for each tree with the vectors' strings as integers."""
    planes = np.random.default_rng(7).normal(size=(TREES, vectors.shape[1], BITS))
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
    return np.stack([(vectors @ p > 0) @ weights for p in planes])


def levels(norms: np.ndarray, radius: np.ndarray, least: float, most: float) -> np.ndarray:
    """How many leading bits to ask for, so that a vector within ``radius`` of a query is
    missed in all trees with a chance of ``MISS`` at most.

    A hyperplane parts two vectors with a chance of their angle over pi. The angle is
    largest for a vector whose length, between ``least`` and ``most``, makes it so.
    """
    length = np.clip(np.sqrt(np.maximum(norms ** 2 - radius ** 2, 0)), least, most)
    cosine = (norms ** 2 + length ** 2 - radius ** 2) / (2 * norms * length)
    same = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    needed = 1 - MISS ** (1 / TREES)
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(same >= 1, BITS, np.log(needed) / np.log(same))
    return np.clip(np.nan_to_num(bits, nan=0.0), 0, BITS).astype(int)


def _search(vectors: DataFrame, size: int, queries: dict, most: int) -> DataFrame:
    """``query_id, vec_id, score`` of the nearest vectors to each query in every forest."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def answers(ids: list, rows: list) -> pa.RecordBatch:
        wanted = shared.value
        forest = Forest(np.concatenate(ids), np.concatenate(rows))
        found = []
        for at, (own, query) in enumerate(zip(wanted["ids"], wanted["vectors"], strict=True)):
            codes = wanted["codes"][:, at]
            if "level" in wanted:
                found.append(forest.ascend(query, own, codes, wanted["level"][at], wanted["radius"][at], most))
            else:
                found.append(forest.descend(query, own, codes, most))
        owners = np.repeat(wanted["ids"], [len(i) for i, _ in found])
        return pa.RecordBatch.from_pydict({"query_id": owners, "vec_id": np.concatenate([i for i, _ in found]),
                                           "score": np.concatenate([d for _, d in found])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, n = [], [], 0
        for batch in batches:
            if batch.num_rows:
                ids.append(batch.column(0).to_numpy())
                rows.append(batch.column(1).flatten().to_numpy().reshape(-1, size))
                n += batch.num_rows
            if n >= FOREST_ROWS:
                yield answers(ids, rows)
                ids, rows, n = [], [], 0
        if n:
            yield answers(ids, rows)

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (vectors.mapInArrow(run, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))


def _nearest_of_length(rows: DataFrame, kind: Row, most: int) -> list[DataFrame]:
    """Answers to the queries among ``rows``, vectors of one length, a table for each block of queries.

    ``kind`` has their ``size``, number of ``queries``, and ``least`` and ``most`` norm.
    """
    stored = rows.select("vec_id", "vector")
    blocks = -(-kind["queries"] // QUERIES_AT_ONCE)
    found = []
    for block in range(blocks):
        asked = rows.where(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).select("vec_id", "vector").toArrow()
        ids = asked.column("vec_id").to_numpy()
        if not len(ids):
            continue
        points = np.array(asked.column("vector").to_pylist(), np.float64).reshape(-1, kind["size"])
        queries = {"ids": ids, "vectors": points, "codes": hash_strings(points)}
        bounds = {r["query_id"]: r["score"] for r in _search(stored, kind["size"], queries, most)
                  .where(F.col("rank") == most).select("query_id", "score").collect()}
        radius = np.array([bounds.get(i, kind["most"] * 2 + 1) for i in ids.tolist()])
        queries |= {"radius": radius, "level": levels(np.linalg.norm(points, axis=1), radius, kind["least"], kind["most"])}
        found.append(saved(_search(stored, kind["size"], queries, most), "neighbours"))
    return found


def nearest_neighbours(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector: str = "embedding",
                       most: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` nearest rows to each row where the SQL
    condition ``is_query`` holds, by Euclidean distance, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    rows without an id. Only vectors of equal length have a distance; each length that has
    queries is searched by itself. A query's own id is no answer; other rows that repeat an
    id are an answer each. Fewer rows than ``most`` give fewer answers; an empty table gives
    none. Queries are answered in blocks of bounded size against all vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.expr(is_query).alias("asks"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    kinds = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count_if("asks").alias("queries"), F.min(norm).alias("least"), F.max(norm).alias("most")).where("queries > 0").collect()
    result = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double, rank int")
    found = [table for kind in kinds for table in _nearest_of_length(usable.where(F.size("vector") == kind["size"]), kind, most)]
    if found:
        result = reduce(DataFrame.union, found)
    return result.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one, to inspect an embedding space."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), "vec_id % 100 = 0")
