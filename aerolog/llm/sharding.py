"""Reproducible shuffling into shards by a Feistel permutation of row numbers.

Rows are numbered from 0 in an order given by their contents. A keyed Feistel network
permutes the numbers; the permuted number modulo the number of shards is a row's shard and
the quotient its slot there. So any row's place can be computed from its number, the counts
of any two shards differ by one at most, and nothing depends on files, partitions or
cluster size. All of it is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolog.sources.tables import read_table

SHARDS = 16
SEED = 20_260_301
ROUNDS = 6

# Hash ranges that rows are numbered in. Their counts are added up in one small task.
RANGES = 4096


def permuted(number: Column, total: int, seed: int = SEED) -> Column:
    """``number`` (0 to ``total`` - 1) under a permutation of these numbers.

    The network works on the cells of a grid just larger than ``total``: rounds shift the
    row by a hash of the column, then the column by a hash of the row. A number that lands
    outside is permuted again until it lands inside (cycle walking); fewer cells than the
    grid has columns lie outside, so that many repeats always suffice.
    """
    columns = max(1, math.isqrt(max(0, total - 1)) + 1)
    rows = max(1, -(-total // columns))

    def network(cell: Column) -> Column:
        def turn(cell: Column, turn: Column) -> Column:
            row, column = F.floor(cell / columns).cast("long"), cell % columns
            new_row = F.pmod(row + F.pmod(F.xxhash64(column, turn), F.lit(rows)), F.lit(rows))
            new_column = F.pmod(column + F.pmod(F.xxhash64(row, turn), F.lit(columns)), F.lit(columns))
            return F.when(turn % 2 == 0, new_row * columns + column).otherwise(row * columns + new_column)
        keys = F.array(*[F.lit(seed * 2 * ROUNDS + k).cast("long") for k in range(ROUNDS)])
        return F.aggregate(keys, cell, turn)

    first = network(number.cast("long"))
    again = F.sequence(F.lit(1), F.lit(columns))
    return F.when(first < total, first).otherwise(
        F.aggregate(again, first, lambda cell, _: F.when(cell < total, cell).otherwise(network(cell))))


def numbered(rows: DataFrame, by: list[str], name: str = "row_number") -> DataFrame:
    """Distinct ``by`` values of ``rows``, repeated as often as there, numbered from 0.

    The order is that of a hash, then of the values, nulls included. Repeated rows are
    counted before any shuffle and numbered together, so a row that is copied a billion
    times is one row until the last step. Ranges of the hash are numbered side by side and
    shifted by the number of rows in the ranges before.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(*by), 64 - int(math.log2(RANGES)))
    groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_range", hashed)
    sizes = rows.groupBy(hashed.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (groups.withColumn("_end", F.sum("_copies").over(within))
              .join(F.broadcast(starts), "_range"))
    first = F.col("_start") + F.col("_end") - F.col("_copies")
    return placed.select(*by, F.explode(F.sequence(first, F.col("_start") + F.col("_end") - 1)).alias(name))


def shard_rows(rows: DataFrame, by: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``by`` columns of every row with its ``shard`` (0 to ``shards`` - 1) and ``slot``.

    Shards' row counts differ by one at most and slots have no gaps. Copies of a row get
    places of their own; nulls are values like others; an empty table gives no rows. A slot
    is the row's place in the shuffled order of its shard.
    """
    total = rows.count()
    place = numbered(rows, by, "_number").withColumn("_place", permuted(F.col("_number"), total, seed))
    return place.select(*by, (F.col("_place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts, in shuffled order.

    ``size`` is the text's UTF-8 length plus 1; ``grown_shard`` is null, as adding a shard
    deals everything anew.
    """
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_rows(docs, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
