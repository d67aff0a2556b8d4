"""Running a text function over whole documents, and saving intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerolog.session import job_folder

# Rows handed to the text function at once; bounds the Python copies of long texts.
ROWS_AT_ONCE = 128

# Bits of the map that tells which rows a join can need.
MARKS = 1 << 27

TextFunction = Callable[[list], dict[str, list]]


def map_texts(docs: DataFrame, make: Callable[[], TextFunction], columns: str,
              text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` and the new ``columns`` that a function makes of the texts.

    ``make`` runs once in each task and returns the function, so that caches live as long
    as the task, or with :func:`kept` until the worker turns to other work. The function gets a list of whole texts (None for null) and returns one
    list per new column. ``columns`` is their DDL schema. No shuffle is involved.
    """
    new = T.StructType.fromDDL(columns)
    schema = T.StructType([docs.schema[c] for c in keep] + list(new))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = start_task(make)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = of_texts(part.column(len(keep)).to_pylist())
                arrays = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                arrays += [pa.array(made[f.name], arrow.field(f.name).type) for f in new]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    whole = F.make_valid_utf8(F.col(text).cast("string")).alias("_text")
    return docs.select(*keep, whole).mapInArrow(run, schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared job folder and read back.

    Cuts the lineage, so that later steps neither repeat the work nor depend on any one
    executor's disk.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(MARKS)) + 1


def mark_likely(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``df`` with ``_likely``: false only if the row's ``column`` isn't among that of ``wanted``.

    To use before a join that would otherwise shuffle all of ``df``. Values are marked in a
    bitmap of ``MARKS`` bits, so what is broadcast stays within 16 MB.
    """
    marks = (wanted.select(_place(column).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")))
    bit = F.bitmap_bit_position(_place(column))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (df.withColumn("_bucket", F.bitmap_bucket_number(_place(column))).join(F.broadcast(marks), "_bucket", "left")
            .select(*[F.col(f"`{c}`") for c in df.columns], likely.alias("_likely")))


def likely_in(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among that of ``wanted``; see :func:`mark_likely`."""
    return mark_likely(df, wanted, column).where("_likely").drop("_likely")


class _Kept:
    """What a Python worker keeps for its next tasks: one value, dropped by tasks without use for it."""

    key: object = None
    value: object = None
    used = False


def kept(key: object, make: Callable[[], object]) -> object:
    """The value made for ``key`` by an earlier task of this worker, or a new one in place of
    any other. To call while a text function is made."""
    if _Kept.key != key:
        _Kept.key = _Kept.value = None
        _Kept.key, _Kept.value = key, make()
    _Kept.used = True
    return _Kept.value


def start_task(make: Callable[[], TextFunction]) -> TextFunction:
    """Makes a task's text function and drops what earlier tasks kept, unless it is used again."""
    _Kept.used = False
    made = make()
    if not _Kept.used:
        _Kept.key = _Kept.value = None
    return made
