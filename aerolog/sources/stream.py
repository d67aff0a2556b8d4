"""The message stream's file transport: a landing folder of Parquet record files.

Producers append ``key STRING, value BINARY`` records (the two columns Spark's Kafka
sink also takes); consumers watch the folder as a file stream. A record's arrival time is
its file's modification time unless the records carry their own ``arrival_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Records as the stream delivers them to consumers.
RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


def publish_records(records: DataFrame, key: str | None = None) -> DataFrame:
    """``key, value`` records from a DataFrame with a ``value`` column (text is encoded
    as UTF-8). ``key`` replaces the records' own key with one constant."""
    value = F.col("value")
    if not isinstance(records.schema["value"].dataType, T.BinaryType):
        value = F.encode(value.cast("string"), "UTF-8")
    key_col = F.lit(key) if key is not None else F.col("key").cast("string")
    extra = [c for c in records.columns if c not in ("key", "value")]
    return records.select(*extra, key_col.alias("key"), value.alias("value"))


def stream_publish(records: DataFrame, landing: str, key: str | None = None) -> None:
    """Append records to the landing folder; each task writes its own file, so the
    append is as parallel as the records and never gathers them in one place."""
    publish_records(records, key).write.mode("append").parquet(landing)


# Records as producers append them to a landing folder.
LANDING_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])


def as_records(df: DataFrame) -> DataFrame:
    """Landing rows (``key, value``) in the record layout consumers read.

    ``partition_key`` is the producer's key and ``arrival_time`` the time the file landed.
    A file landing has no stream sequence numbers, so ``seq`` is a 64-bit hash of the
    file and the row's position in it; consumers deduplicate on ``seq`` together with
    ``arrival_time``, so only two rows of the same file could ever be confused.
    """
    cols = df.columns
    if "partition_key" not in cols:
        df = df.withColumn("partition_key", F.col("key"))
    if "arrival_time" not in cols:
        df = df.withColumn("arrival_time", F.col("_metadata.file_modification_time"))
    if "seq" not in cols:
        df = df.withColumn("seq", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    return df.select("seq", "partition_key", "arrival_time", "value")


def landing_schema(spark: SparkSession, source: str) -> T.StructType:
    """The layout of the files already at ``source`` (footers only), or the record layout
    when nothing has landed yet."""
    try:
        return spark.read.parquet(source).schema
    except AnalysisException:
        return RECORD_SCHEMA


def stream_subscribe(spark: SparkSession, source: str, schema: T.StructType | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or glob) as a stream of records.

    Files with the record layout are read as they are; files with only ``key, value``
    (as :func:`stream_publish` writes them) are mapped by :func:`as_records`. Without a
    ``schema``, the layout is taken from the files already there.
    """
    schema = schema or landing_schema(spark, source)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(source)
    return df if {"seq", "arrival_time"} <= set(schema.fieldNames()) else as_records(df)
