"""Rewriting closed hours of the stream's archive into few large files.

Continuous delivery leaves a small file for each batch and hour. A compaction writes an hour's
records anew into files near a wanted size, in a store beside the archive, together with the
list of files they replace. Both count from the moment the run is finished, so a run cut short
changes nothing. The archive folder itself stays as the consumer left it. The consumer goes on
from its checkpoint, and what it adds to a compacted hour is read with the rest.

Replaced files are no longer read. They are kept, for a retention job to remove once no reader
is left that started before the compaction: :func:`replaced_files` lists them.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.functions.hours import archive_hour_key
from aerolog.sources.runs import RunStore
from aerolog.streaming.consumers import ARCHIVE_PARTS, hour_parts

FILE_BYTES = 256 * 1024 * 1024

_RECORDS = "seq BIGINT, partition_key STRING, arrival_time TIMESTAMP, value BINARY"
_HOUR = re.compile(r"/yyyy=(\d+)/MM=(\d+)/dd=(\d+)/HH=(\d+)/")


def _store(spark: SparkSession, archive: str) -> RunStore:
    return RunStore(spark, f"{archive.rstrip('/')}-compacted")


def replaced_files(spark: SparkSession, archive: str) -> DataFrame:
    """``file``: every file that a finished compaction has taken the place of."""
    return _store(spark, archive).read("replaced", "file STRING")


def archive_files(spark: SparkSession, archive: str) -> dict[str, list[str]]:
    """The files that hold the archive now, by hour ``yyyy/MM/dd/HH``."""
    store, read = _store(spark, archive), spark.read.schema(_RECORDS)
    files = read.parquet(archive).inputFiles()
    if store.finished():
        files += store.read("records", _RECORDS).inputFiles()
    gone = {row["file"] for row in replaced_files(spark, archive).collect()}
    hours: dict[str, list[str]] = {}
    for file in files:
        if file not in gone:
            hours.setdefault("/".join(_HOUR.search(file).groups()), []).append(file)
    return hours


def _records(spark: SparkSession, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], _RECORDS)
    return spark.read.schema(_RECORDS).parquet(*map(unquote, files))


def read_compacted_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived records as ``hour, value``, from compacted and from new files."""
    files = [file for its in archive_files(spark, archive).values() for file in its]
    return _records(spark, files).select(archive_hour_key(F.col("arrival_time")).alias("hour"), "value")


def compact_archive(spark: SparkSession, archive: str, before: str | None = None, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite the hours earlier than ``before`` (``yyyy/MM/dd/HH``; all without it) that lie in
    more files than ``file_bytes`` asks for. Returns the number of hours rewritten."""
    many = {hour: files for hour, files in archive_files(spark, archive).items()
            if len(files) > 1 and (before is None or hour < before)}
    sizes = (_records(spark, [file for files in many.values() for file in files])
             .select(archive_hour_key(F.col("arrival_time")).alias("hour"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("size")) if many else spark.createDataFrame([], "hour STRING, file STRING, size BIGINT"))
    wanted = {r["hour"]: -(-r["bytes"] // file_bytes) for r in
              sizes.distinct().groupBy("hour").agg(F.sum("size").alias("bytes")).collect()}
    closed = {hour: n for hour, n in wanted.items() if len(many[hour]) > n}
    if not closed:
        return 0
    old = [file for hour in closed for file in many[hour]]
    store = _store(spark, archive)
    run = store.new_run()
    parts = F.broadcast(spark.createDataFrame(list(closed.items()), "hour STRING, parts BIGINT"))
    rows = _records(spark, old).withColumn("hour", archive_hour_key(F.col("arrival_time"))).join(parts, "hour")
    (rows.withColumn("part", F.pmod(F.xxhash64("seq", "value"), F.col("parts")))
     .select("seq", "partition_key", "arrival_time", "value", *hour_parts(F.col("arrival_time")), "part")
     .repartition(*ARCHIVE_PARTS, "part").write.partitionBy(*ARCHIVE_PARTS, "part").parquet(store.folder("records", run)))
    spark.createDataFrame([(file,) for file in old], "file STRING").write.parquet(store.folder("replaced", run))
    store.finish(run)
    return len(closed)
