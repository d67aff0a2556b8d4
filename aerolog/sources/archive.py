"""Archive files on a file system, and CSV export of message rows.

An archive is a folder tree ``<root>/yyyy/MM/dd/HH/<object>`` of text objects holding
concatenated JSON messages. These readers return the same ``object_path, content``
columns as the object table, so every operator in :mod:`aerolog.operators.archive`
applies to files unchanged. ``object_path`` is relative to the archive root.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.schema import WIRE_KEYS, WIRE_SCHEMA

__all__ = ["WIRE_SCHEMA", "archive_file_list", "archive_hour_scan", "archive_first_object",
           "csv_export", "csv_infer_scan", "csv_string_scan"]


ROWS_PER_FILE = 200_000


def _relative(path_col: F.Column, root: str) -> F.Column:
    """``path_col`` made relative to ``root``, whatever scheme prefix the listing adds."""
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.substring_index(path_col, marker, -1)


def archive_file_list(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Objects under ``root/prefix`` at any depth, with their length in bytes.

    Only file metadata is read: the binary-file source skips content when it is not
    selected, and the listing is distributed like any file scan. That source leaves out
    empty files; the object table (``operators.archive.archive_list``) lists them with
    length 0.
    """
    where = f"{root.rstrip('/')}/{prefix}".rstrip("/")
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(where)
    return scan.select(_relative(F.col("path"), root).alias("object_path"),
                       F.col("length").cast("bigint").alias("length"))


def archive_hour_scan(spark: SparkSession, root: str, hour: str) -> DataFrame:
    """Every object of one hour folder as ``object_path, content`` (one row per file)."""
    folder = f"{root.rstrip('/')}/{hour.strip('/')}"
    text = spark.read.option("wholetext", "true").text(folder)
    # The metadata column is a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return text.select(_relative(path, root).alias("object_path"),
                       F.col("value").alias("content"))


def _file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder``, empty ones included; none without the folder.
    As in Spark's sources, names that start with a dot or an underscore don't count."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not system.exists(path):
        return []
    names = [status.getPath().getName() for status in system.listStatus(path) if status.isFile()]
    return [name for name in names if not name.startswith((".", "_"))]


def archive_first_object(spark: SparkSession, root: str, hour: str) -> DataFrame:
    """Only the hour's first object, the smallest path; no rows if that object is empty or
    the hour has none.

    Spark's sources leave out empty files, so the names in this one folder come from the
    file system. Only the chosen file is read.
    """
    folder = f"{root.rstrip('/')}/{hour.strip('/')}"
    names = _file_names(spark, folder)
    if not names:
        return spark.createDataFrame([], "object_path string, content string")
    # The reader takes a path for a pattern.
    path = re.sub(r"([\\{}\[\]*?,])", r"\\\1", f"{folder}/{min(names)}")
    text = spark.read.option("wholetext", "true").text(path)
    return text.select(F.lit(f"{hour.strip('/')}/{min(names)}").alias("object_path"), F.col("value").alias("content"))


def csv_export(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as CSV with one header line.

    The default mode fails when ``path`` exists; pass ``overwrite`` or ``append`` to
    replace or extend an export. Values keep their surrounding spaces, quotes, backslashes
    and line breaks. A file with line breaks in values can't be split when read, so files
    hold at most ``ROWS_PER_FILE`` rows.
    """
    (df.write.mode(mode)
     .option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"')
     .option("maxRecordsPerFile", str(ROWS_PER_FILE))
     .csv(path))


def csv_infer_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reload an export with its header and inferred column types (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, multiLine=True, escape='"')


def csv_string_scan(spark: SparkSession, path: str, columns: tuple[str, ...] = WIRE_KEYS) -> DataFrame:
    """Reload an export with its header and every column as a string."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False, multiLine=True, escape='"')
