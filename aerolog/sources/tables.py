"""Reading the feed's Parquet tables from a folder holding ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_source_path(root: str, name: str) -> str:
    """A path a file stream can watch for the table ``name``.

    A file stream needs a folder or a glob; the braces make the single table file a glob
    of one, so new files landing next to it are not picked up by mistake.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"
