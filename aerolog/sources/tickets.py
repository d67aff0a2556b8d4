"""Ticket CSV files on a file system.

Files are read as lines, so the same operators apply to files and to a table of lines
(:mod:`aerolog.operators.tickets`): quoting, header lines anywhere in a file, blank and
short lines are handled once, by ``from_csv`` over each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.operators.tickets import ticket_cells


def ticket_csv_lines_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` as ``file_name, line``.

    The text source splits large files across tasks and ends lines at ``\\n``, ``\\r\\n``
    or ``\\r``, so a carriage return before a newline never reaches a cell.
    """
    lines = spark.read.text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def ticket_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """The ticket rows of the CSV files under ``path``: cells ``c0``..``c19``, trimmed,
    missing cells '', header and blank lines dropped, repeats kept."""
    return ticket_cells(ticket_csv_lines_scan(spark, path), keep=["file_name"])
