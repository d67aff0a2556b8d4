"""Folds of rows, and bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from 0: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, at_most: int,
                    text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``at_most`` documents, half of each label.

    Rows are chosen by a hash of the id, so a larger corpus gives a sample of the same size.
    Only the chosen ids, whose number is bounded, are sent to the documents. Rows whose label
    or text is null are left out; an id that is labelled twice counts once, as 1 if either is.
    """
    usable = labels.where(F.col(label).isin(0, 1)).groupBy(id_col).agg(F.max(label).cast("int").alias("_label"))
    counts = {r["_label"]: r["count"] for r in usable.groupBy("_label").count().collect()}
    spread = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000))
    wanted = F.lit(False)
    for value, n in counts.items():
        share = int(1_000_000 * min(1.0, at_most / 2 / n))
        wanted = wanted | ((F.col("_label") == value) & (spread < share))
    chosen = usable.where(wanted)
    return (docs.where(F.col(text).isNotNull()).select(id_col, text)
            .join(F.broadcast(chosen), id_col).select(F.col(text).alias("text"), F.col("_label").alias("label")))
