"""Prepares a document corpus for training: from raw documents to token ids.

Stages run in order, each on all that the one before kept. Every stage but the last returns
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm import bpe, decontamination, language_id, near_duplicates, personal_data
from aerolog.llm.texts import mark_likely, saved
from aerolog.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets each document's language to the one found; documents in none are dropped.

    Null and empty texts and texts without letters are in no language. If no document names
    its language, none can be learned; all others are then kept, with a null language.
    """
    prototypes = language_id.fit_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(None).cast("string")).select(*COLUMNS)
    found = language_id.identify_language(docs, prototypes, keep=COLUMNS)
    return (found.where(F.col("lang_pred") != language_id.UNDETERMINED)
            .select("doc_id", "text", F.col("lang_pred").alias("lang"), "source", "n_chars"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows that repeat an id and its text count once; different texts under one id are
    different documents. Rows without an id are kept.
    """
    marked = docs.select(*COLUMNS, F.xxhash64("text").alias("mark"))
    found = saved(near_duplicates.near_duplicates(marked, keep=("mark",)), "groups")
    this = F.struct("doc_id", "mark")
    first = found.where("group is not null").groupBy("group").agg(F.min(this).alias("first"), F.max(this).alias("last"))
    others = saved(found.join(first.where("first <> last"), "group").where(this != F.col("first"))
                   .select("doc_id", "mark").distinct(), "removed")
    twice = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Most documents are alone and stay where they are; only the texts of others are shuffled.
    marked = mark_likely(marked, saved(others.select("doc_id").union(twice), "not-alone"), "doc_id")
    alone = F.col("doc_id").isNull() | ~F.col("_likely")
    kept = marked.where(~alone).join(others, ["doc_id", "mark"], "left_anti").dropDuplicates(["doc_id", "mark"])
    return marked.where(alone).select(*COLUMNS).unionByName(kept.select(*COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row, or a whole shorter item, of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = decontamination.benchmark_overlaps(docs, benchmark, keep=COLUMNS)
    return found.where(F.size("hits") == 0).select(*COLUMNS)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and words that disclose it, by its kind in brackets."""
    found = personal_data.find_personal_data(docs.select(*COLUMNS))
    clean = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, token_ids`` of every document."""
    ranks = bpe.read_ranks(bpe.tokenizer_file())
    return bpe.encode_texts(docs, ranks, keep=("doc_id", "lang", "source"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("tokens", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each saved before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
