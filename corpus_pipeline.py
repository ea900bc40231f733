"""Prepares a corpus for training: five stages, each working on all that the one before it kept.

``run(spark, tables_dir)`` reads ``documents`` and returns the packed training
sequences.  Between stages the documents are written as Parquet to the shared
work folder, so a lost executor costs no more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import exact_dedup, jobs, language, near_join, toxicity
from ridelog.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in none of the learned languages: other languages, random letters, and texts without a letter.

    Without a labelled document there is nothing to tell languages by, and all stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs
    return docs.where(language.language_of(profiles, F.col("text"))["score"] >= language.LEAST_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity classifier rejects."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_of(docs, model, F.col("text")) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents in training sequences."""
    return jobs.packed_digest(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to packed sequences.

    A null or empty text is in no known language, so it leaves at the first stage
    if any language is known, and counts as an empty text otherwise.  Of rows that
    repeat a text one stays.  An empty table gives no sequences.  Columns besides
    doc_id, text and lang are carried along and never read.
    """
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
