"""The text operators as jobs of (spark, tables folder) over the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import (
    exact_dedup, filter_audit, infilling, language, licenses, line_dedup, merge_dropout, near_join, nearest, packing, token_files,
    toxicity, wrappers,
)
from ridelog.session import fresh_path

END_OF_TEXT = 2
SEQUENCE_LENGTH = 1024


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and lists what a reader finds in them."""
    folder = fresh_path(spark, "token-files")
    token_files.write_token_files(
        documents(spark, tables_dir), folder, tokenizer("word_bpe_49k.json"), END_OF_TEXT
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packed_digest(documents(spark, tables_dir))


def packed_digest(docs: DataFrame) -> DataFrame:
    packed = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), END_OF_TEXT, SEQUENCE_LENGTH)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that is kept for its text."""
    return exact_dedup.mark_copies(documents(spark, tables_dir))


def fold(modulus: int):
    """A fixed split of documents into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from profiles learned on four fifths of those with a known one."""
    docs = documents(spark, tables_dir)
    profiles = language.learn_profiles(docs.where(fold(5) != 0))
    return docs.select(
        "doc_id", (fold(5) == 0).alias("held_out"), language.language_of(profiles, F.col("text")).alias("found")
    ).select("doc_id", "held_out", "found.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a classifier that never saw the labels of a quarter of them."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold(4) != 2)
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select(
        "doc_id", (fold(4) == 2).alias("held_out"), toxicity.toxicity_of(docs, model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def neighbours_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, 20)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices found in every document."""
    return licenses.find_licenses(documents(spark, tables_dir), licenses.notice_templates(spark))


def texts_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_dedup.drop_recurring_lines(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_join.near_duplicates(documents(spark, tables_dir))


def varied_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document with merge dropout and checks that it decodes to the same text."""
    model = tokenizer("piece_bpe_32k.model")
    encoded = merge_dropout.encode_texts(documents(spark, tables_dir), model, dropout=0.1, seed=1)
    return merge_dropout.decode_texts(encoded, model).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in every order of the filters."""
    return filter_audit.audit_filters(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = wrappers.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.select("*", F.length("text").cast("bigint").alias("n_chars"))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored from that."""
    made = infilling.from_infilling(infilling.to_infilling(documents(spark, tables_dir)))
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
