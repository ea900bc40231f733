"""Exact deduplication of texts, with a Bloom filter that keeps most rows out of the shuffle.

The first pass sets the bits of every text's digest in a filter with two
levels: a bit hit once, and a bit hit again.  A digest that occurs twice has all
its bits in the second level, so the second pass lets every other row straight
through and groups only the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.bloom import bloom_filter
from ridelog.llm.storage import stored


def text_digest(text: str = "text") -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every document with the one that stands for its text.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` with the same
    text), ``group_size``, ``kept`` and ``text_sha256``.  Texts are compared
    whole and unchanged; a null text equals an empty one.  Rows that repeat an
    id and its text count towards the group and are all marked alike.
    """
    digests = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("text_sha256")), "digests")
    flagged = digests.withColumn("again", bloom_filter(digests, "text_sha256", repeated=True)(F.col("text_sha256")))
    single = flagged.where("not again").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"
    )
    several = flagged.where("again").drop("again")
    groups = several.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    marked = single.unionByName(several.join(groups, "text_sha256"))
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each distinct text, the one with the largest ``doc_id``, with all its columns.

    Rows whose text the filter has seen once pass through where they are; the
    others are reduced to one per text in each task before they are shuffled.
    """
    digests = stored(docs.select(text_digest().alias("digest")), "digests")
    rows = docs.select(F.struct("*").alias("row"), text_digest().alias("digest"))
    flagged = rows.withColumn("again", bloom_filter(digests, "digest", repeated=True)(F.col("digest")))
    picked = flagged.where("again").groupBy("digest").agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return flagged.where("not again").select("row").unionByName(picked.select("row")).select("row.*")
