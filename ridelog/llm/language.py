"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter sequences of a language, most frequent
first.  A document gets the language whose profile is closest to its own: the
distance adds up how far each of the document's sequences stands from its place
in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 300
TRAINING_DOCUMENTS = 5_000  # of each language
SLICE_CHARS = 1_000_000
UNKNOWN = "und"
# Texts in a learned language score about 0.5 or more, most others and random letters under 0.4.
LEAST_SCORE = 0.42


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True for the code points below 2**16 that are letters."""
    return np.array([chr(c).isalpha() for c in range(0x10000)])


def _is_letter(points: np.ndarray) -> np.ndarray:
    """True for each code point that is a letter."""
    letters = _letters()[np.minimum(points, 0xFFFF)]
    high = np.flatnonzero(points > 0xFFFF)
    if len(high):
        found, place = np.unique(points[high], return_inverse=True)
        letters[high] = np.array([chr(c).isalpha() for c in found.tolist()])[place]
    return letters


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of one to three letters (coded as integers) and how often each occurs.

    Upper case counts as lower case.  A word's edge counts as a blank, so the
    beginnings and ends of words have sequences of their own.
    """
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for first in range(0, len(text), SLICE_CHARS):
        part = text[max(0, first - 2) : first + SLICE_CHARS].lower()
        points = np.frombuffer(f" {part} ".encode("utf-32-le"), np.uint32).astype(np.int64)
        points = np.where(_is_letter(points), points, 0)
        points = points[(points > 0) | np.append(True, points[:-1] > 0)]
        pairs = (points[:-1] << 21) | points[1:]
        triples = (pairs[:-1] << 21) | points[2:]
        grams = np.concatenate([points[points > 0], pairs[(points[:-1] > 0) | (points[1:] > 0)], triples[points[1:-1] > 0]])
        found, often = np.unique(grams, return_counts=True)
        if len(codes):
            found, place = np.unique(np.concatenate([codes, found]), return_inverse=True)
            often = np.bincount(place, np.concatenate([counts, often])).astype(np.int64)
        codes, counts = found, often
    return codes, counts


def most_frequent(codes: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The codes in order of falling count, ties by code, cut to ``most``."""
    return codes[np.argsort(-counts, kind="stable")[:most]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of n-grams in each language; ``ranks[l, g]`` is the profile length where the language lacks the n-gram."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The closest language and a score from 0 to 1; ``und`` and 0 for a text without a letter."""
        codes, counts = ngram_counts(text or "")
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        own, far = most_frequent(codes, counts, PROFILE_LENGTH), PROFILE_LENGTH
        place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[place] == own
        apart = np.where(known, np.abs(self.ranks[:, place] - np.arange(len(own))), far).sum(axis=1)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (far * len(own)))


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            codes, counts = ngram_counts(text or "")
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "gram", "n"]
            )


def learn_profiles(labelled: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> LanguageProfiles:
    """Profiles from rows of (doc_id, text, lang), at most about ``most_documents`` of each language, spread by a hash of the id.

    A language with fewer documents is learned from all of them, however large
    the others are.  Rows without a language or a text teach nothing.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    taken = F.ceil(F.lit(1_000_000 * most_documents) / F.col("n"))
    shares = F.broadcast(rows.groupBy("lang").agg(F.count("*").alias("n")).select("lang", taken.alias("taken")))  # a row a language
    rows = rows.join(shares, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("taken"))
    counted = rows.select("lang", "text").mapInArrow(_count_task, "lang string, gram bigint, n bigint")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .where(F.col("rank") < PROFILE_LENGTH)
        .select("lang", "gram", "rank")
        .toPandas()  # a profile for each language
    )
    languages, grams = tuple(sorted(top["lang"].unique())), np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(grams)), PROFILE_LENGTH, np.int64)
    ranks[np.searchsorted(languages, top["lang"]), np.searchsorted(grams, top["gram"])] = top["rank"]
    return LanguageProfiles(languages, grams, ranks)


def language_of(profiles: LanguageProfiles, text: Column) -> Column:
    """A struct column of ``lang_pred`` and ``score`` for whole texts, of any length.

    A null text, one without a letter, and every text when no language was
    learned are ``und`` with score 0.  Of equally close languages the first by
    name is taken.
    """

    @F.arrow_udf("lang_pred string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [profiles.nearest(t.as_py()) for t in texts]  # one text at a time in memory
        columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return nearest(text.cast("string"))
