"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram a document contains is a feature whose value is its naive Bayes
log-count ratio: how much likelier toxic documents are to contain it.  Logistic
regression on those values learns the weights.  A whole text is read, however
long; only n-grams that tell the classes apart have a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.arrow_text import small_batches, text_bytes

TRAINING_DOCUMENTS = 20_000
FEATURES = 8_000
SLOT = np.dtype("<u2")  # numbers the features
SIZES = (3, 4, 5)
BUCKET_BITS = 22
THRESHOLD = 0.3
FIT_ROUNDS = 300
FIT_SLICE = 500_000
PENALTY = 1e-4
PART_BYTES = 60_000  # text whose n-grams are held at once

# ASCII upper case as lower case, white space as a blank.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[9:14] = 32


def ngram_places(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each n-gram size: the bucket of the n-gram at each byte, the bytes' row ends, and the size."""
    data, rows = text_bytes(texts)
    letters = FOLDED[data].astype(np.uint32)
    rolled = letters
    for size in range(2, max(SIZES) + 1):
        if len(rolled) < 2:
            return
        rolled = rolled[:-1] * np.uint32(0x01000193) + letters[size - 1 :]
        if size in SIZES:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), rows, size


def features_of(texts: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of a text column; with ``keep`` only buckets it holds true for."""
    pairs = [np.empty(0, np.int64)]
    for buckets, rows, size in ngram_places(texts):
        at = np.arange(len(buckets)) if keep is None else np.flatnonzero(keep[buckets])
        row = np.searchsorted(rows, at, "right") - 1
        inside = at + size <= rows[row + 1]
        pairs.append((row[inside] << BUCKET_BITS) | buckets[at[inside]])
    found = np.unique(np.concatenate(pairs))
    return found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by n-gram bucket (zero for most) and the score of a text without any of them."""

    weights: np.ndarray
    bias: float

    @classmethod
    def of(cls, buckets, weights, bias: float) -> ToxicityModel:
        """The model with these weights, and zero for all other buckets."""
        every = np.zeros(1 << BUCKET_BITS, np.float32)
        every[np.asarray(buckets, np.int64)] = weights
        return cls(every, bias)

    @cached_property
    def known(self) -> np.ndarray:
        return self.weights != 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, bucket = features_of(texts, self.known)
        total = self.bias + np.bincount(row, self.weights[bucket], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents hold each bucket; one count for the whole task."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for part in small_batches(batch, 1, PART_BYTES):
            toxic = part.column(0).to_numpy()
            row, bucket = features_of(part.column(1))
            for label in (0, 1):
                found, often = np.unique(bucket[toxic[row] == label], return_counts=True)
                counts[label, found] += often.astype(np.int32)
    some = np.flatnonzero(counts.any(axis=0))
    for first in range(0, len(some), 100_000):
        buckets = some[first : first + 100_000]
        clean, with_toxic = counts[:, buckets].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(with_toxic), pa.array(clean)], ["bucket", "toxic", "clean"])


def fit_logistic(row: np.ndarray, column: np.ndarray, values: np.ndarray, label: np.ndarray):
    """Weights and bias of penalised logistic regression, by accelerated gradient steps.

    Document ``row[i]`` has feature ``column[i]``, whose value is the same in every
    document.  The entries are read in slices, so that only the two lists of
    numbers themselves take memory.
    """
    slices = [slice(i, i + FIT_SLICE) for i in range(0, len(row), FIT_SLICE)]

    def per_document(weights: np.ndarray) -> np.ndarray:
        scaled = weights[:-1] * values
        return weights[-1] + sum((np.bincount(row[s], scaled[column[s]], len(label)) for s in slices), np.zeros(len(label)))

    def per_feature(errors: np.ndarray) -> np.ndarray:
        sums = sum((np.bincount(column[s], errors[row[s]], len(values)) for s in slices), np.zeros(len(values)))
        return np.append(values * sums, errors.sum())

    weights = momentum = np.zeros(len(values) + 1)
    # Largest curvature, by power iteration on the squared design matrix.
    direction = np.ones(len(weights))
    for _ in range(20):
        direction = per_feature(per_document(direction / np.linalg.norm(direction)))
    step = 4 * len(label) / max(np.linalg.norm(direction), 1e-9)
    for k in range(FIT_ROUNDS):
        error = 1 / (1 + np.exp(-np.clip(per_document(momentum), -50, 50))) - label
        ahead = momentum - step * (per_feature(error) / len(label) + PENALTY * momentum)
        momentum, weights = ahead + k / (k + 3) * (ahead - weights), ahead
    return weights[:-1], weights[-1]


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fits the classifier on documents whose ``labels.toxic`` is 0 or 1.

    Uses about ``most_documents`` of them at most, spread by a hash of the id.
    Each class may fill half of that, and what the rarer one leaves free goes to
    the other, so a rare class stays whole.  Scores keep to the classes' shares
    in all labels.  When nothing tells the classes apart, as without toxic or
    without clean rows, every text scores 0.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    all_toxic, all_clean = sizes.get(1, 0), sizes.get(0, 0)
    share_toxic, share_clean = (
        min(1.0, max(most_documents / 2, most_documents - other) / max(1, own))
        for own, other in ((all_toxic, all_clean), (all_clean, all_toxic))
    )
    if min(share_toxic, share_clean) < 1:
        share = F.when(F.col("toxic") == 1, share_toxic).otherwise(share_clean)
        chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The sample of labels is bounded, so it may be sent to every task.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    counts = rows.mapInArrow(_count_task, "bucket bigint, toxic bigint, clean bigint").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    classes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = classes.get(1, 0), classes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel.of([], [], -np.inf)
    rate_toxic, rate_clean = F.col("toxic") / n_toxic, F.col("clean") / n_clean
    both = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    apart = F.abs(rate_toxic - rate_clean) / F.sqrt(both * (1 - both) + 1e-6)
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("clean") + 1) / (n_clean + 2))
    best = (
        counts.where("toxic + clean >= 2").select("bucket", ratio.alias("ratio"), apart.alias("apart"))
        .orderBy(F.desc("apart"), "bucket").limit(FEATURES).toPandas()
    )
    best = best[best["ratio"] != 0].sort_values("bucket")
    slots, ratios = best["bucket"].to_numpy(), best["ratio"].to_numpy()
    if not len(slots):
        return ToxicityModel.of([], [], -np.inf)

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros(1 << BUCKET_BITS, bool)
        kept[slots] = True
        for part in (p for batch in batches for p in small_batches(batch, 1, PART_BYTES)):
            row, bucket = features_of(part.column(1), kept)
            cuts, place = np.searchsorted(row, np.arange(part.num_rows + 1)), np.searchsorted(slots, bucket).astype(SLOT)
            listed = [place[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(listed, pa.binary())], ["toxic", "places"])

    sample = rows.mapInArrow(list_features, "toxic int, places binary").toPandas()
    label, lengths = sample["toxic"].to_numpy(float), sample["places"].map(len).to_numpy() // SLOT.itemsize
    column = np.frombuffer(b"".join(sample.pop("places")), SLOT).astype(np.int64)
    found, bias = fit_logistic(np.repeat(np.arange(len(label)), lengths), column, ratios, label)
    return ToxicityModel.of(slots, found * ratios, float(bias + np.log(share_clean / share_toxic)))


def toxicity_of(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """The score of whole texts from 0 to 1; a null text scores like an empty one."""
    # Most weights are zero, so only the others travel.
    slots = np.flatnonzero(model.weights)
    shared = docs.sparkSession.sparkContext.broadcast((slots, model.weights[slots], model.bias))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = ToxicityModel.of(*shared.value)
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            yield pa.array(np.concatenate([np.empty(0), *(own.scores(b.column(0)) for b in small_batches(batch, 0, PART_BYTES))]))

    return score(F.coalesce(text.cast("string"), F.lit("")))
