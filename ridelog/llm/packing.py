"""Packing documents into training sequences by length patterns.

Documents are cut into pieces no longer than a sequence.  A pattern is a few
lengths that fill a sequence exactly; non-negative least squares finds how
often each pattern should be used so that the patterns together use up the
histogram of lengths.  The counts are rounded, and the pieces left over are
packed best-fit, longest first.

Only the histogram, one number for each possible length, reaches the driver.
The plan it returns speaks of "the n-th piece of this length", so every task
places its own pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.llm.arrow_text import binary_slices
from ridelog.llm.storage import stored
from ridelog.llm.token_ids import encoded_rows

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, nth bigint"
FIT_ROUNDS = 300


def length_patterns(full: int) -> np.ndarray:
    """All ways to fill ``full`` with one, two or three lengths; unused places are 0."""
    first = np.arange(0, full // 3 + 1)
    seconds = [np.arange(max(i, 0 if i == 0 else 1), (full - i) // 2 + 1) for i in first]
    i = np.repeat(first, [len(s) for s in seconds])
    j = np.concatenate(seconds)
    return np.stack([i, j, full - i - j], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Non-negative repeats x of the patterns that make ``patterns x`` close to the histogram in least squares.

    Multiplicative updates keep x non-negative and never raise the error.
    Index 0 of the histogram stands for unused places and is ignored.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    target = wanted[patterns].sum(axis=1)
    repeats = target / max(1.0, 3.0 * len(wanted))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(wanted))
        made[0] = 0
        repeats *= target / np.maximum(made[patterns].sum(axis=1), 1e-12)
    return repeats


@dataclass
class PackingPlan:
    """Runs of places: pieces ``rank .. rank + count - 1`` of a length go to consecutive sequences at one offset."""

    full: int
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    used: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def _use_patterns(plan: PackingPlan, left: np.ndarray) -> None:
    patterns = length_patterns(plan.full)
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
    for p in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
        lengths, times = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        count = int(min(repeats[p], (left[lengths] // times).min()))
        if count:
            left[lengths] -= count * times
            sequence, offset = plan.open(count), 0
            for length in np.repeat(lengths, times).tolist():
                plan.put(length, count, sequence, offset)
                offset += length


def _best_fit(plan: PackingPlan, left: np.ndarray) -> None:
    """Places what is left, longest first, each into the fullest sequence with room; equal pieces go together."""
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in range(plan.full, 0, -1):
        count = int(left[length])
        for space in range(length, plan.full):
            while count and room[space]:
                sequence, held = room[space].pop()
                now = min(count, held)
                plan.put(length, now, sequence, plan.full - space)
                room[space - length].append((sequence, now))
                if held > now:
                    room[space].append((sequence + now, held - now))
                count -= now
        each = plan.full // length
        for new, holding in ((count // each, each), (int(count % each > 0), count % each)):
            if new:
                sequence = plan.open(new)
                for k in range(holding):
                    plan.put(length, new, sequence, k * length)
                room[plan.full - holding * length].append((sequence, new))


def plan_packing(histogram: np.ndarray, full: int) -> PackingPlan:
    """A place for every piece of a histogram (index: length, value: number of pieces)."""
    plan, left = PackingPlan(full), histogram.astype(np.int64).copy()
    _use_patterns(plan, left)
    _best_fit(plan, left)
    return plan


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, full: int):
    seen, part = np.zeros(full + 1, np.int64), TaskContext.get().partitionId()
    for doc_ids, ids, offsets in encoded_rows(batches, tokenizer_file, end_id):
        tokens = np.diff(offsets)
        pieces = -(-tokens // full)
        row = np.repeat(np.arange(len(tokens)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = tokens - (pieces - 1) * full
        length = np.where(number == 0, first[row], full)
        order = np.argsort(length, kind="stable")
        counts = np.bincount(length, minlength=full + 1)
        nth = np.empty(len(row), np.int64)
        nth[order] = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        nth += seen[length]
        seen += counts
        raw = binary_slices(ids.astype("<u4", copy=False).view(np.uint8), 4 * np.concatenate([[0], np.cumsum(length)]))
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(row)),
                pa.array(number, pa.int32()),
                pa.array(np.where(number == 0, 0, first[row] + (number - 1) * full)),
                pa.array(length),
                raw.cast(pa.binary()),
                pa.array(np.full(len(row), part, np.int32)),
                pa.array(nth),
            ],
            ["doc_id", "piece", "start", "length", "ids", "part", "nth"],
        )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, full: int = 1024) -> DataFrame:
    """Packs the whole ``text`` of every document into sequences of at most ``full`` tokens.

    Each document is encoded and ended with ``end_id``; a null or empty text is
    that id alone.  Only documents longer than a sequence are cut, into pieces
    of ``full`` tokens after a first one that may be shorter.  Returns one row
    for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset`` (its place there, without gaps).
    Repeated rows and rows without ``doc_id`` are packed like any other.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(lambda b: _cut(b, tokenizer_file, end_id, full), PIECES), "pieces")
    per_task = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = np.zeros(full + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `full` rows
        histogram[row["length"]] = row["n"]
    runs = np.array(sorted(plan_packing(histogram, full).runs) or [(0, 0, 0, 0, 0)], np.int64)
    plan = docs.sparkSession.sparkContext.broadcast(runs)  # a bounded number of runs, whatever the corpus

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        of_length, of_rank, _, sequence, offset = plan.value.T
        run = np.searchsorted((of_length << 44) + of_rank, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + rank.to_numpy() - of_rank[run], "offset": offset[run]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return (
        pieces.join(bases, ["length", "part"])
        .withColumn("place", place("length", F.col("base") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
    )
