"""Bloom filters built by tasks, merged slice by slice, and sent to every task.

A filter has a fixed largest size.  A table that overfills it gets more false
positives, never a false negative, so callers get the same result at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BITS = 1 << 20
LARGEST_FILTER_BITS = 1 << 28
BITS_PER_ROW = 16
SLICE = "slice int, once binary, again binary"


def filter_bits(rows: int) -> int:
    """Filter size for a number of rows: a power of two, bounded by :data:`LARGEST_FILTER_BITS`."""
    return min(LARGEST_FILTER_BITS, max(SLICE_BITS, 1 << (BITS_PER_ROW * rows).bit_length()))


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of each 64-bit key."""
    keys = keys.view(np.uint64)
    return np.stack([keys & np.uint64(bits - 1), (keys >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


def _bitmap(places: np.ndarray) -> np.ndarray:
    bitmap = np.zeros(SLICE_BITS, bool)
    bitmap[places] = True
    return np.packbits(bitmap)


def _set_bits(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        places, hits = np.unique(_places(batch.column(0).to_numpy(), bits), return_counts=True)
        cuts = np.searchsorted(places, np.arange(0, bits + 1, SLICE_BITS))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            at, often = places[cuts[i] : cuts[i + 1]] - i * SLICE_BITS, hits[cuts[i] : cuts[i + 1]] > 1
            row = {"slice": i, "once": pack(_bitmap(at).tobytes()), "again": pack(_bitmap(at[often]).tobytes())}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("slice", pa.int32()), ("once", pa.binary()), ("again", pa.binary())]))


def _merge_bits(batches: Iterator[pa.RecordBatch], repeated: bool) -> Iterator[pa.RecordBatch]:
    """Merges the rows of each slice, which arrive in order of slice; holds one slice at a time."""
    unpack, now, once, again = zstandard.ZstdDecompressor().decompress, None, None, None

    def merged() -> pa.RecordBatch:
        row = {"slice": now, "bits": (again if repeated else once).tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([("slice", pa.int32()), ("bits", pa.binary())]))

    for batch in batches:
        for row in batch.to_pylist():
            if row["slice"] != now:
                if now is not None:
                    yield merged()
                now, once, again = row["slice"], np.zeros(SLICE_BITS // 8, np.uint8), np.zeros(SLICE_BITS // 8, np.uint8)
            seen = np.frombuffer(unpack(row["once"]), np.uint8)
            again |= np.frombuffer(unpack(row["again"]), np.uint8) | (once & seen)
            once |= seen
    if now is not None:
        yield merged()


def bloom_filter(rows: DataFrame, column: str, repeated: bool = False) -> Callable[[Column], Column]:
    """A function that makes a column true for every value in ``rows``, and for few others.

    With ``repeated`` it is true for every value that occurs more than once.
    """
    keys = rows.select(F.xxhash64(column).alias("key"))
    bits = filter_bits(rows.count())
    slices = (
        keys.mapInArrow(lambda b: _set_bits(b, bits), SLICE)
        .repartition(bits // SLICE_BITS, "slice")
        .sortWithinPartitions("slice")
        .mapInArrow(lambda b: _merge_bits(b, repeated), "slice int, bits binary")
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in slices.toLocalIterator():  # at most LARGEST_FILTER_BITS in all
        first = row["slice"] * SLICE_BITS // 8
        bitmap[first : first + SLICE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def maybe(key: pd.Series) -> pd.Series:
        places = _places(key.to_numpy(np.int64), bits)
        return pd.Series(((shared.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=0))

    return lambda value: maybe(F.xxhash64(value))
