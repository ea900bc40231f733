"""Texts rearranged for fill-in-the-middle training, and restored from that.

A text is cut twice between units (a run of ASCII letters, or any other single
character) into prefix, middle and suffix.  The three stay in one byte array:
markers are put in front of each part, and the parts change places by rotation,
which is three reversals of byte ranges.  Rotating back restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelog.llm.arrow_text import small_batches

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


def exchange(data: bytearray, first: int, second: int, end: int) -> None:
    """Swaps the neighbouring blocks ``data[first:second]`` and ``data[second:end]`` in place."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((first, second), (second, end), (first, end)):
        view[a:b] = view[a:b][::-1]


def unit_starts(text: np.ndarray) -> np.ndarray:
    """Where each unit of a UTF-8 text begins."""
    letter = ((text | 32) >= ord("a")) & ((text | 32) <= ord("z"))
    begins = (text & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def rearrange(text: bytes, key: str) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, characters of the prefix, of the middle, rearranged text), drawn by a hash of ``key``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    n = len(starts)
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", None, None, text
    a, b = np.append(starts, len(text))[sorted((draws[0] % (n + 1), draws[1] % (n + 1)))].tolist()
    out = bytearray(text)
    for place, marker in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        out[place:place] = marker
    middle, suffix = a + 3, b + 6
    form = "spm" if draws[3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
    exchange(out, middle if form == "psm" else 0, suffix, len(out))
    return n, form, characters(data[:a]), characters(data[a:b]), bytes(out)


def restore(text: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given."""
    if form == "plain":
        return text
    out = bytearray(text)
    suffix, behind = out.index(SUFFIX), out.index(MIDDLE if form == "psm" else PREFIX)
    exchange(out, suffix, behind, len(out))
    for marker in (SUFFIX, MIDDLE, PREFIX):
        place = out.index(marker)
        del out[place : place + 3]
    return bytes(out)


def to_infilling(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every document as ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the units.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain`` for texts left as they are: a tenth of
    them, empty or null ones, and those that spell a marker, which could not be
    told apart.  Cuts and form depend on ``seed`` and ``doc_id`` alone, so rows
    that repeat an id and text come out alike; a null id counts as an empty one.
    Texts are taken whole, whatever their length; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, 1):
                ids = part.column(0).to_pylist()
                texts = part.column(1).cast(pa.large_binary()).to_pylist()
                made = [rearrange(t or b"", f"{seed}:{'' if i is None else i}") for i, t in zip(ids, texts)]
                n, form, prefix, middle, output = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                        pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, schema)


def from_infilling(rearranged: DataFrame) -> DataFrame:
    """The rows of :func:`to_infilling` with the original text as ``restored``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, batch.schema.get_field_index("output")):
                texts = part.column("output").cast(pa.large_binary()).to_pylist()
                restored = [restore(t, form) for t, form in zip(texts, part.column("form").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(restored, pa.binary()).cast(pa.string())], names=[*part.schema.names, "restored"]
                )

    return rearranged.mapInArrow(rows, StructType([*rearranged.schema, StructField("restored", StringType())]))
