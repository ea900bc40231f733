"""Hashed five-word shingles of whole texts, for a column of texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from ridelog.llm.arrow_text import binary_slices, text_bytes

SHINGLE_WORDS = 5

# A-Z as a-z; tab, line feed, vertical tab, form feed and carriage return as a blank.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[9:14] = 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, end to end, and the offsets of the texts.

    Words are separated by blanks, tabs and line ends; A-Z count as a-z.
    """
    data, rows = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(rows), np.int64)
    data = FOLDED[data]
    inside = data != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = rows[:-1][rows[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    letters_before = np.concatenate([[0], np.cumsum(inside)])
    words = binary_slices(data[inside], np.append(letters_before[starts], letters_before[-1])).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    return hashes[words.indices.to_numpy()], np.searchsorted(starts, rows)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words has its whole sequence as one shingle; a
    text without words has none.
    """
    words, rows = word_hashes(texts)
    rolled = np.zeros(len(words), np.uint64)
    for place in range(SHINGLE_WORDS):
        rolled[: len(words) - place] += mix(words[place:] + np.uint64(place)) * np.uint64(2 * place + 1)
    rolled = mix(rolled)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            sets.append(np.array([xxhash.xxh64_intdigest(words[a:b].tobytes())], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
