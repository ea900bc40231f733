"""Token ids of whole texts by a ``tokenizers`` file, encoding most distinct pieces of text once per Python worker.

Merges never cross a gap between words, so a text may be cut where a run of
spaces or line feeds begins, each piece encoded alone, and the ids joined.
Texts with any other white space are encoded whole, because there the rules of
a split pattern may look across the gap, and so are texts that spell a special
token.  So the ids are those of the library's own call for the text alone,
whatever other texts a task reads.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridelog.llm.arrow_text import binary_slices, small_batches, take_ranges, text_bytes

OTHER_SPACE = re.compile(r"[^\S \n]")
# Bytes that white space other than space and line feed can begin with in UTF-8.
MAY_BEGIN_OTHER_SPACE = np.isin(np.arange(256), [*range(0x09), *range(0x0B, 0x20), 0xC2, 0xE1, 0xE2, 0xE3])
# Where no piece of a vocabulary joins letters and stops, texts are cut between them too, so that fewer pieces differ.
LETTER, STOP = 2, 3
JOINED = re.compile(r"[A-Za-z][.,;:!?()]|[.,;:!?()][A-Za-z]")
KIND = np.zeros(256, np.uint8)
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KIND[list(b".,;:!?()")] = STOP
REMEMBERED_BYTES = 64_000_000
PIECE_BYTES = 200  # what remembering a piece takes besides its text and ids
# Few pieces a string, since the library slows down on strings with many special tokens; many strings a call.
PIECES_PER_STRING = 50
STRINGS_PER_CALL = 200
TEXT_BYTES = 4_000_000  # larger parts share more words


class TextEncoder:
    """Encodes columns of text; remembers the ids of pieces between calls, up to :data:`REMEMBERED_BYTES`."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile(b"|".join(re.escape(t.encode()) for t in special.values()), re.IGNORECASE)
        # A special token between pieces keeps them apart, so one call encodes many.
        self.mark_id = max(special)
        self.mark = special[self.mark_id]
        joins = any(JOINED.search(piece) for piece in self.tokenizer.get_vocab(with_added_tokens=False))
        self.kind = np.zeros(256, np.uint8) if joins else KIND
        self.known: dict[bytes, bytes] = {}
        self.room = REMEMBERED_BYTES

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        fresh: dict[bytes, bytes] = {}
        parts = [pieces[i : i + PIECES_PER_STRING] for i in range(0, len(pieces), PIECES_PER_STRING)]
        for first in range(0, len(parts), STRINGS_PER_CALL):
            some = parts[first : first + STRINGS_PER_CALL]
            strings = [self.mark.join(p.decode() for p in part) for part in some]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(strings, add_special_tokens=False), strict=True):
                ids = np.array(found.ids, np.uint32)
                cuts = np.flatnonzero(ids == self.mark_id)
                if len(cuts) != len(part) - 1:  # a text spells the mark itself
                    fresh.update((p, self._whole(p.decode()).tobytes()) for p in part)
                    continue
                raw, bounds = ids.tobytes(), [-1, *cuts.tolist(), len(ids)]
                for piece, a, b in zip(part, bounds, bounds[1:], strict=False):
                    fresh[piece] = raw[4 * a + 4 : 4 * b]
        return fresh

    def _lookup(self, pieces: list[bytes]) -> list[bytes]:
        fresh = self._learn([p for p in pieces if p not in self.known])
        if self.room > 0:
            self.known.update(fresh)
            self.room -= sum(len(p) + len(ids) + PIECE_BYTES for p, ids in fresh.items())
            return [self.known[p] for p in pieces]
        return [self.known.get(p) or fresh.get(p, b"") for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end (unsigned 32-bit), and the offsets of the rows; a null text is empty."""
        data, rows = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(rows), np.int64)
        gap = (data == 0x20) | (data == 0x0A)
        begins = gap.copy()
        begins[1:] &= ~gap[:-1]
        kind = self.kind[data]
        begins[1:] |= kind[1:] * kind[:-1] == LETTER * STOP
        begins[rows[:-1][rows[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(begins), len(data))
        coded = binary_slices(data, starts).dictionary_encode()
        found = self._lookup(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat, which = np.frombuffer(b"".join(found), np.uint32), coded.indices.to_numpy()
        lengths = sizes[which]
        ids = take_ranges(flat, (np.cumsum(sizes) - sizes)[which], lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, rows)]
        return self._mend(data, rows, ids, offsets)

    def _mend(self, data, rows, ids, offsets):
        """Encodes whole the rows that spell a special token or hold white space other than spaces and line feeds."""
        whole = {}
        special = {int(np.searchsorted(rows, m.start(), "right")) - 1 for m in self.special.finditer(data)}
        spots = np.flatnonzero(MAY_BEGIN_OTHER_SPACE[data])
        for row in {*np.unique(np.searchsorted(rows, spots, "right") - 1).tolist(), *special}:
            text = data[rows[row] : rows[row + 1]].tobytes().decode()
            if row in special or OTHER_SPACE.search(text):
                whole[row] = self._whole(text)
        if not whole:
            return ids, offsets
        parts = [whole.get(i, ids[a:b]) for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, changed_at: int) -> TextEncoder:
    return TextEncoder(tokenizer_file)


def encoder_for(tokenizer_file: str) -> TextEncoder:
    """The encoder that a Python worker keeps from task to task, so that later tasks know the words of earlier ones."""
    return _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)


def encoded_rows(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int):
    """Yields (id column, ids end to end, offsets) for batches of (id, text), the end id appended to each text."""
    encoder = encoder_for(tokenizer_file)
    for batch in batches:
        for rows in small_batches(batch, 1, TEXT_BYTES):
            ids, offsets = encoder.encode(rows.column(1))
            ids = np.insert(ids, offsets[1:], np.uint32(end_id))
            yield rows.column(0), ids, offsets + np.arange(len(offsets))
    pa.default_memory_pool().release_unused()
