"""Encoding with a SentencePiece merge model, with seeded merge dropout, and decoding without loss.

Merges wait in an agenda, best score first.  With dropout, a hash of the seed,
the document and the place decides for each occurrence of a word which merges
are passed over, so a word varies within a text and between seeds, and a text is
segmented the same way whenever the seed is the same.  Any segmentation decodes
to the text it came from.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.llm.arrow_text import binary_slices, small_batches, take_ranges, text_bytes
from ridelog.llm.shingles import mix

BLANK = "▁"
# A blank sign that a text itself holds: no piece contains it, so it is spelled in bytes.
WRITTEN_BLANK = "\0" + BLANK
LONG_CHUNK = 64  # bytes; longer chunks seldom repeat, so none of their segmentations is remembered
REMEMBERED_CHUNKS = 200_000  # some 60 MB
# Words that the library's own encoder may segment: it reads a blank sign as a blank, and other white space is left to the chunks' own rules.
PLAIN_WORD = re.compile(rb" (?:(?!\xe2\x96\x81)[^\x00-\x20])+")
NEVER = float("inf")  # the place of two signs that no piece joins


def _gaps(keys: np.ndarray, draw: int | np.ndarray, dropout: float) -> np.ndarray:
    """How many merges are kept before the next skipped one, when each is skipped with probability ``dropout``."""
    drawn = mix(keys + np.asarray(draw, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    even = ((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
    with np.errstate(divide="ignore"):
        return np.minimum(np.log(even) / np.log1p(-dropout), 1 << 20).astype(np.int64)


class MergeModel:
    """The pieces of a model file, and an encoder that remembers how it segmented chunks of text."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        self.ids = {model.id_to_piece(i): i for i in ids if not special[i]}
        self.order = {piece: -model.get_score(i) for piece, i in self.ids.items()}  # merges with lower numbers come first
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.spelled = [b"" if special[i] else model.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.byte_ids = set(self.bytes.values())
        self.known: dict[bytes | tuple[bytes, tuple[int, ...]], tuple[bytes, int]] = {}

    def segment(self, chunk: str, skips: Collection[int] = ()) -> tuple[list[int], int]:
        """Token ids of a chunk and how many merges came up; those whose places in that order are in ``skips`` are passed over."""
        if BLANK in chunk:
            signs = [BLANK if c == " " else WRITTEN_BLANK if c == BLANK else c for c in chunk]
        else:
            signs = list(chunk.replace(" ", BLANK))
        merge = self._merge_short if len(signs) <= LONG_CHUNK else self._merge_long
        signs, came_up = merge(signs, skips)
        ids = []
        for sign in signs:
            if sign in self.ids:
                ids.append(self.ids[sign])
            else:
                ids.extend(self.bytes[b] for b in (BLANK if sign == WRITTEN_BLANK else sign).encode())
        return ids, came_up

    def _merge_short(self, signs: list[str], skips: Collection[int]) -> tuple[list[str], int]:
        """Merges with the places of all pairs in a plain list: the fastest way for a word, but quadratic in its length."""
        order, came_up = self.order.get, 0
        waiting = [order(a + b, NEVER) for a, b in pairwise(signs)]
        while waiting and (best := min(waiting)) < NEVER:
            at = waiting.index(best)
            came_up += 1
            if came_up - 1 in skips:
                waiting[at] = NEVER
                continue
            signs[at] += signs.pop(at + 1)
            del waiting[at]
            if at < len(waiting):
                waiting[at] = order(signs[at] + signs[at + 1], NEVER)
            if at:
                waiting[at - 1] = order(signs[at - 1] + signs[at], NEVER)
        return signs, came_up

    def _merge_long(self, signs: list[str], skips: Collection[int]) -> tuple[list[str], int]:
        """The same merges with an agenda, for chunks of any length."""
        after, before = list(range(1, len(signs) + 1)), list(range(-1, len(signs) - 1))
        agenda: list[tuple[float, int, int, str]] = []
        order, skipped, came_up = self.order, set(skips), 0

        def consider(left: int, right: int) -> None:
            joined = signs[left] + signs[right]
            if joined in order:
                heapq.heappush(agenda, (order[joined], left, right, joined))

        for i in range(len(signs) - 1):
            consider(i, i + 1)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if after[left] != right or signs[left] + signs[right] != joined:
                continue
            came_up += 1
            if came_up - 1 in skipped:
                continue
            signs[left], signs[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(signs):
                before[after[left]] = left
                consider(left, after[left])
            if before[left] >= 0:
                consider(before[left], left)
        return [sign for sign in signs if sign], came_up

    def _chunk(self, chunk: bytes, skips: tuple[int, ...] = ()) -> tuple[bytes, int]:
        """``segment`` with ids as bytes, remembered: the result depends on nothing but the chunk and what is skipped."""
        at = (chunk, skips) if skips else chunk
        if (found := self.known.get(at)) is None:
            ids, came_up = self.segment(chunk.decode(), skips)
            found = struct.pack(f"<{len(ids)}I", *ids), came_up
            if len(self.known) < REMEMBERED_CHUNKS and len(chunk) <= LONG_CHUNK:
                self.known[at] = found
        return found

    def _undropped(self, chunks: list[bytes]) -> list[tuple[bytes, int]]:
        """``segment`` of each chunk with no merge passed over; the library's encoder takes the new words, many in one call."""
        new = [c for c in chunks if c not in self.known and PLAIN_WORD.fullmatch(c)]
        words, found = [c.decode() for c in new], {}
        for chunk, word, ids in zip(new, words, self.model.encode([w[1:] for w in words], num_threads=1), strict=True):
            # Each merge leaves one sign less.  That does not hold for signs spelled in bytes, nor if the model rewrites its text.
            if self.byte_ids.isdisjoint(ids) and b"".join([self.spelled[i] for i in ids]) == chunk:
                found[chunk] = struct.pack(f"<{len(ids)}I", *ids), len(word) - len(ids)
        kept = [c for c in found if len(c) <= LONG_CHUNK][: max(0, REMEMBERED_CHUNKS - len(self.known))]
        self.known.update((c, found[c]) for c in kept)
        return [found.get(c) or self._chunk(c) for c in chunks]

    def _vary(self, which: np.ndarray, chunks: list[bytes], found: list[tuple[bytes, int]], keys: np.ndarray, dropout: float) -> np.ndarray:
        """Draws the skipped merges of every occurrence by its own key; appends new segmentations to ``found`` and says which to use."""
        used, skips = which.copy(), [()] * len(chunks)
        came_up, lengths = np.array([n for _, n in found]), np.array([len(c) for c in chunks])
        long = lengths[which] > LONG_CHUNK
        for i in np.flatnonzero(long).tolist():
            # No more merges come up than three for each sign.
            gaps = _gaps(keys[i], np.arange(3 * lengths[which[i]]), dropout)
            places = np.cumsum(gaps + 1) - 1
            ids, n = self.segment(chunks[which[i]].decode(), places[places < len(places)].tolist())
            used[i] = len(found)
            found.append((np.array(ids, "<u4").tobytes(), n))
        active, place, draw = np.flatnonzero(~long), np.full(len(which), -1), 0
        origin = list(range(len(chunks))) + [-1] * (len(found) - len(chunks))
        skips += [()] * (len(found) - len(chunks))
        came_up = np.append(came_up, np.zeros(len(found) - len(chunks), np.int64))
        while len(active):
            place[active] += 1 + _gaps(keys[active], draw, dropout)
            active = active[place[active] < came_up[used[active]]]
            pairs, at = np.unique((used[active] << 16) | place[active], return_inverse=True)
            used[active] = len(found) + at
            for before, skip in zip((pairs >> 16).tolist(), (pairs & 0xFFFF).tolist(), strict=True):
                origin.append(origin[before])
                skips.append((*skips[before], skip))
                found.append(self._chunk(chunks[origin[-1]], skips[-1]))
            came_up = np.append(came_up, np.array([n for _, n in found[len(came_up) :]], np.int64))
            draw += 1
        return used

    def encode(self, texts: pa.Array, row_keys: np.ndarray, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and their offsets.  A text begins with a blank that decoding removes."""
        data, rows = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(rows), np.int64)
        filled = rows[:-1] < rows[1:]
        data = np.insert(data, rows[:-1][filled], 0x20)
        rows = rows + np.concatenate([[0], np.cumsum(filled)])
        # No piece continues after a blank or line feed that follows other text, so chunks begin there.
        gap = (data == 0x20) | (data == 0x0A)
        begins = gap.copy()
        begins[1:] &= ~gap[:-1]
        begins[rows[:-1][filled]] = True
        starts = np.append(np.flatnonzero(begins), len(data))
        coded = binary_slices(data, starts).dictionary_encode()
        which, chunks = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        found, used = self._undropped(chunks), which
        if dropout:
            row = np.searchsorted(rows, starts[:-1], "right") - 1
            place = starts[:-1] - rows[row]
            used = self._vary(which, chunks, found, mix(row_keys[row] ^ mix(place.astype(np.uint64) + mix(np.array([seed], np.uint64)))), dropout)
        coded_ids = [ids for ids, _ in found]
        sizes = np.fromiter(map(len, coded_ids), np.int64, len(coded_ids)) // 4
        ids = take_ranges(np.frombuffer(b"".join(coded_ids), np.uint32), (np.cumsum(sizes) - sizes)[used], sizes[used])
        return ids, np.concatenate([[0], np.cumsum(sizes[used])])[np.searchsorted(starts, rows)]

    def decode(self, ids: np.ndarray) -> str:
        """The text whose encoding ``ids`` is."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=4)
def model_for(model_file: str, dropout: float = 0.0, seed: int = 0) -> MergeModel:
    """One model for each Python worker and setting, as remembered chunks hold for one setting."""
    return MergeModel(model_file)


def encode_texts(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, text, ids) with the token ids of each whole text as little-endian unsigned 32-bit integers.

    ``dropout`` is the share of merges passed over; at 0 the result is the
    model's own segmentation.  A null text stays null and, like an empty one,
    has no ids.  Rows without ``doc_id`` and repeated rows are encoded like any other.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_for(model_file, dropout, seed)
        for batch in batches:
            for part in small_batches(batch, 1):
                keys = mix(part.column(0).fill_null(-1).to_numpy().view(np.uint64))
                ids, offsets = model.encode(part.column(1), keys, dropout, seed)
                raw = binary_slices(ids.view(np.uint8), 4 * offsets).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), raw], ["doc_id", "text", "ids"])
        model.known.clear()  # the worker may serve other work next

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(task, "doc_id bigint, text string, ids binary")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text that ``ids`` stand for, to the columns doc_id, text and ids."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_for(model_file)
        for batch in batches:
            texts = [model.decode(np.frombuffer(x.as_buffer(), np.uint32)) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "text", "ids", "decoded"])

    return encoded.select("doc_id", "text", "ids").mapInArrow(task, "doc_id bigint, text string, ids binary, decoded string")
