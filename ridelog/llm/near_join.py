"""Similarity join of documents on word shingles through parity sketches.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.75.

*Sketches.*  A set is sketched by XOR: each shingle flips one bit of a bit
sketch and is XORed, as a 64-bit hash, into one block of a row of blocks.
Shingles that two sets share cancel out, so neither the differing bits nor the
differing blocks can outnumber the shingles the sets do not share.

*Pigeonhole join.*  Similar sets differ in few shingles for their size.  Within a
band of sizes all sets have equally many blocks, more of them filled than the
difference can touch, so similar sets agree in a filled block, and one such
block is among the first ``size // 3 + 1`` of each in any fixed order.  Only these
are joined.  Blocks seen often in a sample come last in the order, which keeps
common passages out of the join without losing a link.

*Verification.*  Pairs that the bit sketches allow are compared exactly.  In each
bucket every set first meets one pivot; only sets that are still in different
components afterwards meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.llm.arrow_text import small_batches
from ridelog.llm.bloom import bloom_filter
from ridelog.llm.shingles import mix, shingle_sets
from ridelog.llm.storage import stored
from ridelog.operators.components import connected_components

# Sketches have four bits or more for each shingle, so that they tell sets apart at any size.
LEAST_SKETCH_BITS = 1 << 10
MOST_SKETCH_BITS = 1 << 18
SMALLEST_BAND = 64
SMALL_SET_BLOCKS = 1 << 20
SAMPLE_DOCUMENTS = 5_000
COMMON_BLOCKS = 200_000
PAIR_SLICE = 256

SETS = "doc_id bigint, n_shingles bigint, set_id bigint, sketch binary, keys array<bigint>"
MEMBERS = "doc_id bigint, set_id bigint, shingles binary"
PAIRS = "a bigint, b bigint"


def similar(shared, size_a, size_b):
    """Whether 100 times the intersection is at least 75 times the union."""
    return 100 * shared >= 75 * (size_a + size_b - shared)


def bands(size: int) -> list[int]:
    """The bands a set belongs to, named by their upper size; a second one where smaller partners lie below the first."""
    top = SMALLEST_BAND
    while size >= top:
        top *= 4
    return [top, top // 4] if top > SMALLEST_BAND and 3 * size < 4 * (top // 4) else [top]


def filled_blocks(shingles: np.ndarray, band: int) -> np.ndarray:
    """A hash of each filled block of a set's sketch, its place and band included."""
    blocks = SMALL_SET_BLOCKS if band == SMALLEST_BAND else band
    place = shingles & np.uint64(blocks - 1)
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    content = np.bitwise_xor.reduceat(mix(shingles[order]), first)
    return mix(content ^ mix(place[first] + (np.uint64(band) << np.uint64(32))))


def join_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The blocks of a set that take part in the join; ``common`` (sorted) come last in the order."""
    keys = []
    for band in bands(len(shingles)):
        filled = np.sort(filled_blocks(shingles, band))
        if len(common):
            often = common[np.minimum(np.searchsorted(common, filled), len(common) - 1)] == filled
            filled = np.concatenate([filled[~often], filled[often]])
        keys.append(filled[: len(shingles) // 3 + 1])
    return np.concatenate(keys).view(np.int64)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """The parity of the shingles that fall on each bit; larger sets have longer sketches."""
    bits = min(MOST_SKETCH_BITS, max(LEAST_SKETCH_BITS, 1 << (4 * len(shingles)).bit_length()))
    flips = np.bincount((shingles >> np.uint64(40)).astype(np.int64) & (bits - 1), minlength=bits)
    return np.packbits((flips & 1).astype(bool)).tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch brought to ``size`` bytes, as 64-bit words: the same as if it had been made with so many bits."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def sketch_distance(one: bytes, other: bytes) -> int:
    """In how many bits two sketches differ, at the length of the shorter one."""
    size = min(len(one), len(other))
    return int(np.bitwise_count(folded(one, size) ^ folded(other, size)).sum())


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash that stands for the whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        for part in small_batches(batch, 1):
            yield part.column(0).to_pylist(), shingle_sets(part.column(1))


def common_blocks(texts: DataFrame) -> np.ndarray:
    """Blocks that several documents of a bounded sample share.  They only affect the order of the join."""
    share = SAMPLE_DOCUMENTS / max(1, texts.count())
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches):
            found = [filled_blocks(s, band) for s in sets if len(s) for band in bands(len(s))]
            found = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], ["key"])

    counted = sample.mapInArrow(blocks, "key bigint").groupBy("key").agg(F.count("*").alias("n")).where("n >= 3")
    rows = counted.orderBy(F.desc("n"), "key").limit(COMMON_BLOCKS).toPandas()
    return np.sort(rows["key"].to_numpy(np.int64).view(np.uint64))


def _keys_task(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # copies within a task send their keys once
    for doc_ids, sets in _sets(batches):
        ids, keys = [], []
        for doc_id, shingles in zip(doc_ids, sets, strict=True):
            ids.append(set_id(shingles) if len(shingles) and doc_id is not None else None)
            keys.append(np.empty(0, np.int64) if ids[-1] is None or ids[-1] in seen else join_keys(shingles, common))
            seen.add(ids[-1])
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                pa.array([bit_sketch(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
            ],
            ["doc_id", "n_shingles", "set_id", "sketch", "keys"],
        )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroups batches sorted by their first column so that no value of it is spread over two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != keys[0]):
            whole = pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            yield from whole.to_batches()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the (key, set_id) rows, once each, of keys that different sets have; rows arrive sorted."""
    for group in _whole_groups(batches):
        keys, sets = group.column(0).to_numpy(), group.column(1).to_numpy()
        new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
        keys, sets = keys[new], sets[new]
        same = keys[1:] == keys[:-1]
        several = np.append(same, False) | np.append(False, same)
        yield pa.RecordBatch.from_arrays([pa.array(keys[several]), pa.array(sets[several])], ["key", "set_id"])


def _members_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, sets in _sets(batches):
        columns = [pa.array(doc_ids, pa.int64()), pa.array([set_id(s) for s in sets]), pa.array([s.tobytes() for s in sets])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "shingles"])


def _allowed(sketches: np.ndarray, sizes: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Pairs whose sizes and sketches do not rule out similarity: they may differ in a seventh of their sizes."""
    most = (sizes[some][:, None] + sizes[others][None, :]) // 7
    apart = np.zeros((len(some), len(others)), np.int32)
    for word in range(sketches.shape[1]):
        apart += np.bitwise_count(sketches[some, word][:, None] ^ sketches[others, word][None, :])
    return (apart <= most) & (np.abs(sizes[some][:, None] - sizes[others][None, :]) <= most)


def _pivot_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs each set with one pivot of its bucket, from sorted rows of (key, set_id)."""
    for group in _whole_groups(batches):
        keys, ids = group.column(0).to_numpy(), group.column(1).to_numpy()
        # By this order the same sets are pivots in most buckets they share.
        order = np.lexsort((mix(ids.view(np.uint64)), keys))
        keys, ids = keys[order], ids[order]
        first = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), np.arange(len(keys)), 0))
        pivots = ids[first]
        pairs = pd.DataFrame({"a": np.minimum(ids, pivots), "b": np.maximum(ids, pivots)})[ids != pivots]
        yield pa.RecordBatch.from_pandas(pairs.drop_duplicates(), preserve_index=False)


def _cross_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets in different components that sizes and sketches allow, from sorted (key, set_id, root, size, sketch)."""
    for group in _whole_groups(batches):
        keys, ids, roots, sizes = (group.column(i).to_numpy() for i in range(4))
        raw = group.column(4).to_pylist()
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
        for first, end in zip(cuts, [*cuts[1:], len(keys)], strict=True):
            # Sets that may be similar have sketches of equal length, or one twice as long as the other.
            for length in np.unique(lengths[first:end]).tolist():
                near = first + np.flatnonzero((lengths[first:end] == length) | (lengths[first:end] == 2 * length))
                sketches = np.stack([folded(raw[i], length) for i in near.tolist()])
                own = np.flatnonzero(lengths[near] == length)
                for i in range(0, len(own), PAIR_SLICE):
                    some = own[i : i + PAIR_SLICE]
                    differ = roots[near[some]][:, None] != roots[near][None, :]
                    a, b = np.nonzero(differ & _allowed(sketches, sizes[near], some, np.arange(len(near))))
                    x, y = ids[near[some[a]]], ids[near[b]]
                    if len(x):
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])


def _sketch_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs (a, b, size_a, size_b, sketch_a, sketch_b) that may be similar."""
    for batch in batches:
        size_a, size_b = batch.column(2).to_numpy(), batch.column(3).to_numpy()
        apart = [sketch_distance(x, y) for x, y in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)]
        keep = np.maximum(np.array(apart, np.int64), np.abs(size_a - size_b)) <= (size_a + size_b) // 7
        yield batch.select([0, 1]).filter(pa.array(keep))


def _verify_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column(2), batch.column(3), strict=True):
            x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            keep.append(similar(int(np.count_nonzero(both[1:] == both[:-1])), len(x), len(y)))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, brief: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar.

    Sizes and sketches rule out most pairs.  Only texts of the sets that are
    left are read again; a Bloom filter picks them where they lie.
    """
    known = brief.select("set_id", "size", "sketch")
    both = pairs.join(known.toDF("a", "size_a", "sketch_a"), "a").join(known.toDF("b", "size_b", "sketch_b"), "b")
    columns = both.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
    allowed = stored(columns.mapInArrow(_sketch_task, PAIRS), "pairs")
    wanted = allowed.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    readers = stored(brief.join(wanted, "set_id", "left_semi").select("doc_id", "set_id"), "readers")
    near = texts.where(bloom_filter(readers, "doc_id")(F.col("doc_id")))
    members = near.mapInArrow(_members_task, MEMBERS).join(readers, ["doc_id", "set_id"], "left_semi")
    sets = stored(members.select("set_id", "shingles"), "members")
    return stored(
        allowed.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .select("a", "b", "set_a", "set_b").mapInArrow(_verify_task, PAIRS),
        "links",
    )


def _by_key(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key")


def _open_buckets(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, set_id, root) of buckets with three or more sets in several components; one key of those with equal sets."""
    rows = shared.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    buckets = rows.groupBy("key").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("content"),
    )
    some = buckets.where("n > 2 and low < high").groupBy("content", "n").agg(F.min("key").alias("key"))
    return rows.join(some.select("key"), "key", "left_semi")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Texts are read whole; A-Z count as a-z and words
    are separated by blanks, tabs and line ends.  A text of one to four words
    has its sequence as one shingle; a null text or one without words has none
    and links with nothing, nor does a row without ``doc_id``.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_blocks(texts))
    sets = stored(texts.mapInArrow(lambda b: _keys_task(b, common.value), SETS), "sets")
    postings = sets.select(F.explode("keys").alias("key"), "set_id")
    shared = stored(
        postings.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_shared_keys, "key bigint, set_id bigint"),
        "shared-keys",
    )
    brief = stored(
        sets.where("set_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")
        ),
        "sketches",
    )

    links = _verified(_by_key(shared).mapInArrow(_pivot_pairs, PAIRS).distinct(), brief, texts)
    roots = connected_components(links)
    buckets = _open_buckets(shared, roots).join(brief, "set_id").select("key", "set_id", "root", "size", "sketch")
    late = _verified(_by_key(buckets).mapInArrow(_cross_pairs, PAIRS).distinct(), brief, texts)
    if not late.isEmpty():
        roots = connected_components(links.unionByName(late))

    named = sets.drop("keys", "sketch").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = stored(named.withColumn("root", F.coalesce("root", "set_id")).drop("set_id"), "set-roots")
    smallest = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keeps the document with the smallest ``doc_id`` of each group, with all its columns."""
    others = near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
