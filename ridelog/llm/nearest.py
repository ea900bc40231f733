"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes that keep
neighbours close in Hamming distance.  Codes are split into bytes, each with a
table of its own.  Two codes within a radius r agree up to r // bytes bits in at
least one byte, so probing each table that far finds every code within the
radius.  What is found is ranked by the inner product of the original vectors.
Queries with too few codes within the radius are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.llm.storage import stored

TRAINING_VECTORS = 10_000
ROTATION_ROUNDS = 25
COVERED = 0.995
INDEX_BLOCK, QUERY_BLOCK, QUERY_SLICE = 8_192, 2_048, 256
BLOCK = "ids binary, vectors binary"
FOUND = "query_id bigint, vec_id bigint, score double"
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)).astype(np.uint8)


@dataclass(frozen=True)
class BinaryCoder:
    """Codes are the signs of ``(x - mean) rotation``; ``radius`` is the Hamming radius to search."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector, padded to a multiple of eight."""
        bits = np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)
        return np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))))


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all codes of ``a`` from all codes of ``b``."""
    a, b = a.view(np.uint64), b.view(np.uint64)
    return sum(np.bitwise_count(a[:, i, None] ^ b[None, :, i]).astype(np.int32) for i in range(a.shape[1]))


def learn_codes(sample: np.ndarray, neighbours: int, covered: float = COVERED) -> BinaryCoder:
    """Learns the rotation by alternating codes and rotation, and the radius that covers most near neighbours.

    Neighbours in a sample are farther apart than in the whole table, so the
    radius errs on the wide side.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(ROTATION_ROUNDS):
        left, _, right = np.linalg.svd(centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    coder = BinaryCoder(mean, rotation, 0)
    asked = sample[: min(500, len(sample))]
    near = np.argsort(-(asked @ sample.T), axis=1)[:, 1 : neighbours + 1]
    apart = np.take_along_axis(hamming(coder.codes(asked), coder.codes(sample)), near, axis=1)
    radius = int(np.quantile(apart, covered)) if apart.size else sample.shape[1]
    return BinaryCoder(mean, rotation, radius)


class MultiIndex:
    """One table for each byte of the codes of a block of vectors."""

    def __init__(self, coder: BinaryCoder, codes: np.ndarray):
        self.coder, self.codes = coder, codes
        used = -(-coder.rotation.shape[1] // 8)
        reach = coder.radius // used
        # tables[i][v]: a bitmap of the rows whose byte i lies within reach of value v.
        self.tables = [np.packbits(BYTE_DISTANCE[:, codes[:, i]] <= reach, axis=1) for i in range(used)]

    def within_radius(self, asked: np.ndarray) -> np.ndarray:
        """True for every (query, row) whose codes lie within the radius."""
        found = self.tables[0][asked[:, 0]]
        for i, table in enumerate(self.tables[1:], 1):
            found = found | table[asked[:, i]]
        probed = np.unpackbits(found, axis=1, count=len(self.codes)).astype(bool)
        return probed & (hamming(asked, self.codes) <= self.coder.radius)


def best_matches(query_ids, queries, ids, vectors, allowed, most: int):
    """(query id, vector id, inner product) of the best allowed rows of a block; ties go to the smaller id."""
    rough = np.where(allowed & (query_ids[:, None] != ids[None, :]), queries @ vectors.T, -np.inf)
    if rough.shape[1] > most:
        least = np.partition(rough, -most, axis=1)[:, -most]
    else:
        least = np.full(len(queries), -np.inf)
    # Rounding grows with the vectors' lengths.
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    q, x = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    # Matrix products may round equal vectors differently; row sums do not.
    score = np.concatenate([np.empty(0), *((queries[q[i : i + 65_536]] * vectors[x[i : i + 65_536]]).sum(axis=1) for i in range(0, len(q), 65_536))])
    order = np.lexsort((ids[x], -score, q))
    q, x, score = q[order], x[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < most
    return query_ids[q[top]], ids[x[top]], score[top]


def _pack(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Gathers rows of (id, vector) into rows that hold up to ``most`` vectors."""
    ids, vectors = [], []

    def block():
        row = {"ids": np.concatenate(ids).tobytes(), "vectors": np.concatenate(vectors).tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([("ids", pa.binary()), ("vectors", pa.binary())]))

    for batch in batches:
        for first in range(0, batch.num_rows, most):
            part = batch.slice(first, most)
            if ids and sum(map(len, ids)) + part.num_rows > most:
                yield block()
                ids, vectors = [], []
            ids.append(part.column(0).to_numpy())
            vectors.append(part.column(1).flatten().to_numpy())
    if ids:
        yield block()


def _blocks(vectors: DataFrame, most: int) -> DataFrame:
    parts = max(1, -(-vectors.count() // most))
    return vectors.repartition(parts).mapInArrow(lambda b: _pack(b, most), BLOCK)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared: with an id, finite and not all zero."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` nearest ``vectors`` of each query by inner product: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``.  Every vector is indexed; a
    vector is never its own neighbour.  Scores are double-precision inner
    products of the original vectors, ties go to the smaller ``vec_id``.  Of
    vectors of several lengths only those of the most frequent one in ``vectors``
    are compared.
    """
    index, asked = usable_vectors(vectors), usable_vectors(queries)
    lengths = index.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    same = F.size("vector") == (lengths["n"] if lengths else 0)
    index, asked = index.where(same), asked.where(same)
    size = index.count()
    share = min(1.0, TRAINING_VECTORS / max(1, size))
    picked = index.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toPandas()
    if not len(picked):
        return index.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).where("false")
    coder = queries.sparkSession.sparkContext.broadcast(learn_codes(np.stack(picked["vector"]), most))

    def search(batches: Iterator[pa.RecordBatch], everywhere: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                block = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                wanted = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
                tables = None if everywhere else MultiIndex(coder.value, coder.value.codes(block))
                for i in range(0, len(query_ids), QUERY_SLICE):
                    some, some_ids = wanted[i : i + QUERY_SLICE], query_ids[i : i + QUERY_SLICE]
                    near = tables.within_radius(coder.value.codes(some)) if tables else np.ones((len(some), len(ids)), bool)
                    found = best_matches(some_ids, some, ids, block, near, most)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    def ranked(wanted: DataFrame, everywhere: bool) -> DataFrame:
        # Each block of queries meets each block of the index once.
        blocks = _blocks(index, INDEX_BLOCK).withColumn("block", F.spark_partition_id())
        meetings = _blocks(wanted, QUERY_BLOCK).select(
            F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
            F.explode(F.sequence(F.lit(0), F.lit(max(0, -(-size // INDEX_BLOCK) - 1)))).alias("block"),
        )
        found = blocks.join(meetings, "block").drop("block").mapInArrow(lambda b: search(b, everywhere), FOUND)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
            "query_id", "rank", "vec_id", "score"
        )

    near = stored(ranked(asked, False), "near-vectors")
    complete = near.where(F.col("rank") == most).select("query_id")
    lacking = asked.join(complete, F.col("vec_id") == F.col("query_id"), "left_anti")
    if lacking.isEmpty():
        return near
    return near.join(complete, "query_id", "left_semi").select(near.columns).unionByName(ranked(lacking, True))
