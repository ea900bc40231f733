"""Token files: one zstandard frame for each document, found through a seek table at the end.

Layout of a file:

* for each document, in ascending id order, an independent zstandard frame of
  its token ids as little-endian unsigned 32-bit integers;
* a skippable frame (magic 0x184D2A50) with the document ids as little-endian
  signed 64-bit integers;
* the seek table of the public zstandard seekable format: a skippable frame
  (magic 0x184D2A5E) with compressed size, plain size and checksum (low 32
  bits of XXH64 of the plain bytes) of each frame, then the number of frames, a
  descriptor byte and the magic 0x8F92EAB1.

Any zstandard tool can decompress a whole file; :func:`read_frames` fetches and
decompresses only the documents asked for.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelog.llm.token_ids import encoded_rows

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
SKIPPABLE = struct.Struct("<II")
BATCH_BYTES = 16_000_000

MANIFEST = "file string, first_doc_id bigint, documents bigint, tokens bigint"
TOKENS = "file string, doc_id bigint, start bigint, ids binary"


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open binary file and ends it with the seek table."""

    def __init__(self, out):
        self.out, self.packer = out, zstandard.ZstdCompressor(level=1, write_checksum=False)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, plain: bytes) -> None:
        packed = self.packer.compress(plain)
        self.out.write(packed)
        self.doc_ids.append(doc_id)
        self.entries.append((len(packed), len(plain), checksum(plain)))

    def finish(self) -> None:
        ids, table = np.array(self.doc_ids, "<i8").tobytes(), np.array(self.entries, ENTRY).tobytes()
        self.out.write(SKIPPABLE.pack(IDS_MAGIC, len(ids)) + ids)
        self.out.write(SKIPPABLE.pack(TABLE_MAGIC, len(table) + FOOTER.size) + table)
        self.out.write(FOOTER.pack(len(self.entries), HAS_CHECKSUMS, FOOTER_MAGIC))


def read_frames(source, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Yields (document id, ids before it in the file, its plain bytes) from a seekable file.

    Only the frames of ``wanted`` documents are read; all of them when it is
    None.  Raises ValueError for a file that is cut short or a frame whose
    bytes do not match their checksum.
    """
    size = source.size()
    source.seek(max(0, size - FOOTER.size))
    footer = source.read(FOOTER.size)
    if len(footer) < FOOTER.size or FOOTER.unpack(footer)[2] != FOOTER_MAGIC:
        raise ValueError("no seek table at the end of the file")
    count = FOOTER.unpack(footer)[0]
    tail = count * (8 + ENTRY.itemsize) + 2 * SKIPPABLE.size + FOOTER.size
    source.seek(size - tail)
    index = source.read(tail)
    doc_ids = np.frombuffer(index, "<i8", count, SKIPPABLE.size)
    entries = np.frombuffer(index, ENTRY, count, 2 * SKIPPABLE.size + 8 * count)
    at = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
    before = np.concatenate([[0], np.cumsum(entries["plain"] // 4, dtype=np.int64)])
    chosen = range(count) if wanted is None else np.flatnonzero(np.isin(doc_ids, list(wanted))).tolist()
    unpacker = zstandard.ZstdDecompressor()
    for i in chosen:
        if source.tell() != at[i]:
            source.seek(int(at[i]))
        plain = unpacker.decompress(source.read(int(entries["packed"][i])), int(entries["plain"][i]))
        if checksum(plain) != entries["checksum"][i]:
            raise ValueError(f"document {doc_ids[i]} does not match its checksum")
        yield int(doc_ids[i]), int(before[i]), plain


def _write_file(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int):
    files, root = pafs.FileSystem.from_uri(folder)
    name = f"tokens-{TaskContext.get().partitionId():06d}.zst"
    writer, draft = None, f"{root}/.{name}.{uuid.uuid4().hex}"
    for doc_ids, ids, offsets in encoded_rows(batches, tokenizer_file, end_id):
        if writer is None:
            writer = FrameWriter(files.open_output_stream(draft))
        raw = ids.astype("<u4", copy=False).tobytes()
        for doc_id, a, b in zip(doc_ids.to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            writer.add(doc_id, raw[4 * a : 4 * b])
    if writer is not None:
        writer.finish()
        writer.out.close()
        files.move(draft, f"{root}/{name}")
        tokens = sum(plain for _, plain, _ in writer.entries) // 4
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "first_doc_id": writer.doc_ids[0], "documents": len(writer.doc_ids), "tokens": tokens}]
        )


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encodes the whole ``text`` of every document and writes token files in ascending ``doc_id`` order.

    ``folder`` is a new folder that every executor reaches (``file://``,
    ``hdfs://``, ``s3://`` ...).  Each task writes one file under a draft name
    and renames it when complete, so a task that runs twice leaves one whole
    file.  Returns the manifest, one row for each file, which is also stored in
    ``folder``.  A null text is empty and a document without words holds the
    end id alone.  Rows without a ``doc_id`` cannot be asked for and are left
    out; rows sharing one are all written, ordered by text.
    """
    spark = docs.sparkSession
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root)
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .where("doc_id is not null")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest = ordered.mapInArrow(lambda b: _write_file(b, folder, tokenizer_file, end_id), MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _read_files(batches: Iterator[pa.RecordBatch], folder: str, wanted: frozenset[int] | None):
    files, root = pafs.FileSystem.from_uri(folder)
    schema = pa.schema([("file", pa.string()), ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    for batch in batches:
        for name in batch.column(0).to_pylist():
            rows, held = [], 0
            with files.open_input_file(f"{root}/{name}") as source:
                for doc_id, start, plain in read_frames(source, wanted):
                    rows.append({"file": name, "doc_id": doc_id, "start": start, "ids": plain})
                    held += len(plain)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_token_files(spark: SparkSession, folder: str, wanted: Iterable[int] | None = None) -> DataFrame:
    """Reads token files back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary).

    With ``wanted``, a short list of document ids, only their frames are
    decompressed.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row for each file: few rows, whatever the number of documents.
    earlier = Window.orderBy("first_doc_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = manifest.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    chosen = None if wanted is None else frozenset(wanted)
    tasks = max(1, spark.sparkContext.defaultParallelism * 4)
    rows = manifest.select("file").repartition(tasks).mapInArrow(lambda b: _read_files(b, folder, chosen), TOKENS)
    return rows.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "ids"
    )
