"""Token ids of a corpus in files of fixed-width packed bits.

Each id takes the fewest bits that hold the vocabulary, lowest bit first.
Eight ids fill as many whole bytes as an id has bits, so NumPy packs and
unpacks all groups of eight at once.  A file holds one segment:

* six 64-bit integers: a mark, bits per id, ids per block, documents, ids, blocks
* the documents' ids, then their starts and the end (64-bit integers)
* the byte offset of each block and the end (64-bit integers)
* the blocks; a reader unpacks only those that hold the ids it wants
* one newline, which the writer adds

Segments follow one another in ascending document order, by the numbers in
their file names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.llm.binary_files import read_files, write_files
from feedweave.llm.blocks import partitions_for, split_batch, whole_texts
from feedweave.llm.byte_bpe import byte_bpe, vocabulary_size
from feedweave.session import new_run_dir
from feedweave.sources.tables import read_table

MARK = int.from_bytes(b"TOKENIDS", "little")
BLOCK_IDS = 8192
SEGMENT_IDS = 1 << 21
TARGET_BYTES = 32 << 20


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack ids of ``bits`` bits each into bytes, eight ids at a time."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        for j in range(k * bits // 8, -(-(k + 1) * bits // 8)):
            shift = k * bits - 8 * j
            part = groups[:, k] << np.uint64(shift) if shift >= 0 else groups[:, k] >> np.uint64(-shift)
            out[:, j] |= part.astype(np.uint8)
    return out.reshape(-1)


def unpack(data: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    groups = data.reshape(-1, bits)
    out = np.zeros((len(groups), 8), np.uint64)
    for k in range(8):
        for j in range(k * bits // 8, -(-(k + 1) * bits // 8)):
            shift, part = 8 * j - k * bits, groups[:, j].astype(np.uint64)
            out[:, k] |= part << np.uint64(shift) if shift >= 0 else part >> np.uint64(-shift)
    return (out & np.uint64((1 << bits) - 1)).astype(np.uint32).reshape(-1)[:count]


def write_segment(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """One segment of whole documents."""
    blocks = [pack(ids[i:i + BLOCK_IDS], bits) for i in range(0, len(ids), BLOCK_IDS)]
    head = [[MARK, bits, BLOCK_IDS, len(doc_ids), len(ids), len(blocks)], doc_ids,
            [0], np.cumsum(lengths), [0], np.cumsum([len(b) for b in blocks])]
    return b"".join([*(np.asarray(x, np.int64).tobytes() for x in head), *(b.tobytes() for b in blocks)])


class Segment:
    """Random access to the ids of one segment."""

    def __init__(self, data: bytes) -> None:
        mark, self.bits, self.block_ids, docs, self.n_ids, blocks = np.frombuffer(data, np.int64, 6).tolist()
        if mark != MARK:
            raise ValueError("not a segment of packed token ids")
        table = np.frombuffer(data, np.int64, 2 * docs + blocks + 2, 48)
        self.doc_ids, self.starts, self.offsets = np.split(table, [docs, 2 * docs + 1])
        self.payload = np.frombuffer(data, np.uint8, int(self.offsets[-1]), 48 + table.nbytes)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, unpacking only their blocks."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, -(-end // self.block_ids)
        packed = self.payload[self.offsets[first]:self.offsets[last]]
        skipped = first * self.block_ids
        return unpack(packed, self.bits, end - skipped)[start - skipped:]


def write_corpus(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every document, add ``end_id`` and write the ids in ascending
    ``doc_id`` order.  A null text is written as an empty one."""
    bits = max(int(end_id), vocabulary_size(tokenizer) - 1).bit_length()
    texts = whole_texts(docs)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, held, size = byte_bpe(tokenizer), [], 0

        def flush() -> pa.RecordBatch:
            segment = write_segment(*(np.concatenate(x) for x in zip(*held, strict=True)), bits)
            held.clear()
            return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.binary())})

        for batch in batches:
            for block in split_batch(batch, "text", 4 << 20):
                ids, offsets = encode(block.column("text"))
                held.append((block.column("doc_id").to_numpy(), np.diff(offsets) + 1,
                             np.insert(ids, offsets[1:], end_id)))
                size += len(held[-1][2])
                if size >= SEGMENT_IDS:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    ordered = texts.repartitionByRange(partitions_for(texts, TARGET_BYTES), "doc_id")
    packed = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(segments, "segment binary")
    write_files(packed, folder)


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document in the files: its place in the whole corpus,
    its number of ids and their CRC-32 as 32-bit little-endian integers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, piece, data in zip(*(batch.column(i) for i in range(3)), strict=True):
                if len(data.as_buffer()) > 1:
                    segment = Segment(data.as_buffer())
                    ids = memoryview(segment.ids(0, segment.n_ids).astype("<u4")).cast("B")
                    bounds = (4 * segment.starts).tolist()
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    n = len(sums)
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part.as_py()] * n, pa.int64()), "piece": pa.array([piece.as_py()] * n, pa.int64()),
                        "doc_id": segment.doc_ids, "start": segment.starts[:-1], "n_tokens": np.diff(segment.starts),
                        "ids_crc32": pa.array(sums, pa.int64())})

    rows = read_files(spark, folder).mapInArrow(
        documents, "part long, piece long, doc_id long, start long, n_tokens long, ids_crc32 long").checkpoint()
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    segments = rows.groupBy("part", "piece").agg(F.sum("n_tokens").alias("ids")).select(
        "part", "piece", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return rows.join(segments, ["part", "piece"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def packed_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to packed files and read them back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "packed_ids")
    write_corpus(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return read_corpus(spark, folder)
