"""Near-duplicate documents: MinHash signatures and a multi-index Hamming join.

A document's set holds its distinct word shingles; documents are linked if
their sets are similar enough (Jaccard), and linked documents form groups.

1. Documents with equal sets are one node from the start, so copies cost
   nothing further.
2. A node's signature has 32 MinHash values of 16 bits in 8 chunks of 4.  Two
   signatures that differ in at most 15 values have, by the pigeonhole
   principle, a chunk with at most one difference.  So each chunk is indexed
   four times, each time without one value, and such pairs always share a key.
   At a similarity of 0.8 one pair in a million shares none.
3. Within a key, nodes are first compared with one pivot.  That links most
   groups of copies with one comparison for each node.
4. Where a key then still holds several groups, all its nodes are compared:
   pair by pair in small keys, and in cells of a bounded size in larger ones,
   which return the groups that they join instead of pairs.
5. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.blocks import map_blocks, whole_texts, written
from feedweave.llm.components import components
from feedweave.llm.words import mix, shingle_set
from feedweave.session import shared_root
from feedweave.sources.tables import read_table, spread_over_cores

VALUES, CHUNK = 32, 4
#: Most differing values of a pair that is confirmed; at a similarity of 0.8 more occur once in 10**8 pairs.
MOST_DIFFERENT = 20
PIVOT_ROUNDS = 1
#: Keys with at most so many rows give pairs; larger ones are compared in cells.
FEW_ROWS = 8
CELL_ROWS = 2048
_RANDOM = np.random.default_rng(80)
_FACTORS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, VALUES, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest of each of the hash functions' values."""
    least = np.array([(shingles * a + b).min() for a, b in zip(_FACTORS, _SHIFTS, strict=True)], np.uint64)
    return mix(least).astype(np.uint16)


def index_keys(values: np.ndarray) -> np.ndarray:
    """The keys of signatures: for each chunk and each of its places, the
    chunk's other values."""
    chunks = values.reshape(len(values), -1, CHUNK).astype(np.uint64)
    keys = np.empty((len(values), chunks.shape[1], CHUNK), np.uint64)
    for place in range(CHUNK):
        a, b, c = (chunks[:, :, i] for i in range(CHUNK) if i != place)
        keys[:, :, place] = (a << np.uint64(32)) | (b << np.uint64(16)) | c
    number = np.arange(keys[0].size, dtype=np.uint64) if len(values) else np.zeros(0, np.uint64)
    return mix(keys.reshape(len(values), -1) + (number << np.uint64(48))).astype(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest and signature of each document's shingle set."""
    def work(block: pa.RecordBatch) -> list:
        sets = [shingle_set(t, words) for t in block.column("text").cast(pa.binary()).to_pylist()]
        return [block.column("doc_id"), [len(s) for s in sets], [hashlib.md5(s.tobytes()).digest() for s in sets],
                [signature(s).tobytes() if len(s) else None for s in sets]]

    return map_blocks(spread_over_cores(whole_texts(docs)), work,
                      "doc_id long, n_shingles long, digest binary, signature binary")


def keys_of(nodes: DataFrame) -> DataFrame:
    """A row for each node and index key, without keys that one node has alone."""
    def work(block: pa.RecordBatch) -> list:
        values = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        keys = index_keys(values)
        return [keys.ravel(), np.repeat(block.column("node").to_numpy(), keys.shape[1])]

    rows = map_blocks(nodes.select("node", "signature"), work, "key long, node long", column="signature")
    shared = rows.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return rows.join(shared.select("key"), "key")


def sorted_groups(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[pa.Table]:
    """Runs of rows that agree in the named columns, from sorted batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        named = np.stack([held[c].to_numpy() for c in names])
        bounds = [0, *(np.flatnonzero((named[:, 1:] != named[:, :-1]).any(axis=0)) + 1).tolist()]
        for lo, hi in zip(bounds, bounds[1:], strict=False):
            yield held.slice(lo, hi - lo)
        held = held.slice(bounds[-1]).combine_chunks()
    if held is not None and held.num_rows:
        yield held


def few_pairs(rows: DataFrame) -> DataFrame:
    """All pairs of nodes of different groups in keys with a few rows."""
    right = rows.select("key", F.col("node").alias("b"), F.col("component").alias("other"))
    pairs = rows.withColumnRenamed("node", "a").join(right, "key").where("a < b and component <> other")
    return pairs.select("a", "b").distinct()


def linked_in_cells(rows: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Which groups are linked by nodes in one of the larger keys.

    A key's rows are dealt into blocks of a bounded size, and each cell holds
    two of its blocks, so a common key is spread over many tasks.  A cell
    compares full sets and returns one row for each group that it joins to a
    smaller one, however many pairs are linked.
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("blocks"))
    dealt = rows.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("block")))).alias("other")
    cells = dealt.select("key", "node", "component", "block", other).select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, ("key", "low", "high")):
            groups = cell["component"].to_numpy()
            least = joined_groups(cell["shingles"].combine_chunks(), groups, least_percent)
            changed = least != groups
            pairs = np.unique(np.stack([least[changed], groups[changed]]), axis=1)
            yield pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1]})

    with_sets = cells.join(sets.withColumnRenamed("doc_id", "node"), "node")
    return with_sets.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(
        compare, "a long, b long").distinct()


def joined_groups(sets: pa.Array, groups: np.ndarray, least_percent: int) -> np.ndarray:
    """The smallest group that each row's group reaches over similar sets."""
    sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
    sizes = np.diff(sets.offsets.to_numpy())
    codes, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)[1:]
    shared = np.cumsum(counts > 1) - 1  # a shingle that one set has alone is in no intersection
    row, column = np.repeat(np.arange(len(sizes)), sizes), shared[codes]
    row, column = row[counts[codes] > 1], column[counts[codes] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((len(sizes), 4096), np.float32)
        present[row[lo:hi], column[lo:hi] - start] = 1
        common += present @ present.T
    linked = 100 * common >= least_percent * (sizes[:, None] + sizes - common)
    linked |= groups[:, None] == groups
    least = groups
    while True:
        reached = np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        if (reached == least).all():
            return least
        least = reached


def differing(a: str, b: str) -> Column:
    """In how many values two signatures differ."""
    places = F.sequence(F.lit(1), F.lit(2 * VALUES), F.lit(2))
    return F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(2)) != F.substring(b, i, F.lit(2))))


def shingles_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents with the wanted ids."""
    def work(block: pa.RecordBatch) -> list:
        return [block.column("doc_id"), [shingle_set(t, words).view(np.int64)
                                         for t in block.column("text").cast(pa.binary()).to_pylist()]]

    return map_blocks(whole_texts(docs).join(wanted, "doc_id"), work, "doc_id long, shingles array<long>")


def confirm(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough.

    Both sets of a pair are sent to it, so a set that many pairs need is spread over tasks."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    both = ends.join(sets, "doc_id").groupBy("a", "b").agg(
        F.max_by("shingles", "doc_id").alias("one"), F.min_by("shingles", "doc_id").alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    return both.where(100 * common >= least_percent * (F.size("one") + F.size("other") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, least_percent: int = 80) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``kept`` (whether the
    document is that one).

    A-Z count as a-z.  A text with fewer than ``words`` words has its whole
    word sequence as its only shingle.  Null texts and texts without words
    have no shingles and are linked with nothing.
    """
    shared_root(docs.sparkSession)
    sized = signatures(docs, words).checkpoint()
    nodes = sized.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    nodes = nodes.checkpoint()
    signed = nodes.select("node", "signature")
    rows = keys_of(nodes).withColumn("component", F.col("node")).checkpoint()
    # Texts are read once more, for nodes that share a key; all links are confirmed on these sets.
    wanted = written(rows.select(F.col("node").alias("doc_id")).distinct(), "candidates")
    sets = written(shingles_of(docs, wanted, words), "shingles")
    groups = docs.sparkSession.createDataFrame([], "node long, component long")

    def with_groups(table: DataFrame) -> DataFrame:
        return table.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    for step in range(PIVOT_ROUNDS + 1):
        if rows.isEmpty():
            break
        if step < PIVOT_ROUNDS:
            pivots = rows.groupBy("key").agg(F.min(F.struct("node", "component")).alias("least")).select(
                "key", F.col("least.node").alias("pivot"), F.col("least.component").alias("pivot_component"))
            pairs = rows.join(pivots, "key").where("component <> pivot_component")
            # One pivot for each node at first; the others follow where it does not link.
            pairs = pairs.groupBy("node").agg(F.min("pivot").alias("pivot")) if step == 0 else \
                pairs.select("node", "pivot").distinct()
            pairs = pairs.select(F.col("pivot").alias("a"), F.col("node").alias("b"))
        else:
            large = rows.groupBy("key").count().where(F.col("count") > FEW_ROWS).select("key")
            pairs = few_pairs(rows.join(large, "key", "left_anti"))
        similar = pairs.join(signed.toDF("a", "sign_a"), "a").join(signed.toDF("b", "sign_b"), "b").where(
            differing("sign_a", "sign_b") <= MOST_DIFFERENT).select("a", "b")
        links = confirm(written(similar, "pairs"), sets, least_percent)
        if step == PIVOT_ROUNDS:
            links = links.unionAll(linked_in_cells(rows.join(large, "key"), sets, least_percent))
        groups = components(links.unionAll(groups.toDF("a", "b")))
        open_rows = with_groups(rows.select("key", "node"))
        several = open_rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        rows = open_rows.join(several.where("low < high").select("key"), "key")
        if 0 < step < PIVOT_ROUNDS:  # every pair with this pivot has been compared
            rows = rows.join(pivots.drop("pivot_component"), "key").where("node <> pivot").drop("pivot")
        rows = rows.checkpoint()

    named = with_groups(nodes.select("digest", "node")).select("digest", "component")
    result = sized.join(named, "digest", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
