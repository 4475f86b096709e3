"""Drawing documents that resemble a target collection (importance resampling).

1. Words and word pairs fall into hash buckets.  A bucket's gain tells how much
   more common it is in the target than in the corpus; a document's weight is the
   mean gain of its features.  Random noise made from the id turns the highest
   scores into a weighted draw without replacement.
2. The cutoff is selected without sorting all scores.  Each partition gives the median of
   its remaining keys.  The median of these, weighted by the partitions' sizes, has at
   least a quarter of all keys on either side, so each round discards that share
   or more, until the rest is small enough to finish at once.
3. Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.blocks import map_blocks, whole_texts
from feedweave.session import shared_root
from feedweave.sources.tables import read_table, spread_over_cores

#: A-Z as a-z; every other ASCII character but digits and letters is a gap between words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
PIECE = 8 << 20
#: So many keys are selected from at once.
FEW_KEYS = 10_000


def feature_hashes(text: bytes) -> Iterator[list[int]]:
    """CRC-32 of each word, then of each pair of neighbouring words joined by
    a space; long texts give several lists of both."""
    start, before = 0, []
    while start < len(text):
        end = start + PIECE
        while end < len(text) and WORD_BYTES[text[end]] != 32:
            end += 1
        words = text[start:end].translate(WORD_BYTES).split()
        single = list(map(crc32, words))
        yield single
        yield list(map(crc32, [b" " + w for w in words[1 - len(before):]], before + single))
        start, before = end, single[-1:] or before


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Tasks sum up first, so at most ``buckets`` numbers leave each of them and reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                for hashes in feature_hashes(text.as_py()):
                    total += np.bincount(np.array(hashes, np.int64) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from its share in both collections."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Gumbel noise in thousandths, the same for an id in every run."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weigh(texts: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each text."""
    def weight_of(text: bytes) -> tuple[int, int, int]:
        words, features, total = 0, 0, 0
        for i, hashes in enumerate(feature_hashes(text)):
            words += len(hashes) if i % 2 == 0 else 0
            features += len(hashes)
            total += int(gain[np.array(hashes, np.int64) % len(gain)].sum())
        return words, features, total // features if features else 0

    def work(block: pa.RecordBatch) -> list:
        ids = block.column("doc_id")
        words, features, weights = zip(*(weight_of(t.as_py()) for t in block.column("text").cast(pa.binary())), strict=True)
        return [ids, words, features, weights, [w + noise(i, seed) for w, i in zip(weights, ids.to_pylist(), strict=True)]]

    return map_blocks(texts, work, "doc_id long, n_words long, n_features long, weight long, score long")


def before(score: int, doc_id: int) -> Column:
    """Whether a row is drawn before a key: by the higher score, then by the smaller id."""
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") < doc_id))


def middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The median key of a partition and the number of its keys."""
    parts = [(b.column("score").to_numpy(), b.column("doc_id").to_numpy()) for b in batches if b.num_rows]
    if parts:
        scores, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        at = np.lexsort((ids, -scores))[(len(ids) - 1) // 2]
        yield pa.RecordBatch.from_pydict({"score": scores[at:at + 1], "doc_id": ids[at:at + 1], "n": [len(ids)]})


def select_key(keys: DataFrame, place: int, few_keys: int = FEW_KEYS) -> tuple[int, int]:
    """The key (``score``, ``doc_id``) at a place, from 1, of the drawing order.

    The driver sees one row for each partition in a round, and ``few_keys`` keys at the end."""
    keys = keys.select("score", "doc_id")
    while True:
        medians = sorted(keys.mapInArrow(middle, "score long, doc_id long, n long").collect(), key=lambda r: (-r.score, r.doc_id))
        total = sum(r.n for r in medians)
        if total <= few_keys:
            return sorted(((r.score, r.doc_id) for r in keys.collect()), key=lambda k: (-k[0], k[1]))[place - 1]
        passed = 0
        for pivot in medians:
            passed += pivot.n
            if 2 * passed >= total:
                break
        first = before(pivot.score, pivot.doc_id)
        same = (F.col("score") == pivot.score) & (F.col("doc_id") == pivot.doc_id)
        n_first, n_same = keys.agg(F.count_if(first), F.count_if(same)).first()
        if n_first < place <= n_first + n_same:
            return pivot.score, pivot.doc_id
        if place <= n_first:
            keys = keys.where(first).checkpoint()
        else:
            keys, place = keys.where(~(first | same)).checkpoint(), place - n_first - n_same


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Number sorted rows from 1; the driver sees one count for each partition."""
    placed = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    offsets, total = [], 0
    for number, n in sorted(placed.groupBy(part).count().collect()):
        offsets.append((number, total))
        total += n
    table = rows.sparkSession.createDataFrame(offsets, "part long, earlier long")
    return placed.withColumn("part", part).join(F.broadcast(table), "part").withColumn(
        name, F.col("earlier") + within + 1).drop("part", "place", "earlier")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those like ``target`` first.

    Every document gives a row: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, its place in the draw or null.  Null and empty
    texts have weight 0 and are never drawn.  Repeated rows are drawn one by one.  An empty
    target gives every document nearly the same weight; no documents give no rows.
    """
    shared_root(docs.sparkSession)
    texts = spread_over_cores(whole_texts(docs))
    wanted = target.select(F.coalesce("text", F.lit("")).alias("text"))
    gain = gains(bucket_counts(texts, buckets), bucket_counts(wanted, buckets))
    scored = weigh(texts, gain, seed).checkpoint()
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = select_key(scored.where(able), drawn)
    wins = able & (before(score, doc_id) | ((F.col("score") == score) & (F.col("doc_id") == doc_id)))
    winners = number_rows(scored.where(wins).orderBy(F.desc("score"), "doc_id").select(columns), "rank")
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))  # copies of the last key
    return winners.unionByName(scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark items."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
