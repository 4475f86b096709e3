"""A quality classifier: boosted trees over statistics of a document's text.

The trees learn from a bounded sample of labelled documents and then score
every document.  Only the text is looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.blocks import map_blocks, whole_texts
from feedweave.llm.boosting import BoostedTrees, fit
from feedweave.llm.words import word_hashes, word_spans
from feedweave.sources.tables import read_table, spread_over_cores

#: Most labelled documents that the trees learn from.
SAMPLE_ROWS = 20_000
#: Score from which a document counts as good.
GOOD = 0.7
#: One row of 0/1 flags for each class of bytes.
BYTE_CLASSES = np.array([[chr(b) in chars for b in range(256)] for chars in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".", ",", "!?", "|", "#*$%&<>", "@:/_=",
    "()[]{}", "'\"-;", " ", "\n")], float)

STATISTICS = len(BYTE_CLASSES) + 13


def statistics(text: bytes) -> np.ndarray:
    """Statistics of a text: its size, shares of classes of bytes, lengths of
    words and lines, and how varied both are.  An empty text has only zeros."""
    raw = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(raw)
    if not len(starts):
        return np.zeros(STATISTICS)
    lengths = ends - starts
    words = word_hashes(raw, starts, ends, lower=True)
    counts = np.unique(words, return_counts=True)[1]
    lines = [line for line in text.split(b"\n") if line.strip()]
    line_lengths = np.fromiter(map(len, lines), float, len(lines))
    last = raw[ends - 1]
    return np.concatenate((BYTE_CLASSES @ np.bincount(raw, minlength=256) / len(raw), (
        np.log1p(len(raw)), lengths.mean(), lengths.std(), lengths.max(), (lengths <= 2).mean(),
        len(counts) / len(starts), len(counts) / np.sqrt(len(starts)), counts.max() / len(starts),
        line_lengths.mean(), line_lengths.std(), len(set(lines)) / len(lines),
        np.isin(last, np.frombuffer(b".,;:!?", np.uint8)).mean(),
        (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0)))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit the trees to ``labels`` (``doc_id``, ``quality``).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id.  Null labels do not count.
    """
    chosen = labels.where("quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("double"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    texts = whole_texts(docs).join(F.broadcast(chosen), "doc_id")

    def work(block: pa.RecordBatch) -> list:
        return [block.column("quality"), [statistics(t) for t in block.column("text").cast(pa.binary()).to_pylist()]]

    rows = map_blocks(texts, work, "quality double, statistics array<double>").toArrow()
    found = np.array(rows["statistics"].to_pylist(), float).reshape(-1, STATISTICS)
    order = np.lexsort(found.T)  # the same trees however the rows arrive
    return fit(found[order], rows["quality"].to_numpy()[order])


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every document.  Null and
    empty texts are scored like any other text without words."""
    def work(block: pa.RecordBatch) -> list:
        rows = np.array([statistics(t) for t in block.column("text").cast(pa.binary()).to_pylist()])
        return [block.column("doc_id"), model.predict(rows)]

    return map_blocks(spread_over_cores(whole_texts(docs)), work, "doc_id long, score double")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def training_labels(labels: DataFrame) -> DataFrame:
    """All labels but those of the held-out quarter of the ids."""
    return labels.where(~in_fold(4, 2))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with trees that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
