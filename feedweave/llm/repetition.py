"""Quality rules on repetition: how much of a text lies in repeated parts.

Rolling hashes over the words give all n-grams of one length at once.  For
each length from 5 to 10 words the characters inside n-grams that occurred
before are measured, each character once, as a share of the characters in
words; repeated lines are measured the same way.  A text passes if no share
is above its limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedweave.llm.blocks import map_blocks, whole_texts
from feedweave.llm.words import ngram_hashes, word_hashes, word_spans
from feedweave.sources.tables import read_table

#: Largest share of characters in repeated n-grams, by words in the n-gram.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines equal to an earlier line.
LINE_LIMIT = 0.20
BASE_WINDOW, BASE_MIN_WORDS, BASE_MAX_PERCENT = 8, 20, 30
SYMBOLS = b"#*$%&|<>"

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, dup_line_chars long, "
          + ", ".join(f"dup_{n}gram_chars long" for n in NGRAM_LIMITS))


def repeated(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams equal an earlier one, and which equal any other one."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    later = np.zeros(len(grams), bool)
    later[order[1:][same]] = True
    shared = later.copy()
    shared[order[:-1][same]] = True
    return later, shared


def covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Words inside the n-grams whose start is marked."""
    change = np.zeros(total + 1, np.int64)
    at = np.flatnonzero(starts)
    np.add.at(change, at, 1)
    np.add.at(change, at + n, -1)
    return np.cumsum(change[:-1]) > 0


def measure(text: bytes) -> tuple:
    """All measures of one text, in the order of ``SCHEMA`` after its id."""
    raw = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(raw)
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    chars = points[ends] - points[starts]
    words, word_chars = word_hashes(raw, starts, ends), int(chars.sum())
    seen, n_dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)
    repeat_words, dup_chars = 0, dict.fromkeys(NGRAM_LIMITS, 0)
    for n in NGRAM_LIMITS:
        later, shared = repeated(ngram_hashes(words, n))
        if not shared.any():
            break  # a longer repeated n-gram would hold a repeated one of this length
        dup_chars[n] = int(chars[covered(later, n, len(words))].sum())
        if n == BASE_WINDOW:
            repeat_words = int(covered(shared, n, len(words)).sum())
    failed = len(words) < BASE_MIN_WORDS or 100 * repeat_words > BASE_MAX_PERCENT * len(words)
    kept = not failed and dup_line_chars <= LINE_LIMIT * word_chars and all(
        dup_chars[n] <= limit * word_chars for n, limit in NGRAM_LIMITS.items())
    n_symbols = sum(text.count(s) for s in SYMBOLS)
    return (len(words), word_chars, n_symbols, n_dup_lines, repeat_words, failed, kept, dup_line_chars,
            *dup_chars.values())


def repetition_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each document.

    An empty or null text has no words, so all counts are 0 and it fails.
    Repeated rows give repeated results.
    """
    def work(block: pa.RecordBatch) -> list:
        rows = [measure(t) for t in block.column("text").cast(pa.binary()).to_pylist()]
        return [block.column("doc_id"), *zip(*rows, strict=True)]

    return map_blocks(whole_texts(docs), work, SCHEMA)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_quality(read_table(spark, tables_dir, "documents"))
