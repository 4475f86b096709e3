"""Benchmark decontamination: short test items inside long documents.

An item is in a document if the document has at least a given share of the
item's distinct five-word shingles.  Then some of the item's lowest hashes are
in the document too: of n shingles at most a fifth is missing at a share of
0.8, so one of the n/5 + 1 lowest must be there.  These lowest hashes are the
item's MinHash sketch.  Items are partitioned by size, as larger ones need
larger sketches with a lower limit; a document looks up only those of its
shingles that are below a partition's limit.  Each hit is verified by exact
containment of the whole sets.

An item of fewer than five words is one shingle of all its words; documents are
searched for runs of that many words too.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.blocks import map_blocks, text_bytes, whole_texts
from feedweave.llm.lookup import IntTable
from feedweave.llm.words import ngram_hashes, shingle_set, word_hashes, word_spans
from feedweave.sources.tables import read_table, spread_over_cores

SHINGLE_WORDS, LEAST_PERCENT = 5, 80
#: Most bytes of items in one index; more items are searched in several blocks.
INDEX_BYTES = 4 << 20
SCHEMA = "doc_id long, item_id long, n_shared long, n_shingles long"


class ItemIndex:
    """Sketches of test items, partitioned by the size of their sets."""

    def __init__(self, items: list[tuple[int, bytes]], least_percent: int) -> None:
        self.least_percent = least_percent
        self.items = []
        for item_id, text in items:
            if words := len(word_spans(np.frombuffer(text, np.uint8))[0]):
                self.items.append((item_id, min(SHINGLE_WORDS, words), shingle_set(text, SHINGLE_WORDS)))
        by_size = defaultdict(lambda: defaultdict(list))
        for k, (_, words, shingles) in enumerate(self.items):
            missing = (100 - least_percent) * len(shingles) // 100
            for h in shingles[:missing + 1].tolist():
                by_size[words, len(shingles).bit_length()][h].append(k)
        self.partitions = []
        for (words, _), sketches in by_size.items():
            groups = list(sketches.values())
            keys = np.array(list(sketches), np.uint64)
            table = IntTable({h: n for n, h in enumerate((keys >> np.uint64(1)).astype(np.int64).tolist())}, -1)
            self.partitions.append((words, keys.max(), table, groups))

    def search(self, text: bytes) -> list[tuple[int, int, int]]:
        """Items in a text, with the shared and all of their shingles."""
        raw = np.frombuffer(text, np.uint8)
        words = word_hashes(raw, *word_spans(raw), lower=True)
        shingles = {n: ngram_hashes(words, n) for n in {p[0] for p in self.partitions}}
        candidates: set[int] = set()
        for n_words, limit, table, groups in self.partitions:
            low = (shingles[n_words][shingles[n_words] <= limit] >> np.uint64(1)).astype(np.int64)
            hits = table.get(low)
            for n in set(hits[hits >= 0].tolist()):
                candidates.update(groups[n])
        if not candidates:
            return []
        sets = {n: np.unique(shingles[n]) for n in {self.items[k][1] for k in candidates}}
        found = []
        for k in sorted(candidates):
            item_id, n_words, own = self.items[k]
            whole = sets[n_words]
            shared = int((whole[np.minimum(np.searchsorted(whole, own), len(whole) - 1)] == own).sum())
            if 100 * shared >= self.least_percent * len(own):
                found.append((item_id, shared, len(own)))
        return found


def find_items(docs: DataFrame, items: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """A row for each document and item (``item_id``, ``text``) inside it.

    Words are compared without regard to the case of A-Z.  An item of fewer
    than five words is in every document with these words in a row; an item
    without words is in no document.  Repeated items count once.
    """
    items = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    texts = spread_over_cores(whole_texts(docs))

    def search(block_of_items: DataFrame) -> DataFrame:
        index = ItemIndex([(r.item_id, r.text.encode()) for r in block_of_items.collect()], least_percent)

        def work(block: pa.RecordBatch) -> list:
            ids = block.column("doc_id").to_pylist()
            rows = [(d, *found) for d, text in zip(ids, block.column("text").cast(pa.binary()).to_pylist(), strict=True)
                    for found in index.search(text)]
            return list(zip(*rows, strict=True)) or [[]] * 4

        return map_blocks(texts, work, SCHEMA)

    blocks = max(1, -(-text_bytes(items) // INDEX_BYTES))
    return reduce(DataFrame.unionAll, (search(items.where(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)) for b in range(blocks)))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item's id."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
