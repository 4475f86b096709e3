"""Importance resampling and the product search against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedweave.llm import importance, product_search

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    joined = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(w.encode()) % 10_000 for w in joined]


@pytest.mark.parametrize("piece", [8 << 20, 40])
def test_resampling(spark, docs, texts, monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE", piece)
    target = [texts[3], None, "", texts[60], texts[60]]
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    found = {i: features(t) for i, t in texts.items()}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, (words, buckets) in found.items():
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        weight = gain // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: place for place, r in enumerate(able[:25 * len(able) // 100], 1)}
    assert len(got) == len(texts) and len(ranks) > 10
    assert {tuple(r) for r in got} == {(*r[:4], ranks.get(r[0])) for r in rows}


def test_repeated_rows_are_drawn_one_by_one(spark, no_docs):
    text = "twenty words " * 10
    docs = spark.createDataFrame([(1, text)] * 7 + [(2, "short")], "doc_id long, text string")
    ranks = [r["rank"] for r in importance.resample(docs, docs.limit(0), percent=50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3] and len(ranks) == 8
    assert importance.resample(no_docs, docs).count() == 0


def test_selected_key_equals_sorting(spark):
    choose = random.Random(4)
    keys = [(choose.randint(-5, 5), choose.randint(0, 400)) for _ in range(3000)]
    table = spark.createDataFrame(keys, "score long, doc_id long").repartition(7)
    ranked = sorted(keys, key=lambda k: (-k[0], k[1]))
    for place in (1, 700, 1501, 3000):
        assert importance.select_key(table, place, few_keys=20) == ranked[place - 1]


@pytest.mark.parametrize("first_rows", [4, 512])
def test_largest_products(spark, monkeypatch, first_rows):
    monkeypatch.setattr(product_search, "FIRST_ROWS", first_rows)
    choose = random.Random(2)
    centres = [[choose.gauss(0, 0.5) for _ in range(9)] for _ in range(4)]
    vectors = {i: [x + choose.gauss(0, 0.05) for x in choose.choice(centres)] for i in range(200)}
    vectors |= {i: vectors[3] for i in range(200, 210)} | {210: vectors[5][:4], 211: [], 212: [-1.0] * 9}
    odd = {300: None, 301: [None, 1.0], 302: [math.nan] * 9, 303: [math.inf] * 9}
    rows = [(i, v, 1, 0) for i, v in (vectors | odd).items()] + [(7, vectors[7], 1, 0)] * 3
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int, rank int").repartition(5)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    want = set()
    for q, query in whole.items():
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v, strict=False)), i) for i, v in whole.items() if i != q)
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = product_search.largest_products(table, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert product_search.largest_products(table.limit(0), F.lit(True)).count() == 0
    assert product_search.largest_products(table.where("vec_id < 3"), F.lit(True)).count() == 6
