"""Repeated passages, near-duplicates and benchmark items against brute force."""

from __future__ import annotations

import re

import pytest
from pyspark import cloudpickle

from feedweave.llm import near_duplicates, repeated_passages
from feedweave.llm.decontamination import find_items

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.fixture
def sent_settings():
    """Send the module's functions to Spark's workers with the settings of the test."""
    cloudpickle.register_pickle_by_value(repeated_passages)
    yield
    cloudpickle.unregister_pickle_by_value(repeated_passages)


@pytest.mark.parametrize(("common", "sorted_bytes"), [(0, 1 << 20), (2, 300), (1000, 1)])
def test_repeated_passages(docs, texts, monkeypatch, sent_settings, common, sorted_bytes):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", sorted_bytes)
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted(texts.items()):
        raw = (text or "").encode()
        own = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = [any(own[i] in seen for i in range(max(0, at - 49), min(at + 1, len(own)))) for at in range(len(raw))]
        seen.update(own)
        assert bytes(got[doc_id].kept) == bytes(b for b, cut in zip(raw, gone, strict=True) if not cut)
        assert (got[doc_id].n_bytes, got[doc_id].n_removed) == (len(raw), sum(gone))
        assert got[doc_id].n_spans == sum(b and not a for a, b in zip([False, *gone], gone, strict=False))


@pytest.mark.parametrize("few_rows", [0, 8])
def test_near_duplicates(docs, texts, monkeypatch, few_rows):
    monkeypatch.setattr(near_duplicates, "FEW_ROWS", few_rows)
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", 5)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_benchmark_items(spark, docs, texts):
    items = {1: texts[4], 2: " ".join(texts[60].split()[40:80]), 3: "never seen " * 9, 4: None, 5: "two words", 6: "", 7: " ".join(texts[8].split()[3:6]), 8: texts[9].split()[2]}
    table = spark.createDataFrame([*items.items(), (1, texts[4])], "item_id long, text string")
    want = {(d, i) for d, text in texts.items() for i, item in items.items()
            if (own := shingles(item, 5)) and 100 * len(own & shingles(text, min(5, len(item.split())))) >= 80 * len(own)}
    assert {i for d, i in want if d < 100} >= {7, 8}
    assert len(want) > 3
    assert sorted((r.doc_id, r.item_id) for r in find_items(docs, table).collect()) == sorted(want)


def test_empty_tables(spark, no_docs):
    assert repeated_passages.remove_repeated(no_docs).count() == 0
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert find_items(no_docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
