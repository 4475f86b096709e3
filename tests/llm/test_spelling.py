"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feedweave.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def invented_words() -> dict[int, str | None]:
    """Frequent words and rare ones with errors, made up for this test."""
    choose = random.Random(11)
    common = ["".join(choose.choices("abéñ", k=choose.randint(6, 10))) for _ in range(40)]
    words = [w for w in common for _ in range(choose.choice([1, 2, 25, 300]))]
    for word in choose.choices(words, k=400):
        at = choose.randrange(len(word))
        words.append(word[:at] + choose.choice(["", "a", "ab", word[at] * 2]) + word[at + 1:])
    choose.shuffle(words)
    texts = {i: choose.choice([" ", "-", "1"]).join(words[i * 30:i * 30 + 30]) for i in range(len(words) // 30)}
    return texts | {900: None, 901: "", 902: "ABÉÑABAB abÉñabab", 903: "x" * 5000 + " " + "x" * 5000 + " " + "x" * 4999 + "y",
                    904: "chained1" * 400 + "chaimed " * 30 + "chaime " * 2 + "chaimedd " * 3}


@pytest.mark.parametrize(("group_words", "piece"), [(20_000, 4 << 20), (5, 100)])
def test_spelling_variants(spark, monkeypatch, group_words, piece):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "PIECE", piece)
    texts = invented_words()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, word string, n int")
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w for t in texts.values() for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    close = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and v != w and near(v, w)] for w in counts}
    form = {w: min(c, key=lambda v: (-counts[v], v)) for w, c in close.items() if c}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}
    want = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        want.add((word, form.get(word), root, n, len(close[word]), counts.get(form.get(word))))
    got = spelling.spelling_variants(docs.repartition(3)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert sum(r.form is not None for r in got) > 10 and any(r.root not in (r.word, r.form) for r in got)


def test_texts_without_words(spark, no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, "only once here")], "doc_id long, text string")).count() == 0
