"""Repetition rules, the quality classifier and the language model."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedweave.llm import boosting, language_model
from feedweave.llm.attention import CLASSES, CONTEXT, PAD, SYMBOLS, Attention
from feedweave.llm.language_model import Words, score_documents, subwords
from feedweave.llm.quality import score_quality, train
from feedweave.llm.repetition import repetition_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition(docs, texts):
    got = {r.doc_id: r for r in repetition_quality(docs).collect()}
    for doc_id, text in texts.items():
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.n_dup_lines == sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        assert (r.n_repeat_words, r.base_failed) == (len(inside), failed)
        assert not (r.kept and failed)
    assert got[0].kept and not got[206].kept


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    model = boosting.fit(rows[:3000], labels[:3000])
    assert ((model.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert (boosting.fit(rows[:0], labels[:0]).predict(rows[:3]) == 0.5).all()


def test_quality_on_held_out_texts(spark, docs, texts, no_docs):
    junk = [(1000 + i, "### %%% " * (i + 3)) for i in range(40)]
    both = docs.select("doc_id", "text").where("doc_id < 90").unionAll(spark.createDataFrame(junk, "doc_id long, text string"))
    labels = both.where("doc_id % 4 <> 0").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    model = train(both, labels.unionAll(spark.createDataFrame([(1, None)], "doc_id long, quality int")))
    held_out = score_quality(both.where("doc_id % 4 = 0"), model).collect()
    assert all((r.score >= 0.7) == (r.doc_id < 1000) for r in held_out)
    assert score_quality(docs, model).count() == len(texts)
    assert score_quality(docs, train(no_docs, labels)).select("score").distinct().collect() == [(0.5,)]


def test_attention_gradients_and_windows():
    random = np.random.default_rng(3)
    model = Attention()
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    symbols, classes = random.integers(0, SYMBOLS, (2, CONTEXT)), random.integers(0, CLASSES, (2, CONTEXT))
    _, gradients = model.gradients(symbols, classes)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-4, -2e-4):
            model.weights[name][at] += step
            losses.append(model.gradients(symbols, classes)[0])
        model.weights[name][at] += 1e-4
        assert math.isclose((losses[0] - losses[1]) / 2e-4, gradient[at], rel_tol=1e-3)
    given = np.append(np.full(CONTEXT, PAD), random.integers(0, SYMBOLS, 16))
    share = random.random(CLASSES)
    found = [model.score(given, np.full(len(given), c), share) for c in range(CLASSES)]
    chances = np.exp([logs[CONTEXT:] for logs, _ in found])
    assert np.allclose(chances.sum(axis=0), 1, atol=1e-3)
    assert np.allclose(share @ chances, found[0][1][CONTEXT:], atol=1e-3)


def test_gradients_keep_single_precision():
    places = np.arange(2 * CONTEXT).reshape(2, CONTEXT)
    _, gradients = Attention().gradients(places, places)
    assert {g.dtype for g in gradients.values()} == {np.dtype(np.float32)}


def test_training_takes_every_place():
    class Noted(Attention):
        def gradients(self, symbols, targets):
            assert (targets == symbols + 1).all()
            seen[symbols] = True
            return 0.0, {}

    for size in (7, 1000, 48 * CONTEXT * 1600 + 5):
        places, seen = np.arange(size), np.zeros(size, bool)
        for part in range(3):
            Noted().train(places, places + 1, part, 3)
        assert seen.all()


def test_spelling_of_words():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["Unbelievable unbelievers  believe\n", "", "\u00a0x \u65e5\u672c UNBELIEVABLE <|endoftext|>", " \t "]
    for more in ([], ["\u00a0 \u00a0 \u2003"]):
        check_spelling(texts + more, ranks)


def test_short_texts_are_read_together(monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    read, spans = [], language_model.word_spans
    monkeypatch.setattr(language_model, "word_spans", lambda raw: read.append(len(raw)) or spans(raw))
    texts = ["one two", "", " three\n"] * 100 + ["long " * 20_000, "four"]
    words = Words([t.encode() for t in texts], ranks)
    assert len(read) == 3
    assert words.sizes.tolist() == [len(WORD.findall(t)) + 1 for t in texts]


def check_spelling(texts, ranks):
    words = Words([t.encode() for t in texts], ranks)
    places, sizes = words.places()
    encoder, ids = subwords(ranks), words.spelling[places].tolist()
    at, begun = 0, {}
    for text, size in zip(texts, sizes, strict=True):
        assert ids[at + size - 1] == encoder.n_vocab
        assert encoder.decode(ids[at:at + size - 1]) == "".join(" " + w.lower() for w in WORD.findall(text))
        at += size
    for place in places.tolist():
        first = place
        while not words.opens[first]:
            first -= 1
        begun.setdefault(tuple(words.spelling[first:place + 1].tolist()), set()).add(int(words.begun[place]))
    assert all(len(x) == 1 for x in begun.values()) and len(set.union(*begun.values())) == len(begun) == len(words.beginnings)


def test_language_model_scores(docs, texts, no_docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 5 == 0, ranks, sample_documents=50).collect()}
    lower = {i: i + 32 for i in range(65, 91)}
    tokens = {i: [*WORD.findall((t or "").translate(lower)), None] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i % 5 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    assert math.isclose(got[300].score, got[301].score, abs_tol=2e-3)
    assert score_documents(no_docs, F.lit(False), ranks).count() == 0


def test_language_model_counts_every_document(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(i, "the river runs to the sea") for i in range(300)] + [(300, "zebra quartz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    model, counts, classes, symbols = language_model.fit(docs, ranks, sample_documents=20)
    encoder = subwords(ranks)
    expected = Counter(i for _, text in rows for i in [*encoder.encode_ordinary(" " + text), encoder.n_vocab])
    assert {i: n for i, n in enumerate(counts.tolist()) if n} == expected
    rare = encoder.encode_ordinary(" zebra quartz")
    assert len(set(classes[rare])) == len(rare)
    follows = model.weights["near"][symbols[rare[0]]]
    assert follows[classes[rare[1]]] > model.weights["near"][symbols[rare[1]]][classes[rare[1]]]
