"""Stages of corpus preparation on rows that were delivered several times."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from feedweave.session import new_run_dir

PASSAGE = "a passage that both of these documents hold, longer than fifty bytes. "


def repeated_rows(spark):
    texts = {1: PASSAGE + "the first goes on about rivers and boats", 2: "the second begins with hills. " + PASSAGE, 3: None}
    rows = [(i, t, len(t or "")) for i, t in texts.items() for _ in range(6)]
    return spark.createDataFrame([*rows, (4, "only once", 9)], "doc_id long, text string, n_chars int").repartition(4)


def test_one_row_of_each_document_stays(spark):
    docs = repeated_rows(spark)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(kept) == sorted(docs.distinct().collect())


def test_cuts_do_not_multiply_repeated_rows(spark):
    cut = corpus_pipeline.cut_repeated_passages(spark, repeated_rows(spark), "").collect()
    assert Counter(r.doc_id for r in cut) == {1: 6, 2: 6, 3: 6, 4: 1}
    assert {r.text for r in cut if r.doc_id == 2} == {"the second begins with hills. "}


def tables_in(spark, folder: str, rows: list) -> str:
    """Made-up tables: labelled prose and junk, and two benchmark items."""
    labels = [(i, int(i < 1000)) for i, *_ in rows]
    items = [(1, "what is the tallest mountain that people climbed before the war"), (2, "river")]
    for name, table, schema in (("documents", rows, "doc_id long, text string, n_chars int, cut string, score int"),
                                ("labels", labels, "doc_id long, quality int"), ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(table, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_whole_run(spark):
    """Junk, near copies and leaked items go; odd and repeated rows neither stop the run nor multiply."""
    choose = random.Random(8)
    words = ["".join(choose.choices("abcdefgh", k=choose.randint(2, 8))) for _ in range(400)]
    texts = {i: " ".join(choose.choices(words, k=60)) + ". by the river" for i in range(80)}
    texts |= {80: texts[3] + " again", 81: texts[4] + " What is the tallest mountain that people climbed before the war?",
              82: " ".join(choose.choices(words, k=60)) + " " + PASSAGE, 83: PASSAGE + " ".join(choose.choices(words, k=60)),
              84: texts[5]}
    texts[4] = " ".join(choose.choices(words, k=70))
    texts |= {1000 + i: "### %%% " * (i + 3) for i in range(40)}
    rows = [(i, t, len(t), "x", 1) for i, t in texts.items()] + [(7, texts[7], 0, "x", 1)] * 5 + [(90, None, 0, None, None), (91, "", 0, None, None)]
    got = corpus_pipeline.run(spark, tables_in(spark, new_run_dir(spark, "tables"), rows)).collect()
    kept = Counter(r.doc_id for r in got)
    assert set(kept.values()) == {1}
    assert set(kept) - {90, 91} == {*range(80), 82, 83}
    assert {r.doc_id for r in got if r.n_tokens == 0} <= {90, 91}


def test_empty_run(spark):
    assert corpus_pipeline.run(spark, tables_in(spark, new_run_dir(spark, "tables"), [])).count() == 0
