"""Reply threads over small made-up chains."""

from __future__ import annotations

from feedweave.operators.threads import reply_threads


def test_chains_circles_and_unseen_parents(spark):
    posts = {1: None, 10: 99, 11: 10, 20: 20, 21: 20, 30: 31, 31: 32, 32: 30} | {i: i - 1 for i in range(101, 140)} | {100: None}
    rows = reply_threads(spark.createDataFrame(list(posts.items()), "id long, parent_id long")).collect()
    got = {r.id: (r.thread_id, r.depth) for r in rows}
    assert len(rows) == len(posts)
    assert got[1] == (1, 0) and got[10] == (99, 1) and got[11] == (99, 2)
    assert all(got[i] == (None, None) for i in (20, 21, 30, 31, 32))
    assert all(got[i] == (100, i - 100) for i in range(100, 140))


def test_no_posts(spark):
    assert reply_threads(spark.createDataFrame([], "id long, parent_id long")).collect() == []
