"""Jobs on the whole feed compared with plain Python models of the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedweave import jobs
from feedweave.operators import history, network, places, reach, reconcile
from feedweave.operators.flatten import created_at
from feedweave.operators.locations import LocationNormalizer
from feedweave.schema import USER_DDL
from feedweave.sources.messages import accepted, parse_messages
from feedweave.sources.tables import read_table
from feedweave.streaming import hashtags, replies, sessions
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture(scope="module")
def rows(spark, root):
    """Accepted messages with their shifted creation time."""
    return jobs.accepted_feed(spark, root).select(
        "seq", "received_at", "msg", created_at(F.col("msg")).alias("created_at")).collect()


@pytest.fixture(scope="module")
def posts(rows):
    """The last delivery of each post."""
    last = {}
    for r in sorted((r for r in rows if r.msg.id is not None), key=lambda r: r.seq):
        last[r.msg.id] = r
    return list(last.values())


def number(text: str | None) -> int | None:
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def mentions(msg) -> set[int]:
    return {m.id for m in (msg.entities.user_mentions if msg.entities and msg.entities.user_mentions else []) if m.id is not None}


def exact_scores(links: set[tuple[int, int]], ids: set[int]) -> dict[int, float]:
    """Influence by solving the linear system."""
    order = {i: n for n, i in enumerate(sorted(ids))}
    matrix, n = np.zeros((len(ids), len(ids))), len(ids)
    outgoing = Counter(a for a, _ in links)
    for a, b in links:
        matrix[order[b], order[a]] = 1 / outgoing[a]
    for i in ids:
        if not outgoing[i]:
            matrix[:, order[i]] = 1 / n
    solved = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / max(n, 1)))
    return {i: solved[k] for i, k in order.items()}


def check_ranks(got, links, ids):
    want, linked_by = exact_scores(links, ids), Counter(b for _, b in links)
    assert {r.id for r in got} == ids and len(got) == len(ids)
    assert all(abs(r.score - want[r.id]) <= 0.001 * want[r.id] for r in got)
    assert all(r.linked_by == linked_by[r.id] for r in got)
    assert not got or abs(sum(r.score for r in got) - 1) < 1e-9


def test_rank_accounts(spark, root, rows):
    links, ids = set(), set()
    for r in rows:
        author, other = r.msg.user.id, r.msg.retweeted_status
        named = mentions(r.msg) | {number(r.msg.in_reply_to_user_id_str), other.user.id if other and other.user else None}
        named.discard(None)
        ids |= named | ({author} - {None})
        links |= {(author, t) for t in named if author is not None and t != author}
    check_ranks(jobs.rank_accounts(spark, root).collect(), links, ids)


@pytest.mark.parametrize("shape", ["ring", "random", "pairs and a chain", "empty"])
def test_rank_accounts_on_made_up_networks(spark, shape):
    choose = random.Random(3)
    links = {
        "ring": {(i, (i + 1) % 7) for i in range(7)} | {(i, 0) for i in range(1, 7)},
        "random": {(choose.randrange(60), int(choose.random() ** 3 * 60)) for _ in range(250)},
        "pairs and a chain": {(1, 2), (2, 1), (3, 4), (4, 3), (4, 1)} | {(i, i + 1) for i in range(10, 30)},
        "empty": set(),
    }[shape]
    message = '{"user": {"id": %d}, "entities": {"user_mentions": [{"id": %d}]}}'
    table = spark.createDataFrame([(i, message % pair) for i, pair in enumerate(links)], "seq long, value string")
    got = network.rank_accounts(accepted(parse_messages(table))).collect()
    check_ranks(got, {(a, b) for a, b in links if a != b}, {i for pair in links for i in pair})


def test_mention_communities(spark, root, posts):
    weight = Counter()
    for r in posts:
        for other in mentions(r.msg) - {r.msg.user.id}:
            if r.msg.user.id is not None:
                weight[r.msg.user.id, other] += 1
                weight[other, r.msg.user.id] += 1
    near = defaultdict(dict)
    for (a, b), n in weight.items():
        near[a][b] = n
    label = {i: i for i in near}
    for _ in range(5):
        votes = {i: Counter({label[i]: 1}) for i in near}
        for i, others in near.items():
            for other, n in others.items():
                votes[i][label[other]] += n
        label = {i: min(v, key=lambda c: (-v[c], c)) for i, v in votes.items()}
    members = Counter(label.values())
    got = jobs.mention_communities(spark, root).collect()
    assert sorted(map(tuple, got)) == sorted((i, c, members[c]) for i, c in label.items())


@pytest.mark.parametrize("stretch", [3600, 7 * 86400])
def test_archive_with_profiles(spark, root, monkeypatch, stretch):
    monkeypatch.setattr(history, "STRETCH_SECONDS", stretch)
    versions = defaultdict(list)
    for v in jobs.user_profile_history(spark, root).collect():
        versions[v.id].append(v)
    archive = read_table(spark, root, "post_archive")
    got = {r.id: r for r in jobs.archive_with_profiles(spark, root).collect()}
    stored = archive.collect()
    assert len(got) == len(stored)
    for post in stored:
        known = [v for v in versions[post.user_id] if post.created_at and v.valid_from <= post.created_at]
        best = max(known, key=lambda v: v.from_seq, default=None)
        row = got[post.id]
        assert tuple(row)[:len(post)] == tuple(post)
        assert row.profile_seq == (best and best.from_seq)
        assert (row.name, row.location) == ((best.name, best.location) if best else (None, None))
    assert sum(r.profile_seq is not None for r in got.values()) > 10


def test_suggest_places(spark):
    """Misspelled places, made up for this test."""
    terms = spark.createDataFrame([("kathmandu", 1), ("sri lanka", 2), ("lalitpur", 1), ("", 2), ("ab", 2)], "term string, tier int")
    users = ["Katmandu!", "katmandu", "srilanka", "Lalitpu, kathmando", "Kathmandu", "lalitpur x", None, "", "b", "abcd", "katmandu"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(users)], "id long, location string")
    want = {("Katmandu!", "kathmandu", 1, 1), ("katmandu", "kathmandu", 1, 2), ("srilanka", "sri lanka", 2, 1),
            ("Lalitpu, kathmando", "lalitpur", 1, 1), ("Lalitpu, kathmando", "kathmandu", 1, 1), ("b", "ab", 2, 1)}
    got = places.suggest_places(table, LocationNormalizer(terms)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_locate_points(spark, root, posts):
    boxes = [(r.x0, r.x1, r.y0, r.y1, r.place_id) for r in places.place_boxes(jobs.accepted_feed(spark, root)).collect()]
    want = set()
    for r in posts:
        point = r.msg.coordinates.coordinates if r.msg.coordinates else None
        if point and len(point) > 1 and None not in point[:2]:
            x, y = point[:2]
            around = [((x1 - x0) * (y1 - y0), i) for x0, x1, y0, y1, i in boxes if x0 <= x <= x1 and y0 <= y <= y1]
            want.add((r.msg.id, x, y, min(around)[1] if around else None))
    got = jobs.locate_points(spark, root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and any(w[3] for w in want)


def test_hashtag_reach(spark, root, posts):
    used = defaultdict(set)
    new = {r.msg.id for r in posts}
    entries = [(r.created_at, r.msg.user.id, [h.text for h in (r.msg.entities.hashtags if r.msg.entities else None) or [] if h]) for r in posts]
    entries += [(r.created_at, r.user_id, r.hashtags) for r in read_table(spark, root, "post_archive").collect() if r.id not in new]
    for at, author, tags in entries:
        if at is not None and author is not None:
            for tag in tags or []:
                if tag is not None:
                    used[tag.lower(), at.date()].add(author)
    got = jobs.hashtag_reach(spark, root).collect()
    assert {(r.hashtag, r.day) for r in got} == set(used) and len(got) == len(used)
    for r in got:
        days = {d: a for (t, d), a in used.items() if t == r.hashtag and d <= r.day}
        week = set().union(*(a for d, a in days.items() if (r.day - d).days < 7))
        assert abs(r.week_authors - len(week)) <= 0.05 * len(week)
        assert abs(r.total_authors - len(set().union(*days.values()))) <= 0.05 * len(set().union(*days.values()))


def test_reach_of_many_authors(spark):
    """Made-up authors, more than a small summary holds exactly."""
    rows = spark.range(200_000).selectExpr("'x' AS hashtag", "date_add(DATE'2024-01-01', CAST(id % 10 AS INT)) AS day", "id % 90000 AS author")
    last = reach.reach(reach.daily_reach(rows)).orderBy(F.desc("day")).first()
    assert abs(last.total_authors - 90_000) < 0.05 * 90_000
    assert abs(last.week_authors - 63_000) < 0.05 * 63_000


def test_sessions_join_at_the_gap_and_over_midnight(spark):
    start = dt.datetime(2024, 1, 1, 23, 0)
    minutes = [0, 30, 60, 90, 121, 200, 230]
    pieces = [(1, start + dt.timedelta(minutes=m), start + dt.timedelta(minutes=m), 1) for m in minutes]
    table = spark.createDataFrame(pieces, "user_id long, started_at timestamp, ended_at timestamp, posts long")
    assert sorted(r.posts for r in sessions.sessions(table, 1800).collect()) == [1, 2, 4]


def test_disagreeing_stores(spark):
    """Made-up users: only one store has some, others differ in a field or only in form."""
    terms = LocationNormalizer(spark.createDataFrame([("kathmandu", 1)], "term string, tier int"))
    users = [(1, "a", "a", "Kathmandu", "", 1, 1, "u"), (2, "B", None, None, None, 1, 1, None), (3, "c", "c", None, None, 1, 1, None)]
    docs = [("1", '{"name": "a", "screen_name": "a", "location": "in KATHMANDU", "profile_image_url_https": "u"}'),
            ("2", '{"name": "b", "screen_name": 5, "location": null}'), ("04", '{}'), ("5", "[1]")]
    got = reconcile.disagreements(
        spark.createDataFrame(users, USER_DDL), spark.createDataFrame(docs, "id_str string, doc string"), terms).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("2", "name", "B", "b"), ("3", "id", "3", None), ("04", "id", None, "04"), ("5", "id", None, "5")], key=str)
