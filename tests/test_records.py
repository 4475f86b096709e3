"""JSON-producing jobs compared with a plain Python model of each message."""

from __future__ import annotations

import json

import pytest

from feedweave import jobs
from feedweave.schema import USER_COLUMNS
from feedweave.sources.tables import read_table
from tests.conftest import data_dir


def _objects(spark, root):
    """(seq, parsed object) for rows whose value is a JSON object."""
    out = []
    for r in read_table(spark, root, "messages").select("seq", "value").collect():
        try:
            obj = json.loads(r.value) if r.value is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append((r.seq, obj))
    return out


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/odd"


def test_user_documents(spark, root):
    got = {}
    for r in jobs.user_documents(spark, root).collect():
        got.setdefault(r.seq, []).append((r.id_str, None if r.doc is None else json.loads(r.doc)))
    want = {}
    for seq, obj in _objects(spark, root):
        user = obj.get("user")
        if isinstance(user, dict):
            id_str = user.get("id_str")
            want.setdefault(seq, []).append((None if id_str is None else str(id_str), user))
    for seq, docs in want.items():
        assert got[seq] == docs
    assert all(d == [(None, None)] * len(d) for s, d in got.items() if s not in want)


def test_detach_user(spark, root):
    accepted = {r.seq for r in jobs.user_profiles(spark, root).select("seq").collect()}
    got = {r.seq: json.loads(r.value) for r in jobs.detach_user(spark, root).collect()}
    assert set(got) == accepted
    for seq, obj in _objects(spark, root):
        if seq not in accepted:
            continue
        user = obj["user"]
        want = {k: v for k, v in obj.items() if k not in ("user", "user_id", "screen_name")}
        want["user_id"] = user.get("id_str")
        want["screen_name"] = user.get("screen_name")
        assert got[seq] == want


def test_to_json_records(spark, root):
    got = {r.id: json.loads(r.json) for r in jobs.to_json_records(spark, root).collect()}
    for row in read_table(spark, root, "stored_users").collect():
        want = {}
        for c in USER_COLUMNS:
            v = row[c]
            if v is None and c in ("followers_count", "friends_count"):
                continue
            want[c] = "" if v is None else v
        assert got[row.id] == want


def test_write_topic_counts_and_shapes(spark, root):
    records = jobs.write_topic(spark, root).collect()
    routes = dict(jobs.route_by_country(spark, root).groupBy("route").count().collect())
    flat = jobs.flatten_posts(spark, root).join(
        jobs.route_by_country(spark, root).where("route = 'home'").select("seq"), "seq", "left_semi"
    ).count()
    by_topic = {}
    for r in records:
        assert r.key is None
        by_topic.setdefault(r.topic, []).append(json.loads(r.value))
    assert len(by_topic["users_flat"]) == routes["home"]
    assert len(by_topic["posts_raw"]) == routes["home"] + routes["placeless"]
    assert len(by_topic["posts_flat"]) == flat
    for rec in by_topic["posts_flat"]:
        # A NULL instant (unreadable creation time) is left out of the record.
        assert "created_at" not in rec or rec["created_at"].endswith("Z")
        assert isinstance(rec.get("hashtags", []), list)
        assert isinstance(rec["text"], str)
    assert any("created_at" in rec for rec in by_topic["posts_flat"])
    for rec in by_topic["users_flat"]:
        assert all(isinstance(rec[c], str) for c in ("name", "screen_name", "location", "description"))


def test_replace_or_publish(spark, root):
    rows = jobs.replace_or_publish_users(spark, root).collect()
    stored = {r.id_str: json.loads(r.doc) for r in rows if r.action == "stored"}
    published = [(r.id_str, json.loads(r.doc)) for r in rows if r.action == "published"]
    before = {r.id_str: json.loads(r.doc) for r in read_table(spark, root, "user_docs").collect()}
    assert set(stored) == set(before)
    routes = dict(jobs.route_by_country(spark, root).select("seq", "route").distinct().collect())
    latest, unknown = {}, []
    for seq, obj in sorted(_objects(spark, root), key=lambda x: x[0]):
        user = obj.get("user")
        if routes.get(seq) not in ("home", "placeless") or not isinstance(user, dict) or user.get("id_str") is None:
            continue
        if user["id_str"] in before:
            latest[user["id_str"]] = user
        else:
            unknown.append((user["id_str"], user))
    for id_str, doc in stored.items():
        assert doc == latest.get(id_str, before[id_str])
    def canonical(pairs):
        return sorted((i, json.dumps(d, sort_keys=True)) for i, d in pairs)

    assert canonical(published) == canonical(unknown)


def test_repeated_json_keys_keep_the_last_value(spark, scratch):
    """A made-up message whose objects hold a key twice is as good as any other."""
    value = '{"id": 1, "id": 2, "user": {"id": 5, "id_str": "5", "x": 1, "x": [2]}, "b": 1, "b": {"c": 1, "c": 3}}'
    spark.createDataFrame([(1, value)], "seq BIGINT, value STRING").write.parquet(f"{scratch}/messages.parquet")
    [document] = jobs.user_documents(spark, scratch).collect()
    assert document.id_str == "5" and json.loads(document.doc) == {"id": 5, "id_str": "5", "x": [2]}
    [detached] = jobs.detach_user(spark, scratch).collect()
    assert json.loads(detached.value) == {"id": 2, "user_id": "5", "screen_name": None, "b": {"c": 3}}
