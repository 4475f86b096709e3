"""Worked edge cases of the column functions and per-message operators."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedweave.functions.text import format_ring, stringify_list
from feedweave.functions.times import parse_created_at, shift_to_utc
from feedweave.operators import flatten, routing
from feedweave.sources.messages import accepted, parse_messages, rejected


def _one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("text, parsed, shifted", [
    ("Tue Mar 16 03:00:00 +0000 2021", dt.datetime(2021, 3, 16, 3), dt.datetime(2021, 3, 15, 21, 15)),
    ("Mon Jan 01 00:00:07 +0000 2024", dt.datetime(2024, 1, 1, 0, 0, 7), dt.datetime(2023, 12, 31, 18, 15, 7)),
    ("Tue Jan 16 03:00:00 +0545 2024", dt.datetime(2024, 1, 15, 21, 15), dt.datetime(2024, 1, 15, 15, 30)),
    ("junk", None, None),
    ("Fri Feb 30 03:00:00 +0000 2024", None, None),
    ("Tue Jan 16 03:00:00 UTC 2024", None, None),
    ("2024-01-10T05:25:33Z", None, None),
    ("", None, None),
    (None, None, None),
])
def test_created_at(spark, text, parsed, shifted):
    assert _one(spark, parse_created_at, text) == parsed
    assert _one(spark, lambda c: shift_to_utc(parse_created_at(c)), text) == shifted


def test_ring_and_list_text(spark):
    ring = _one(spark, format_ring, [[85.0, 27.5], [85.25, 28.0]], "v ARRAY<ARRAY<DOUBLE>>")
    assert ring == "((85.0,27.5),(85.25,28.0))"
    assert _one(spark, format_ring, [], "v ARRAY<ARRAY<DOUBLE>>") == "()"
    assert _one(spark, format_ring, [[0.0001, 1e7]], "v ARRAY<ARRAY<DOUBLE>>") == "((1.0E-4,1.0E7))"
    quoted = _one(spark, lambda c: format_ring(c, "quoted"), [[85.0, 27.5], [85.25, 28.0]], "v ARRAY<ARRAY<DOUBLE>>")
    assert quoted == '"85.0,27.5","85.25,28.0"'
    for value, want in [(["a", "b"], "[a,b]"), ([], "[]"), (None, None), (["a", None], "[a,null]")]:
        assert _one(spark, stringify_list, value, "v ARRAY<STRING>") == want
    assert _one(spark, stringify_list, [3, None], "v ARRAY<BIGINT>") == "[3,null]"


def _message(seq, **fields):
    body = {"created_at": "Tue Jan 16 03:00:00 +0000 2024", "id": 1000 + seq, "text": "short",
            "user": {"id": 7, "id_str": "7", "screen_name": "u7"}, "lang": "en"}
    body.update(fields)
    return seq, json.dumps(body)


def test_routes_and_rejects(spark):
    # Messages made up for the test.
    rows = [
        _message(1, place={"country_code": "NP", "country": "Nepal"}),
        _message(2, place={"country_code": "JP", "country": "日本"}),
        _message(3, place=None),
        _message(4, place={"country_code": "US", "country": "United States"}),
        _message(5, place={"country_code": "np", "country": "Nepal"}),
        _message(6),
        (7, ""), (8, "{bad"), (9, '{"limit":{"track":3}}'), (10, None), (11, "[1]"), (12, '{"user": "x"}'),
    ]
    parsed = parse_messages(spark.createDataFrame(rows, "seq BIGINT, value STRING"))
    routes = dict(routing.route_by_country(accepted(parsed)).select("seq", "route").collect())
    assert routes == {1: "home", 2: "secondary", 3: "placeless", 4: "dropped", 5: "dropped", 6: "placeless"}
    reasons = dict(rejected(parsed).select("seq", "reason").collect())
    assert reasons == {7: "empty", 8: "malformed", 9: "no_user", 10: "empty", 11: "malformed", 12: "malformed"}


def test_flatten_rules(spark):
    ring_a = [[85.0, 27.5], [85.25, 28.0]]
    ring_b = [[1.5, 2.5]]
    rows = [
        _message(1, place={"country": "日本", "country_code": "JP", "bounding_box": {"coordinates": [ring_a, ring_b]}},
                 extended_tweet={"full_text": "the full text"},
                 entities={"hashtags": [], "user_mentions": []}),
        _message(2, place={"country": "नेपाल", "country_code": "NP", "bounding_box": {"coordinates": []}}),
        _message(3, extended_tweet={"full_text": "long"}, coordinates={"coordinates": [1.0, 2.0]},
                 entities={"hashtags": [{"text": "A"}, {"text": "A"}],
                           "user_mentions": [{"id": 5, "name": "Five"}, {"id": None, "name": None}]}),
    ]
    msgs = accepted(parse_messages(spark.createDataFrame(rows, "seq BIGINT, value STRING")))
    placed = flatten.flatten_placed(msgs.where("msg.place IS NOT NULL"), "fullest", recode=True).collect()
    assert [(r.seq, r.pos, r.text, r.country, r.coordinates) for r in placed] == [
        (1, 0, "the full text", "Japan", "((85.0,27.5),(85.25,28.0))"),
        (1, 1, "the full text", "Japan", "((1.5,2.5))"),
    ]
    assert placed[0].hashtags == [] and placed[0].user_mentions_id is None and placed[0].user_mentions_name is None
    short = flatten.flatten_placed(msgs.where("msg.place IS NOT NULL"), "short").collect()
    assert {r.text for r in short} == {"short"} and {r.country for r in short} == {"日本"}
    placeless = flatten.flatten_placeless(msgs.where("msg.place IS NULL")).collect()
    assert len(placeless) == 1
    row = placeless[0]
    assert (row.text, row.coordinates, row.country) == ("short", None, None)
    assert row.hashtags == ["A", "A"] and row.user_mentions_id == [5, None] and row.user_mentions_name == ["Five", None]
    filled = flatten.fill_key_defaults(spark.createDataFrame([(None, None), ("", "x")], "country STRING, lang STRING"))
    assert [tuple(r) for r in filled.collect()] == [("N/A", "N/A"), ("", "x")]


def test_recode_only_exact_name(spark):
    df = spark.createDataFrame([("日本",), (" 日本",), ("नेपाल",), (None,), ("Deutschland",)], "country STRING")
    got = [r[0] for r in df.select(flatten.recode_country(F.col("country"))).collect()]
    assert got == ["Japan", " 日本", "नेपाल", None, "Deutschland"]
