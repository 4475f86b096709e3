"""CSV files."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from feedweave.plans import exports
from feedweave.sinks import files

# Values made up to exercise CSV quoting: separators, quotes, line breaks,
# edge spaces, the empty string and NULL.
TRICKY = [
    (1, 'a,b', ' lead', 'trail ', dt.datetime(2024, 1, 16, 0, 0, 0, 123456)),
    (2, 'say "hi"', '', None, None),
    (4, '\\N', '\\\\N', 'N', None),
    (5, None, '\\N\n', '"\\N"', None),
    (3, 'two\nlines', '\\', 'x\r\ny', dt.datetime(2024, 2, 29, 23, 59, 59)),
]
TRICKY_DDL = "id BIGINT, a STRING, b STRING, c STRING, ts TIMESTAMP"


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_is_lossless(spark, scratch, header):
    df = spark.createDataFrame(TRICKY, TRICKY_DDL)
    files.write_csv(df, f"{scratch}/csv", header=header, mode="errorifexists")
    back = files.read_csv(spark, f"{scratch}/csv", TRICKY_DDL, header=header)
    assert sorted(map(tuple, back.collect())) == sorted(TRICKY)


def test_append_keeps_earlier_batches(spark, scratch):
    df = spark.createDataFrame(TRICKY, TRICKY_DDL)
    first = files.append_csv(df, f"{scratch}/folder", "1", TRICKY_DDL)
    second = files.append_csv(df.limit(1), f"{scratch}/folder", "2", TRICKY_DDL)
    assert first.count() == len(TRICKY) and second.count() == 1
    everything = files.read_csv(spark, f"{scratch}/folder", TRICKY_DDL + ", batch_id STRING", header=False)
    assert everything.count() == len(TRICKY) + 1


def test_export_writes_one_headed_file_and_refuses_existing_path(spark, scratch, small_tables):
    posts = spark.read.parquet(f"{small_tables}/post_archive.parquet")
    out = f"{scratch}/export"
    back = exports.export_posts(posts, out, "2024-01-16", "en")
    assert back.count() == exports.posts_for_export(posts, "2024-01-16", "en").count()
    local = out.replace("file:", "")
    parts = glob.glob(os.path.join(local, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as handle:
        assert handle.readline().startswith("id,created_at,text")
    with pytest.raises(Exception):
        exports.export_posts(posts, out, "2024-01-16", "en")
