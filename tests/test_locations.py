"""Location normalisation: worked cases, inline and join paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedweave.functions.text import location_words
from feedweave.operators.locations import LocationNormalizer, gazetteer_terms

# A small gazetteer and country list made up for the tests.
GAZETTEER = [
    ("Kathmandu", "Kathmandu", "Bagmati"),
    ("Lalitpur", "Lalitpur", "Bagmati"),
    ("Pokhara", "Kaski", "Gandaki"),
    ("Biratnagar", "Morang", "Province No. 1"),
    ("Butwal", "Rupandehi", "Lumbini"),
    ("Madhyapur Thimi", "Bhaktapur", "Bagmati"),
]
COUNTRIES = ["nepal", "japan", "india", "jersey", "united states"]

CASES = [
    (None, None),
    ("Kathmandu, Nepal", "Kathmandu"),
    ("Nepal - POKHARA", "Pokhara"),
    ("Pokhara / Kathmandu", "Pokhara"),
    ("Nepal, Kaski", "Nepal"),
    ("Kaski, Nepal", "Kaski"),
    ("Kathmandu,Nepal", "Kathmandunepal"),
    ("Tokyo, Japan", "Japan"),
    ("New York, United States", "New york united states"),
    ("Madhyapur Thimi", "Madhyapur thimi"),
    ("!!!", "Nepal"),
    ("", "Nepal"),
    ("null", "Nepal"),
    ("* Home", " home"),
    ("! !", " "),
    ("काठमाडौं, नेपाल", "कठमड नपल"),
    ("New Jersey", "Jersey"),
]


@pytest.fixture(scope="module")
def terms(spark):
    gaz = spark.createDataFrame(GAZETTEER, "name STRING, district STRING, province STRING")
    countries = spark.createDataFrame([(c,) for c in COUNTRIES], "name STRING")
    return gazetteer_terms(gaz, countries)


@pytest.mark.parametrize("inline_limit", [1_000, 0])
def test_worked_cases(spark, terms, inline_limit):
    norm = LocationNormalizer(terms, inline_limit=inline_limit)
    assert (norm.inline is None) == (inline_limit == 0)
    rows = spark.createDataFrame([(i, loc) for i, (loc, _) in enumerate(CASES)], "id INT, location STRING")
    got = {r["id"]: r["normalized"] for r in norm.normalize(rows, "location", "normalized").collect()}
    for i, (loc, want) in enumerate(CASES):
        assert got[i] == want, (loc, got[i], want)


def test_restricted_normalisation_keeps_other_rows(spark, terms):
    norm = LocationNormalizer(terms)
    rows = spark.createDataFrame([("Tokyo, Japan", True), ("Tokyo, Japan", False)], "location STRING, home BOOLEAN")
    got = norm.normalize(rows, "location", only_when=F.col("home")).collect()
    assert sorted(r["location"] for r in got) == ["Japan", "Tokyo, Japan"]


def test_city_named_like_district_is_tier_one(terms):
    tiers = {r["term"]: r["tier"] for r in terms.collect()}
    assert tiers["kathmandu"] == 1 and tiers["kaski"] == 2 and tiers["united states"] == 2


def test_words_are_not_trimmed(spark):
    df = spark.createDataFrame([(" a  b",), ("",), (None,), ("a,b\tc",)], "loc STRING")
    got = [r[0] for r in df.select(location_words(F.col("loc"))).collect()]
    assert got == [["", "a", "b"], [""], None, ["abc"]]


def test_match_paths_agree(spark, terms):
    rows = spark.createDataFrame([(loc,) for loc, _ in CASES], "location STRING")
    inline = LocationNormalizer(terms).match(rows).collect()
    joined = LocationNormalizer(terms, inline_limit=0).match(rows).collect()
    assert sorted(map(tuple, inline), key=str) == sorted(map(tuple, joined), key=str)
