"""Normalising free-text user locations against a place gazetteer.

Terms come in two tiers: cities (tier 1), then districts, provinces and
country names (tier 2).  A location resolves to its best word: the lowest
tier, then the leftmost position.  Matching is on whole cleaned words, so
terms holding a space can never match.

Rules, in order:

1. NULL stays NULL.
2. The exact text 'null' gives the default place ('Nepal').
3. The best matching word, with only its first character upper-cased.
4. No match and an empty cleaned text: the default place.
5. Otherwise the cleaned, squeezed, lower-cased text, untrimmed, with
   only its first character upper-cased.

The gazetteer is a small fixed table.  Within a checked bound its terms are
embedded in the plan as a map and every location resolves inside its own
row, with no shuffle.  Above the bound, distinct locations are matched by a
join and the result is joined back on the location text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.text import first_upper, location_words, squeeze_location
from feedweave.session import bounded_rows

DEFAULT_PLACE = "Nepal"
NULL_TEXT = "null"
# Map lookups against an embedded literal scan its keys, so only gazetteers
# up to this size resolve in-row; larger ones resolve by joining distinct
# locations' words with the terms.
INLINE_TERM_LIMIT = 1_000


def read_gazetteer_columns(gazetteer: DataFrame) -> DataFrame:
    """Lower-case every column; NULL, spaces and punctuation are kept."""
    return gazetteer.select(*[F.lower(F.col(c)).alias(c) for c in gazetteer.columns])


def gazetteer_terms(gazetteer: DataFrame, countries: DataFrame, name_col: str = "name",
                    district_col: str = "district", province_col: str = "province",
                    country_col: str = "name") -> DataFrame:
    """Distinct lower-cased terms with their lowest tier (1 city, 2 region)."""
    tiers = (
        gazetteer.select(F.lower(F.col(name_col)).alias("term"), F.lit(1).alias("tier"))
        .unionByName(gazetteer.select(F.lower(F.col(district_col)).alias("term"), F.lit(2).alias("tier")))
        .unionByName(gazetteer.select(F.lower(F.col(province_col)).alias("term"), F.lit(2).alias("tier")))
        .unionByName(countries.select(F.lower(F.col(country_col)).alias("term"), F.lit(2).alias("tier")))
    )
    return tiers.where(F.col("term").isNotNull()).groupBy("term").agg(F.min("tier").cast("int").alias("tier"))


def best_term_inline(location: Column, terms: dict[str, int]) -> Column:
    """struct(tier, pos, term) of the best word, NULL when none matches."""
    if not terms:
        return F.lit(None).cast("struct<tier:int,pos:int,term:string>")
    keys = sorted(terms)
    lookup = F.map_from_arrays(F.lit(keys), F.lit([int(terms[k]) for k in keys]).cast("array<int>"))
    words = location_words(location)
    cands = F.transform(
        words,
        lambda w, i: F.struct(F.try_element_at(lookup, w).alias("tier"), i.alias("pos"), w.alias("term")),
    )
    return F.array_min(F.filter(cands, lambda c: c["tier"].isNotNull()))


def _resolve(location: Column, best_term: Column, best_found: Column, default: str) -> Column:
    cleaned = squeeze_location(location)
    return (
        F.when(location.isNull(), F.lit(None).cast("string"))
        .when(location == F.lit(NULL_TEXT), F.lit(default))
        .when(best_found, first_upper(best_term))
        .when(cleaned == F.lit(""), F.lit(default))
        .otherwise(first_upper(cleaned))
    )


def match_locations(locations: DataFrame, terms: DataFrame, location_col: str = "location") -> DataFrame:
    """For distinct locations: ``location, term, tier`` of the best word
    (NULLs when none), computed with a join on words."""
    distinct = locations.select(F.col(location_col).alias("location")).where("location IS NOT NULL").distinct()
    words = distinct.select("location", F.posexplode(location_words(F.col("location"))).alias("pos", "word"))
    hits = words.join(terms.withColumnRenamed("term", "word"), "word")
    best = hits.groupBy("location").agg(F.min(F.struct("tier", "pos", "word")).alias("best"))
    return distinct.join(best, "location", "left").select(
        "location", F.col("best.word").alias("term"), F.col("best.tier").cast("int").alias("tier")
    )


class LocationNormalizer:
    """Resolves location columns against a set of gazetteer terms."""

    def __init__(self, terms: DataFrame, default: str = DEFAULT_PLACE, inline_limit: int = INLINE_TERM_LIMIT):
        self.terms_df = terms
        self.default = default
        rows = bounded_rows(terms.select("term", "tier"), inline_limit)
        self.inline = None if rows is None else {r["term"]: r["tier"] for r in rows}

    @classmethod
    def from_tables(cls, gazetteer: DataFrame, countries: DataFrame, **kw) -> "LocationNormalizer":
        return cls(gazetteer_terms(gazetteer, countries), **kw)

    def best(self, df: DataFrame, location_col: str) -> DataFrame:
        """Add ``_best`` = struct(tier, pos, term) for each row's location."""
        if self.inline is not None:
            return df.withColumn("_best", best_term_inline(F.col(location_col), self.inline))
        matched = match_locations(df, self.terms_df, location_col).select(
            F.col("location").alias("_loc"),
            F.when(F.col("term").isNotNull(), F.struct("tier", F.lit(0).alias("pos"), "term")).alias("_best"),
        )
        return df.join(matched, df[location_col].eqNullSafe(matched["_loc"]), "left").drop("_loc")

    def normalize(self, df: DataFrame, location_col: str = "location", out_col: str | None = None,
                  only_when: Column | None = None) -> DataFrame:
        """Replace (or add as ``out_col``) the normalised location.

        ``only_when`` restricts normalisation to rows where it is true; other
        rows keep their text.
        """
        out_col = out_col or location_col
        with_best = self.best(df, location_col)
        loc = F.col(location_col)
        resolved = _resolve(loc, F.col("_best.term"), F.col("_best").isNotNull(), self.default)
        if only_when is not None:
            resolved = F.when(only_when, resolved).otherwise(loc)
        return with_best.withColumn(out_col, resolved).drop("_best")

    def match(self, locations: DataFrame, location_col: str = "location") -> DataFrame:
        """Distinct non-NULL locations with their best term and tier."""
        distinct = locations.select(F.col(location_col).alias("location")).where("location IS NOT NULL").distinct()
        if self.inline is None:
            return match_locations(distinct, self.terms_df)
        best = best_term_inline(F.col("location"), self.inline)
        return distinct.select("location", best["term"].alias("term"), best["tier"].cast("int").alias("tier"))
