"""Routing accepted messages by their place's country code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOME, SECONDARY, PLACELESS, DROPPED = "home", "secondary", "placeless", "dropped"
# Routes whose posts are flattened and stored.
KEPT_ROUTES = (HOME, SECONDARY, PLACELESS)
# Routes whose posts carry a place and are flattened one row per ring.
PLACED_ROUTES = (HOME, SECONDARY)


def route_column(msg: Column, home_code: str = "NP", secondary_code: str = "JP") -> Column:
    """'home', 'secondary', 'placeless' (no place or no code) or 'dropped'.

    Codes compare exactly: lower-case 'np' and '' are dropped.
    """
    code = msg["place"]["country_code"]
    return (
        F.when(msg["place"].isNull() | code.isNull(), F.lit(PLACELESS))
        .when(code == home_code, F.lit(HOME))
        .when(code == secondary_code, F.lit(SECONDARY))
        .otherwise(F.lit(DROPPED))
    )


def route_by_country(accepted: DataFrame, home_code: str = "NP", secondary_code: str = "JP") -> DataFrame:
    """Add ``route`` to accepted messages."""
    return accepted.withColumn("route", route_column(F.col("msg"), home_code, secondary_code))
