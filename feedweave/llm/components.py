"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each
    node in ``links`` (``a``, ``b``) that reaches a smaller one.

    Each round first links a node's larger neighbours, then its smaller ones,
    to the smallest of them.  That keeps the components and turns each into a
    star around its smallest node; paths shrink by half or more in a round.
    Minima are combined before the shuffle, and no task gathers a node's links.
    Every round is checkpointed, so a lost executor costs no earlier round.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    stars = stars.distinct().checkpoint()
    while True:
        both = stars.unionAll(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        larger = both.where("component > node").join(least, "node").select(
            F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
        new = smaller.where("node <> component").distinct().checkpoint()
        if new.count() == stars.count() and new.exceptAll(stars).isEmpty():
            return new
        stars = new
