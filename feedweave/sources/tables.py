"""Loading named tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread a table that scans into fewer splits than the cluster has
    cores (one small Parquet file) round-robin over all of them.

    Parsing and tokenising messages is CPU-bound, so a three-split feed on
    an eight-core executor would leave most cores idle.  A large feed
    already scans into many more splits than cores and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
