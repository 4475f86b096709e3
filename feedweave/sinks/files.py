"""File sinks: staging, partitioned tables and CSV.

CSV cannot hold lists or structs, so list columns are rendered as text
before they are written.  The CSV options below make a write/read round
trip lossless: NULL stays distinct from '', and commas, quotes, line breaks
and edge spaces inside values survive.  A text that looks like the marker for
NULL gets one more backslash in front, which reading takes off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The marker written for NULL, distinct from the empty string.
CSV_NULL = "\\N"
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    Used where one batch feeds several outputs: the batch is computed once,
    lives in the shared folder (so a lost executor costs no recomputation
    of the whole lineage) and later reads start from compact columnar files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "errorifexists") -> None:
    """Write a table partitioned by ``partition_cols``.

    The ``rebalance`` hint clusters rows by the partition columns, so each
    task writes few files per partition value, and lets adaptive execution
    split a skewed value (one language or country can hold most rows) over
    several tasks and merge small ones; file sizes follow the data instead
    of a fixed fan-out.
    """
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)
    df.write.mode(mode).partitionBy(*partition_cols).parquet(path)


def marker_texts(df: DataFrame, change: Callable[[Column], Column], least: int) -> DataFrame:
    """Change the texts of at least ``least`` backslashes and an N."""
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    looks_null = r"^\\{%d,}N\z" % least
    return df.withColumns({c: F.when(F.col(c).rlike(looks_null), change(F.col(c))).otherwise(F.col(c)) for c in texts})


def write_csv(df: DataFrame, path: str, header: bool, mode: str, single_file: bool = False) -> None:
    """Write CSV with lossless options.

    ``single_file`` gathers the rows into one output file through one
    shuffle, while the scan and filters upstream stay parallel.
    """
    df = marker_texts(df, lambda c: F.concat(F.lit("\\"), c), least=1)
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, header: bool) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its schema."""
    rows = spark.read.options(**CSV_READ_OPTIONS).option("header", str(header).lower()).schema(schema).csv(path)
    return marker_texts(rows, lambda c: F.substring(c, 2, 1 << 30), least=2)


def export_csv(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Export to exactly one headed CSV file; fails if ``path`` exists.
    Returns the rows read back from the file."""
    write_csv(df, path, header=True, mode="errorifexists", single_file=True)
    return read_csv(df.sparkSession, path, schema, header=True)


def append_csv(df: DataFrame, folder: str, batch_id: str, schema: str) -> DataFrame:
    """Append header-less CSV files for one batch under ``folder``.

    Each batch lands in its own ``batch_id=<id>`` sub-folder, so earlier
    files stay untouched and the appended rows can be read back alone.
    """
    path = f"{folder.rstrip('/')}/batch_id={batch_id}"
    write_csv(df, path, header=False, mode="append")
    return read_csv(df.sparkSession, path, schema, header=False)


def ddl_of(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """DDL string of (some) columns of ``df``."""
    cols = columns or df.columns
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols)


def with_partition_copy(df: DataFrame, col: str) -> tuple[DataFrame, str]:
    """Add a text copy of ``col`` to partition by, keeping ``col`` exact in
    the data files ('' and case survive a round trip through folder names)."""
    part = f"{col}_part"
    return df.withColumn(part, F.col(col).cast("string")), part
