"""Binary files of a format of one's own, written and read through Spark.

Spark's text writer puts the bytes of a row in a file and one newline after
them.  Formats that allow for that last byte can so be written to any file
system that Spark reaches, with its commit of whole tasks: an executor that is
lost leaves no half-written file behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(blobs: DataFrame, folder: str) -> None:
    """Write each row of the only column, a binary one, as one file."""
    name = blobs.columns[0]
    blobs.select(F.col(name).cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files as ``content`` with ``part`` and ``piece``, the numbers of the
    partition that a file was written from and of its row in there."""
    def number(group: int):
        return F.regexp_extract("path", r"part-(\d+)-.*?(?:-c(\d+))?\.txt$", group).cast("long")

    files = spark.read.format("binaryFile").load(folder)
    return files.select(number(1).alias("part"), number(2).alias("piece"), "content")
