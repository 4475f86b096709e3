"""Reading topics as streams of text keys and values.

With Kafka the records come from Spark's Kafka source.  Without a broker a
topic is a folder of Parquet files holding Kafka's record columns
(``key BINARY, value BINARY``); new files are new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RECORD_SCHEMA = "key BINARY, value BINARY"


def topic_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``key, value`` text from a topic.

    ``fmt='kafka'`` reads Kafka (``options`` carry the bootstrap servers
    and ``subscribe``); otherwise ``source`` is a topic folder.  Keys and
    values are decoded as UTF-8; a record without value gives NULL.
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        records = reader.format("kafka").load()
    else:
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        records = reader.schema(RECORD_SCHEMA).format(fmt).load(source)
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def to_folder(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per record: the file
    sink commits each micro-batch in its own log, so a restart neither loses
    nor repeats records."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()


def to_topic(stream: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None,
             available_now: bool = True) -> StreamingQuery:
    """Append ``key, value`` records to a topic (Kafka, or a topic folder
    with Kafka's binary record columns)."""
    records = stream.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if fmt == "kafka":
        writer = records.writeStream.format("kafka").options(**(options or {}))
        writer = writer.option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    return to_folder(records, target, checkpoint, available_now)


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a topic folder as text, read as a batch."""
    return spark.read.schema(RECORD_SCHEMA).parquet(folder).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
