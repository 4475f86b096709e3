"""Running vectorised work over blocks of whole documents inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.llm.chunks import forget_chunks
from feedweave.session import new_run_dir

BLOCK_BYTES = 4 << 20


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as the empty one.

    Other columns are dropped here, so a table may carry any extra columns,
    also ones that share a name with an operator's results.
    """
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def split_batch(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of ``column``
    each; a longer text makes a run of its own."""
    values = batch.column(column)
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1] \
        if len(values) else np.zeros(1, np.int32)
    start = 0
    while start < len(values):
        end = int(np.searchsorted(offsets, int(offsets[start]) + limit, side="right")) - 1
        end = min(max(end, start + 1), len(values))
        yield batch.slice(start, end - start)
        start = end


def map_blocks(rows: DataFrame, work: Callable[[pa.RecordBatch], list], schema: str,
               column: str = "text", limit: int = BLOCK_BYTES, encodes: bool = False) -> DataFrame:
    """Apply ``work`` to blocks of rows; it returns the columns of ``schema``.

    A block holds whole rows, so memory is bounded by ``limit`` or by the
    longest single text.  Spark's Python workers live on from job to job, so
    work that does not encode texts (``encodes``) first frees what encoders
    remember, and all work gives unused memory back in the end.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encodes:
            forget_chunks()
        for batch in batches:
            for block in split_batch(batch, column, limit):
                columns = [pa.array(v, type=f.type) for v, f in zip(work(block), target, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=target)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def text_bytes(total: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes of a column over all rows."""
    return total.agg(F.sum(F.octet_length(column))).first()[0] or 0


def partitions_for(rows: DataFrame, target_bytes: int, column: str = "text") -> int:
    """How many partitions give each about ``target_bytes`` of text, and at
    least the session's number of shuffle partitions."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-text_bytes(rows, column) // target_bytes))


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it again.

    That cuts its lineage, and Spark then knows its size: it broadcasts small tables
    and so filters a large one at its scan, without moving it."""
    folder = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
