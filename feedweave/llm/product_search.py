"""Exact search for the vectors with the largest inner products (MaxScore).

A dimension is a term: its postings hold every vector's component, and its bound is the
most that it can add to a query's score.  The terms with the lowest bounds,
which together stay below the score of the k-th best vector so far, are not
essential.  The postings of the others are traversed; the rest is only looked up for vectors
that can still compete.

Vectors are dealt into shards and queries into blocks.  A task searches one
shard for one block, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.sources.tables import read_table

SHARD_ROWS = 100_000
QUERY_ROWS = 100_000
#: Vectors that are scored in full at first, so that there is a score to beat.
FIRST_ROWS = 512
#: Terms looked up between two comparisons with the score to beat.
TERMS_AT_ONCE = 4


class Shard:
    """The postings and score bounds of a set of vectors, sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[order], np.ascontiguousarray(vectors[order].T)
        self.highest, self.lowest = self.postings.max(axis=1), self.postings.min(axis=1)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, ties to the smaller id."""
        ids, scores = self._competing(query, slice(0, FIRST_ROWS), None)
        ids, scores = self._top(ids, scores, own, k)
        if len(self.ids) > FIRST_ROWS:
            to_beat = int(scores[-1]) if len(ids) == k else None
            more = self._competing(query, slice(FIRST_ROWS, None), to_beat)
            ids, scores = self._top(np.append(ids, more[0]), np.append(scores, more[1]), own, k)
        return ids, scores

    @staticmethod
    def _top(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        others = ids != own
        ids, scores = ids[others], scores[others]
        first = np.lexsort((ids, -scores))[:k]
        return ids[first], scores[first]

    def _competing(self, query: np.ndarray, rows: slice, to_beat: int | None) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # most that the terms from a place on can add
        essential = len(terms) if to_beat is None else int(np.argmax(np.append(rest < to_beat, True)))
        essential = min(essential, len(terms))
        ids, scores = self.ids[rows], query[terms[:essential]] @ self.postings[terms[:essential], rows]
        if to_beat is None:
            return ids, scores
        alive = np.flatnonzero(scores + rest[essential] >= to_beat)
        scores, start = scores[alive], rows.start
        for at in range(essential, len(terms), TERMS_AT_ONCE):
            some = terms[at:at + TERMS_AT_ONCE]
            scores = scores + query[some] @ self.postings[some[:, None], start + alive]
            keep = scores + rest[min(at + TERMS_AT_ONCE, len(terms))] >= to_beat
            alive, scores = alive[keep], scores[keep]
        return ids[alive], scores


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def whole_numbers(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def largest_products(vectors: DataFrame, asked: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``asked`` holds are queries too.
    Components count in steps of 1 / ``scale``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id; a query is never its own result.

    Vectors that are null or hold a null or non-finite component take no part.
    Shorter vectors count as filled up with zeros.  Of rows with the same id,
    the one with the greatest vector counts.  An empty table gives no rows.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector"), asked.alias("asked"))
    rows = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(
        F.max("vector").alias("vector"), F.max("asked").alias("asked"))
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).first()
    least = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards, blocks = max(least, -(-sizes.n // SHARD_ROWS)), max(1, -(-sizes.asked // QUERY_ROWS))

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    searched = rows.select("vec_id", "vector", dealt(shards).alias("shard"), numbers(blocks).alias("block"))
    queries = rows.where("asked").select("vec_id", "vector", numbers(shards).alias("shard"), dealt(blocks).alias("block"))

    def search(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and asking.num_rows:
            width = max(max(map(len, t["vector"])) for t in (candidates, asking))
            shard = Shard(candidates["vec_id"].to_numpy(), matrix(candidates["vector"], width))
            for own, query in zip(asking["vec_id"].to_pylist(), matrix(asking["vector"], width), strict=True):
                ids, scores = shard.best(query, own, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)],) * 3
        return pa.table([np.concatenate(c) for c in columns], names=["query_id", "vec_id", "score"])

    best = searched.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    return largest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
