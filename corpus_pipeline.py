"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, decides over all
of them, and returns what it keeps with the columns of ``documents``.  The
last one returns the encoded corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.decontamination import find_items
from feedweave.llm.near_duplicates import near_duplicates
from feedweave.llm.piece_bpe import round_trip
from feedweave.llm.quality import GOOD, score_quality, train, training_labels
from feedweave.llm.repeated_passages import remove_repeated
from feedweave.session import new_run_dir
from feedweave.sources.tables import read_table

LEAST_ITEM_WORDS = 3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are scored like any other; an empty table stays empty."""
    model = train(docs, training_labels(read_table(spark, sf_dir, "labels")))
    rejected = score_quality(docs, model).where(F.col("score") < GOOD)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_row_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``; of different texts the greatest stays.

    Only ids are counted over all rows.  They are written and read again, so
    Spark knows their size and moves no texts if few ids are repeated.
    """
    folder = new_run_dir(spark, "repeated_ids")
    docs.groupBy("doc_id").count().where("count > 1").select("doc_id").write.parquet(folder)
    repeated = spark.read.parquet(folder)
    rest = F.struct([c for c in docs.columns if c != "doc_id"])
    merged = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(rest).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(merged.select("doc_id", "row.*"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of the first document of each group of near-duplicates."""
    docs = one_row_each(spark, docs)
    copies = near_duplicates(docs).where("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the texts.

    Characters that a cut leaves incomplete go too.  Documents without a cut
    keep their text and ``n_chars``, if there is one, as they are.  Null and empty
    texts stay, and so do repeated rows.
    """
    cut = remove_repeated(docs).where("n_removed > 0").select("doc_id", whole_characters("kept").alias("cut"))
    cut = cut.dropDuplicates(["doc_id"])  # repeated rows have equal cuts
    new = {"text": F.coalesce("cuts.cut", "docs.text"), "n_chars": F.coalesce(F.length("cuts.cut"), "docs.n_chars")}
    both = docs.alias("docs").join(cut.alias("cuts"), F.col("docs.doc_id") == F.col("cuts.doc_id"), "left")
    return both.select([new[c].alias(c) if c in new else F.col(f"docs.`{c}`") for c in docs.columns])


def whole_characters(kept: str) -> Column:
    """A binary column as text, without incomplete or replacement characters."""
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Items of one or two words occur in ordinary texts too, so they are no
    reason to drop one.  Null and empty texts hold no item and stay."""
    long_enough = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))) >= LEAST_ITEM_WORDS
    leaks = find_items(docs, read_table(spark, sf_dir, "benchmark").where(long_enough))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and check that they decode; one row for each document,
    a null text as the empty one."""
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet
    and read again, so a lost executor never costs an earlier stage."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
