"""Comparing the relational user table with the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.records import text_at, variant_object
from feedweave.operators.locations import LocationNormalizer
from feedweave.schema import USER_TEXT_COLUMNS


def disagreements(users: DataFrame, docs: DataFrame, normalizer: LocationNormalizer) -> DataFrame:
    """``id_str``, ``field``, ``relational`` and ``document`` wherever the stores differ.

    An account that only one store has gives the field ``id``.  A text also
    agrees if it is what an update of the user table makes of the document's: the location
    normalised, and '' for NULL.
    """
    table = users.select(F.col("id").cast("string").alias("id_str"), F.struct(*USER_TEXT_COLUMNS).alias("row"))
    parsed = docs.select("id_str", variant_object(F.col("doc")).alias("doc"))
    texts = parsed.select("id_str", *[text_at(F.col("doc"), f"$.{c}").alias(c) for c in USER_TEXT_COLUMNS])
    texts = normalizer.normalize(texts, "location", "clean").select(
        "id_str", "clean", F.struct(*USER_TEXT_COLUMNS).alias("doc"))
    both = table.join(texts, "id_str", "full")

    def field(name: str):
        ours, theirs = F.col(f"row.{name}"), F.col(f"doc.{name}")
        update = F.coalesce(F.col("clean") if name == "location" else theirs, F.lit(""))
        differs = ~(ours.eqNullSafe(theirs) | ours.eqNullSafe(update))
        return F.when(F.col("row").isNotNull() & F.col("doc").isNotNull() & differs,
                      F.struct(F.lit(name).alias("field"), ours.alias("relational"), theirs.alias("document")))

    missing = F.when(F.col("row").isNull() | F.col("doc").isNull(), F.struct(
        F.lit("id").alias("field"), F.when(F.col("row").isNotNull(), F.col("id_str")).alias("relational"),
        F.when(F.col("doc").isNotNull(), F.col("id_str")).alias("document")))
    found = F.array_compact(F.array(missing, *[field(c) for c in USER_TEXT_COLUMNS]))
    return both.select("id_str", F.inline(found))
