"""Cleaning of master tables, so that joins to them neither multiply sales nor split report groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.quality import outer_trimmed


def clean_product_master(products: DataFrame) -> DataFrame:
    """One row per non-null product_id and one spelling per category, with the number of ``versions`` listed.

    Categories that differ only in case or outer white space become one, spelled as on most product rows (ties: the
    text first in code point order). Of a product's different rows, one with a category and a name goes first, then
    the smallest. Repeats collapse map-side, so only distinct product rows are shuffled.
    """
    listed = products.groupBy("product_id", "product_name", "category").agg(F.count(F.lit(1)).alias("_rows"))
    labels = listed.where(F.col("category").isNotNull()).groupBy(outer_trimmed("category").alias("_label")).agg(F.sum("_rows").alias("_rows"))
    spellings = labels.groupBy(F.lower("_label").alias("_key")).agg(
        F.min_by("_label", F.struct((-F.col("_rows")).alias("_order"), "_label")).alias("_spelling")
    )
    preferred = F.struct(
        F.col("category").isNull().alias("_no_category"), F.col("product_name").isNull().alias("_no_name"), "product_name", "category"
    )
    picked = (
        listed.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min(preferred).alias("_row"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .select("product_id", "_row.product_name", F.lower(outer_trimmed("_row.category")).alias("_key"), "versions")
    )
    return picked.join(spellings, "_key", "left").select("product_id", "product_name", F.col("_spelling").alias("category"), "versions")
