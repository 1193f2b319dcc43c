"""Per-product price statistics and per-store activity over the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date


def _priced(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("price").isNotNull() & ~F.isnan("price"))


def product_price_stats(sales: DataFrame) -> DataFrame:
    """Per product_id (null its own group): priced rows, min, max, mean and distinct prices.

    Rows with a null or NaN price are not counted. Distinct prices come from
    a (product, price) grouping collapsed map-side, not a distinct aggregate.
    """
    per_price = _priced(sales).groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_rows"))
    return per_price.groupBy("product_id").agg(
        F.sum("_rows").cast("bigint").alias("sale_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum(F.col("price").cast("double") * F.col("_rows")) / F.sum("_rows")).alias("avg_price"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_prices"),
    )


def product_median_price(sales: DataFrame) -> DataFrame:
    """Exact median price per non-null product_id over rows with a non-null, non-NaN price.

    Spark's exact ``median`` keeps, per group, each distinct value with its
    count and merges those maps map-side, so its memory grows with a
    product's distinct prices, not with its sale rows. An even count gives
    the mean of the two middle prices.
    """
    return (
        _priced(sales)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.median(F.col("price").cast("double")).alias("median_price"))
    )


def price_outliers(sales: DataFrame, factor: float = 3.0) -> DataFrame:
    """Sale rows priced above ``factor`` times their product's median price; a NaN price is above nothing."""
    medians = product_median_price(sales)
    return (
        sales.where(F.col("product_id").isNotNull())
        .join(medians, "product_id", "inner")
        .where(~F.isnan("price") & (F.col("price") > F.col("median_price") * factor))
        .select("transaction_id", "product_id", "price", "median_price")
    )


def price_keying_errors(sales: DataFrame, low: float = 50.0, high: float = 200.0) -> DataFrame:
    """Sale rows priced between ``low`` and ``high`` times their product's median: cents keyed as dollars.

    corrected_price is the price divided by 100.
    """
    medians = product_median_price(sales)
    ratio = F.col("price") / F.col("median_price")
    return (
        sales.where(F.col("product_id").isNotNull())
        .join(medians, "product_id", "inner")
        .where((F.col("median_price") > 0) & (ratio >= low) & (ratio <= high))
        .select("transaction_id", "product_id", "price", "median_price", (F.col("price").cast("double") / 100).alias("corrected_price"))
    )


def store_share_of_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows per recorded store_id (null its own group), their share of all rows, and whether the store is known."""
    per_store = sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("sale_rows"))
    total = sales.select(F.count(F.lit(1))).scalar()
    known = stores.where(F.col("store_id").isNotNull()).select("store_id").distinct().withColumn("known", F.lit(True))
    return per_store.join(known, "store_id", "left").select(
        "store_id",
        F.col("sale_rows").cast("bigint").alias("sale_rows"),
        (F.col("sale_rows") / total).cast("double").alias("share"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def store_activity_span(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per known store: first and last parsed sale day, active days and sale rows.

    Sales are counted once each even if the store is listed twice (semi join).
    Rows are first counted per (store, date text), map-side, so parsing and the
    lookup see distinct texts per store.
    """
    per_text = sales.groupBy("store_id", "transaction_date").agg(F.count(F.lit(1)).alias("_rows"))
    known = per_text.join(stores.select("store_id"), "store_id", "left_semi")
    per_day = known.groupBy("store_id", parse_date(F.col("transaction_date")).alias("sale_date")).agg(
        F.sum("_rows").alias("_rows")
    )
    return per_day.groupBy("store_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count("sale_date").cast("bigint").alias("active_days"),
        F.sum("_rows").cast("bigint").alias("sale_rows"),
    )
