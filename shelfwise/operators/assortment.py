"""What stores sell in common, estimated from one small summary per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A summary keeps up to 2 to this power hashes (128 KB). Smaller sets are exact; the standard error of larger ones is 0.8%.
LOG_ENTRIES = 14


def product_sketches(sales: DataFrame) -> DataFrame:
    """A theta sketch of the products that each store sold. Partial sketches merge before the shuffle."""
    known = sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    return known.groupBy("store_id").agg(F.theta_sketch_agg("product_id", LOG_ENTRIES).alias("products"))


def assortment_overlap(sketches: DataFrame, stores: DataFrame) -> DataFrame:
    """Products that two stores of one location both sell, and that at least one of them sells, for each such pair.

    Works on the stored ``product_sketches`` alone.
    """
    places = stores.where(F.col("store_id").isNotNull() & F.col("location").isNotNull()).select("store_id", "location").distinct()
    first, second = (places.select("location", F.col("store_id").alias(name)) for name in ("store_a", "store_b"))
    pairs = first.join(second, "location").where(F.col("store_a") < F.col("store_b")).select("store_a", "store_b").distinct()
    a, b = (sketches.select(F.col("store_id").alias(f"store_{s}"), F.col("products").alias(s)) for s in "ab")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.join(a, "store_a").join(b, "store_b").select(
        "store_a",
        "store_b",
        size(F.theta_intersection("a", "b")).alias("common_products"),
        size(F.theta_union("a", "b", LOG_ENTRIES)).alias("all_products"),
    )
