"""Star enrichment of sales with their product and store.

Joins are inner equi-joins on exact id text, so null and unknown ids drop out
and an id listed n times in a master gives n rows per sale. The dimension
sides are never forced into a broadcast: Spark broadcasts them when its size
estimate (or, under adaptive execution, the measured shuffle size) is below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise sort-merge joins, with
adaptive skew handling splitting hot ids such as the web store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date

SALES_COLUMNS = ("transaction_id", "store_id", "product_id", "quantity", "transaction_date", "price")
ENRICHED_COLUMNS = ("product_name", "category", "transaction_id", "quantity", "transaction_date", "price", "store_id")
STORE_DETAIL_COLUMNS = (
    "transaction_id",
    "store_name",
    "location",
    "product_name",
    "category",
    "quantity",
    "transaction_date",
    "price",
)


def _dimension(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    wanted = [key] + [c for c in columns if c != key]
    return df.select(*wanted)


def join_products(sales: DataFrame, products: DataFrame, columns: Sequence[str] = ("product_name", "category")) -> DataFrame:
    """Sales with the given product columns appended; unknown and null product ids drop out."""
    product_cols = [c for c in columns if c != "product_id"]
    joined = sales.join(_dimension(products, "product_id", product_cols), "product_id", "inner")
    return joined.select(*sales.columns, *product_cols)


def join_stores(sales: DataFrame, stores: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Sales matched to stores by store_id, with the given store columns appended.

    With no columns the join keeps only the sales columns: a store listed once
    acts as an existence filter, a store listed n times repeats its sales n times.
    """
    store_cols = [c for c in columns if c != "store_id"]
    joined = sales.join(_dimension(stores, "store_id", store_cols), "store_id", "inner")
    return joined.select(*sales.columns, *store_cols)


def with_sale_date(sales: DataFrame, column: str = "transaction_date", name: str | None = None) -> DataFrame:
    """Sales with the sale-date text read as a date, in place or as column ``name``."""
    return sales.withColumn(name or column, parse_date(F.col(column)))


def enrich_sales(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    with_store_details: bool = False,
) -> DataFrame:
    """One row per sale matched to a product row and a store row, with a parsed sale date.

    By default the columns are product_name, category, transaction_id,
    quantity, transaction_date (a date), price and store_id. With
    ``with_store_details`` the store's name and location replace store_id.
    Sales whose date does not parse are kept with a null date; prices are not
    checked.
    """
    dated = with_sale_date(sales)
    store_cols = ("store_name", "location") if with_store_details else ()
    joined = join_stores(join_products(dated, products), stores, store_cols)
    return joined.select(*(STORE_DETAIL_COLUMNS if with_store_details else ENRICHED_COLUMNS))


def _key_presence(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def orphan_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales rows the enrichment joins drop, with which match is missing.

    Each sales row appears at most once (the masters' keys are de-duplicated
    before the lookup), repeats of a sales row stay repeated.
    """
    flagged = (
        sales.join(_key_presence(products, "product_id", "_has_product"), "product_id", "left")
        .join(_key_presence(stores, "store_id", "_has_store"), "store_id", "left")
        .withColumn("missing_product", F.col("_has_product").isNull())
        .withColumn("missing_store", F.col("_has_store").isNull())
    )
    return flagged.where(F.col("missing_product") | F.col("missing_store")).select(
        *SALES_COLUMNS, "missing_product", "missing_store"
    )


def join_coverage(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row accounting for what the enrichment joins keep, drop and multiply.

    Sales are first collapsed to (product_id, store_id) pair counts, so the
    lookups of master row counts join pairs rather than sale lines.
    """
    pairs = sales.groupBy("product_id", "store_id").agg(F.count(F.lit(1)).alias("_rows"))
    product_rows = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_product_rows")
    )
    store_rows = stores.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_store_rows")
    )
    looked_up = pairs.join(product_rows, "product_id", "left").join(store_rows, "store_id", "left")
    no_product = F.col("_product_rows").isNull()
    no_store = F.col("_store_rows").isNull()
    rows = F.col("_rows")
    summary = looked_up.agg(
        F.sum(rows).alias("sale_rows"),
        F.sum(F.when(no_product, rows).otherwise(0)).alias("no_product"),
        F.sum(F.when(no_store, rows).otherwise(0)).alias("no_store"),
        F.sum(F.when(no_product | no_store, rows).otherwise(0)).alias("no_match"),
        F.sum(rows * F.col("_product_rows") * F.col("_store_rows")).alias("enriched_rows"),
    )
    return summary.select(
        F.coalesce(F.col("sale_rows"), F.lit(0)).cast("bigint").alias("sale_rows"),
        F.coalesce(F.col("no_product"), F.lit(0)).cast("bigint").alias("no_product"),
        F.coalesce(F.col("no_store"), F.lit(0)).cast("bigint").alias("no_store"),
        F.coalesce(F.col("no_match"), F.lit(0)).cast("bigint").alias("no_match"),
        (F.coalesce(F.col("sale_rows"), F.lit(0)) - F.coalesce(F.col("no_match"), F.lit(0))).cast("bigint").alias("matched_sales"),
        F.coalesce(F.col("enriched_rows"), F.lit(0)).cast("bigint").alias("enriched_rows"),
    )
