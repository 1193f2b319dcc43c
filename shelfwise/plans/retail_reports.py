"""Report and check jobs over the retail tables in a folder.

Each function takes the session and the folder holding ``products``,
``stores`` and ``transactions`` as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.bands import invalid_price_reason, price_band
from shelfwise.functions.dates import parse_date
from shelfwise.functions.dates import standardize_dates as standardize_date_columns
from shelfwise.operators import approx, assortment, date_checks, enrich, masters, price_watch, quality, reports, sales_stats
from shelfwise.plans.workspace import run_folder
from shelfwise.sources.readers import load_retail_tables, table_path
from shelfwise.sources.schemas import PRODUCTS_SCHEMA, SALES_SCHEMA, STORES_SCHEMA


def _tables(spark: SparkSession, data_dir: str):
    return load_retail_tables(spark, data_dir)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return enrich.enrich_sales(t.sales, t.products, t.stores)


# Enrichment and joins


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale matched to its product and store, with a standardized sale date."""
    return _enriched(spark, data_dir)


def enriched_store_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales carrying the store's name and location instead of its id."""
    t = _tables(spark, data_dir)
    return enrich.enrich_sales(t.sales, t.products, t.stores, with_store_details=True)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales inner-joined with the product master by product_id."""
    t = _tables(spark, data_dir)
    return enrich.join_products(t.sales, t.products)


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales inner-joined with the store master by store_id, sales columns only."""
    t = _tables(spark, data_dir)
    return enrich.join_stores(t.sales, t.stores)


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales with each line's revenue."""
    return reports.line_revenue(_enriched(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales the enrichment joins drop, flagged by the missing match."""
    t = _tables(spark, data_dir)
    return enrich.orphan_sales(t.sales, t.products, t.stores)


def join_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row accounting for what the enrichment joins keep, drop and multiply."""
    t = _tables(spark, data_dir)
    return enrich.join_coverage(t.sales, t.products, t.stores)


# Price bands


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band of every sale row; null for missing or negative prices."""
    t = _tables(spark, data_dir)
    return t.sales.select("transaction_id", "price", price_band("price").alias("price_category"))


def enriched_with_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales with their price band; a null or negative price fails the job before it returns."""
    enriched = _enriched(spark, data_dir)
    quality.require_valid_prices(enriched)
    return enriched.withColumn("price_category", price_band("price"))


def invalid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows whose price would fail the band step, with the reason."""
    enriched = _enriched(spark, data_dir)
    return enriched.withColumn("reason", invalid_price_reason("price")).where(F.col("reason").isNotNull())


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines, units and revenue per category and price band."""
    t = _tables(spark, data_dir)
    return reports.price_band_summary(t.sales, t.products, t.stores)


# Revenue and volume reports


def revenue_by_store_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per store and category."""
    t = _tables(spark, data_dir)
    return reports.revenue_by_store_category(t.sales, t.products, t.stores)


def revenue_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and category as display text."""
    t = _tables(spark, data_dir)
    return reports.revenue_formatted(t.sales, t.products, t.stores)


def revenue_by_store_category_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and category after dropping whole-row repeats from every table."""
    t = _tables(spark, data_dir)
    return reports.revenue_by_store_category(
        quality.deduplicate(t.sales), quality.deduplicate(t.products), quality.deduplicate(t.stores)
    )


def monthly_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per year, month and category, in that order."""
    t = _tables(spark, data_dir)
    return reports.monthly_quantity(t.sales, t.products, t.stores)


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year, month and category."""
    t = _tables(spark, data_dir)
    return reports.monthly_revenue_by_category(t.sales, t.products, t.stores)


def monthly_quantity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity with one column per category."""
    t = _tables(spark, data_dir)
    return reports.monthly_quantity_pivot(t.sales, t.products, t.stores)


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sale lines per store."""
    t = _tables(spark, data_dir)
    return reports.revenue_by(t.sales, t.products, t.stores, ["store_id"])


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sale lines per category."""
    t = _tables(spark, data_dir)
    return reports.revenue_by(t.sales, t.products, t.stores, ["category"])


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and number of stores per store location."""
    t = _tables(spark, data_dir)
    return reports.revenue_by_location(t.sales, t.products, t.stores)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and category with store subtotals and a grand total."""
    t = _tables(spark, data_dir)
    return reports.revenue_rollup(t.sales, t.products, t.stores)


def weekday_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sale lines per category and weekday, to show weekly peaks."""
    t = _tables(spark, data_dir)
    return reports.weekday_revenue_by_category(t.sales, t.products, t.stores)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each category."""
    t = _tables(spark, data_dir)
    return reports.top_products_by_revenue(t.sales, t.products, t.stores)


def store_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by revenue within their location."""
    t = _tables(spark, data_dir)
    return reports.store_revenue_rank(t.sales, t.products, t.stores)


def category_revenue_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its store's revenue."""
    t = _tables(spark, data_dir)
    return reports.category_revenue_share_by_store(t.sales, t.products, t.stores)


def daily_quantity_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and sale lines per store and sale day."""
    t = _tables(spark, data_dir)
    return reports.daily_quantity_by_store(t.sales, t.products, t.stores)


def cumulative_monthly_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of quantity per category, month by month."""
    t = _tables(spark, data_dir)
    return reports.cumulative_monthly_quantity(t.sales, t.products, t.stores)


def month_over_month_quantity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity per category against the previous calendar month."""
    t = _tables(spark, data_dir)
    return reports.month_over_month_quantity_change(t.sales, t.products, t.stores)


# Sales statistics


def product_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price spread of each product across its sales."""
    return sales_stats.product_price_stats(_tables(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced above three times their product's median price."""
    return sales_stats.price_outliers(_tables(spark, data_dir).sales)


def price_keying_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced about a hundred times their product's median, as if keyed in cents."""
    return sales_stats.price_keying_errors(_tables(spark, data_dir).sales)


def store_share_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sale rows per recorded store id, flagging unknown stores."""
    t = _tables(spark, data_dir)
    return sales_stats.store_share_of_sales(t.sales, t.stores)


def store_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale day, active days and rows per known store."""
    t = _tables(spark, data_dir)
    return sales_stats.store_activity_span(t.sales, t.stores)


# Approximate and sampled views


def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products sold per store."""
    sales = _tables(spark, data_dir).sales
    return approx.approx_distinct_per_group(sales, "store_id", "product_id", name="approx_products")


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of enriched sale prices per category."""
    t = _tables(spark, data_dir)
    priced = enrich.join_stores(enrich.join_products(t.sales.select("product_id", "store_id", "price"), t.products, ["category"]), t.stores)
    return approx.approx_quantiles_by(priced, "category", "price")


def approx_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against estimated distinct transaction ids."""
    return approx.approx_key_check(_tables(spark, data_dir).sales, "transaction_id")


def price_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold in each product's price cuts and in as many days before."""
    return price_watch.price_cut_effect(_tables(spark, data_dir).sales)


def store_like_for_like_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's revenue of the last 28 days against the same days a year earlier, for every day it sold."""
    t = _tables(spark, data_dir)
    return reports.like_for_like_revenue(t.sales, t.products, t.stores)


def store_assortment_overlap(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Products that two stores of one town both sell, estimated from one stored summary per store.

    The summaries stay in ``product_sketches`` under ``output_dir``; later comparisons read only them.
    """
    t = _tables(spark, data_dir)
    path = f"{output_dir or run_folder(spark, 'store_assortment_overlap')}/product_sketches"
    assortment.product_sketches(t.sales).write.mode("overwrite").parquet(path)
    return assortment.assortment_overlap(spark.read.parquet(path), t.stores)


def _with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Add a column identifying each scanned row by its file and position."""
    return df.withColumn(name, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def sample_sales_by_category(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the enriched rows of every category, the same for the same seed.

    The draw of an enriched row is keyed by the positions of its sale, product
    and store rows in their files, so repeated rows are drawn independently
    and the sample does not depend on how Spark shuffles the join.
    """
    read = spark.read
    products = _with_row_key(read.schema(PRODUCTS_SCHEMA).parquet(table_path(data_dir, "products")), "_product_row")
    stores = _with_row_key(read.schema(STORES_SCHEMA).parquet(table_path(data_dir, "stores")), "_store_row")
    sales = _with_row_key(read.schema(SALES_SCHEMA).parquet(table_path(data_dir, "transactions")), "_sale_row")
    dated = sales.withColumn("transaction_date", parse_date(F.col("transaction_date")))
    joined = enrich.join_stores(
        enrich.join_products(dated, products, ["product_name", "category", "_product_row"]), stores, ["_store_row"]
    )
    key = F.struct("_sale_row", "_product_row", "_store_row")
    return approx.stratified_sample(joined, key, fraction, seed).select(*enrich.ENRICHED_COLUMNS)


# Sale dates


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with the date text replaced by the date it reads as."""
    return standardize_date_columns(_tables(spark, data_dir).sales, ["transaction_date"])


def parse_date_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates read with the single layout yyyy-MM-dd."""
    sales = _tables(spark, data_dir).sales
    return sales.select("transaction_id", "transaction_date", parse_date("transaction_date", ["yyyy-MM-dd"]).alias("iso_date"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sale date with its calendar year and month."""
    sales = _tables(spark, data_dir).sales
    day = parse_date("transaction_date")
    return sales.select(
        "transaction_id",
        day.alias("sale_date"),
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows per date layout, with unparseable, missing and ambiguous counts."""
    return date_checks.date_format_profile(_tables(spark, data_dir).sales)


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts two layouts read as different days."""
    return date_checks.ambiguous_dates(_tables(spark, data_dir).sales)


# Quality checks


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose price is null."""
    return quality.null_rows(_tables(spark, data_dir).sales, "price")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per sales column."""
    return quality.null_profile(_tables(spark, data_dir).sales)


def null_profile_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the product master's name and category."""
    return quality.null_profile(_tables(spark, data_dir).products, ["product_name", "category"])


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row duplicate check of the sales table."""
    return quality.duplicate_summary(_tables(spark, data_dir).sales)


def duplicate_summary_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate check of each table's key column."""
    t = _tables(spark, data_dir)
    return (
        quality.key_duplicate_summary(t.products, "products", "product_id")
        .unionByName(quality.key_duplicate_summary(t.stores, "stores", "store_id"))
        .unionByName(quality.key_duplicate_summary(t.sales, "transactions", "transaction_id"))
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct store and product pairs in the sales table."""
    return quality.distinct_rows(_tables(spark, data_dir).sales, ["store_id", "product_id"])


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with whole-row repeats removed."""
    return quality.deduplicate(_tables(spark, data_dir).sales)


def deduplicate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sales row per transaction_id."""
    return quality.deduplicate(_tables(spark, data_dir).sales, keys=["transaction_id"])


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys listed more than once in the product or store master."""
    t = _tables(spark, data_dir)
    return quality.dimension_key_conflicts(t.products, "products", "product_id").unionByName(
        quality.dimension_key_conflicts(t.stores, "stores", "store_id")
    )


def category_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category labels that differ only in case or outer white space."""
    return quality.text_variants(_tables(spark, data_dir).products, "category")


def clean_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and one spelling per category."""
    return masters.clean_product_master(_tables(spark, data_dir).products)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled and distinct values per sales column."""
    return quality.column_profile(_tables(spark, data_dir).sales)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column, whole-row duplicates and repeated keys of every input table."""
    t = _tables(spark, data_dir)
    return (
        quality.table_profile(t.products, "products")
        .unionByName(quality.table_profile(t.stores, "stores"))
        .unionByName(quality.table_profile(t.sales, "transactions"))
    )
