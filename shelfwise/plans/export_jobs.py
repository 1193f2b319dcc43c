"""The batch export run and the jobs that exercise each writer.

The batch run reads the three tables under declared types, profiles them,
enriches sales once (the enriched rows are stored as Parquet in the shared folder,
so the star join runs once however many exports read it), checks prices
before any export and then writes four exports, each replacing its folder, so
a rerun after a stop gives the same exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.bands import invalid_price_reason, price_band
from shelfwise.functions.money import format_cents, line_cents
from shelfwise.operators import enrich, quality, reconcile, reports
from shelfwise.plans.feed_jobs import feed_upsert_transactions
from shelfwise.plans.workspace import run_folder
from shelfwise.sources.readers import load_retail_tables, read_table
from shelfwise.sources.writers import write_report, write_table

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("price", T.FloatType()),
        T.StructField("store_id", T.StringType()),
    ]
)

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_quantity_sold", T.LongType()),
    ]
)

REVENUE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_revenue", T.StringType()),
    ]
)

# Partition layout of the enriched Parquet export.
ENRICHED_PARTITIONS = ("category", "transaction_date")


def _ordered_monthly(enriched: DataFrame) -> DataFrame:
    monthly = enriched.groupBy(
        F.year("transaction_date").cast("int").alias("year"),
        F.month("transaction_date").cast("int").alias("month"),
        "category",
    ).agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity_sold"))
    return monthly.orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), F.col("category").asc_nulls_first()
    )


def _formatted_revenue(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("store_id", "category").agg(
        format_cents(F.sum(line_cents("quantity", "price"))).alias("total_revenue")
    )


MONTHLY_ORDER = ("year", "month", "category")


def write_ordered_csv(df: DataFrame, path: str, order: Sequence[str] = MONTHLY_ORDER) -> None:
    """Write a small report as one CSV file with a header, sorted by ``order``, nulls first.

    Meant for aggregated reports whose size is bounded by their keys (months
    times categories), not for row-level data.
    """
    ordered = df.repartition(1).sortWithinPartitions(*(F.col(c).asc_nulls_first() for c in order))
    write_table(ordered, path, "csv", "overwrite")


def profile_inputs(tables) -> DataFrame:
    """Null and duplicate profile of the three inputs, as one table."""
    return (
        quality.table_profile(tables.products, "products")
        .unionByName(quality.table_profile(tables.stores, "stores"))
        .unionByName(quality.table_profile(tables.sales, "transactions"))
    )


def _enrich_once(spark: SparkSession, tables) -> DataFrame:
    """The enriched rows, stored once; each export then reads only the columns it needs."""
    path = run_folder(spark, "enriched")
    enriched = enrich.enrich_sales(tables.sales, tables.products, tables.stores)
    write_table(enriched, path, "parquet", "overwrite")
    return spark.read.schema(enriched.schema).parquet(path)


def _write_exports(banded: DataFrame, output_dir: str) -> None:
    write_report(banded, "CSV", f"{output_dir}/enriched_with_band")
    write_report(banded.drop("price_category"), "PARQUET", f"{output_dir}/enriched", partition_by=ENRICHED_PARTITIONS)
    write_report(_formatted_revenue(banded), "CSV", f"{output_dir}/revenue_by_store_category")
    write_ordered_csv(_ordered_monthly(banded), f"{output_dir}/monthly_quantity")


def retail_export_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole batch run; fails before any export when a joined price is null or negative.

    Exports under ``output_dir``: input_quality (Parquet), enriched_with_band
    (CSV), enriched (Parquet by category, then transaction_date),
    revenue_by_store_category (CSV, formatted) and monthly_quantity (CSV, in
    order). Returns the banded enriched rows.
    """
    output_dir = output_dir or run_folder(spark, "retail_export_job")
    tables = load_retail_tables(spark, data_dir)
    write_table(profile_inputs(tables), f"{output_dir}/input_quality", "parquet", "overwrite")
    enriched = _enrich_once(spark, tables)
    quality.require_valid_prices(enriched)
    banded = enriched.withColumn("price_category", price_band("price"))
    _write_exports(banded, output_dir)
    return banded


def retail_export_job_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The batch run with enriched rows of null or negative price set aside instead of failing.

    Quarantined rows go to ``quarantine`` (Parquet) with their reason; every
    export is built from the kept rows only. Returns the kept banded rows.
    """
    output_dir = output_dir or run_folder(spark, "retail_export_job_quarantine")
    tables = load_retail_tables(spark, data_dir)
    write_table(profile_inputs(tables), f"{output_dir}/input_quality", "parquet", "overwrite")
    enriched = _enrich_once(spark, tables).withColumn("reason", invalid_price_reason("price"))
    write_table(enriched.where(F.col("reason").isNotNull()), f"{output_dir}/quarantine", "parquet", "overwrite")
    kept = enriched.where(F.col("reason").isNull()).drop("reason")
    banded = kept.withColumn("price_category", price_band("price"))
    _write_exports(banded, output_dir)
    return banded


def monthly_report_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the monthly quantity report as its own ordered CSV export and return it as written."""
    path = output_dir or run_folder(spark, "monthly_report_export")
    t = load_retail_tables(spark, data_dir)
    write_ordered_csv(reports.monthly_quantity(t.sales, t.products, t.stores), path)
    return read_table(spark, path, "csv", MONTHLY_SCHEMA)


def monthly_report_restatement(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly close: rebuild the monthly quantity report from sales merged with the landed feed, and list what changes.

    The whole rebuilt report replaces the CSV export in ``output_dir``. Returned are the groups whose total differs from
    that of the sales without the feed.
    """
    path = output_dir or run_folder(spark, "monthly_report_restatement")
    t = load_retail_tables(spark, data_dir)
    totals_path = run_folder(spark, "monthly_totals")
    merged = feed_upsert_transactions(spark, data_dir)
    write_table(reports.monthly_quantity(merged, t.products, t.stores), totals_path, "parquet", "overwrite")
    rebuilt = spark.read.schema(MONTHLY_SCHEMA).parquet(totals_path)
    write_ordered_csv(rebuilt, path)
    return reports.changed_quantities(reports.monthly_quantity(t.sales, t.products, t.stores), rebuilt)


def sink_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the formatted revenue report as CSV and read it back as text."""
    path = output_dir or run_folder(spark, "sink_csv")
    t = load_retail_tables(spark, data_dir)
    write_report(reports.revenue_formatted(t.sales, t.products, t.stores), "CSV", path)
    return read_table(spark, path, "csv", REVENUE_TEXT_SCHEMA)


def sink_json(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the enriched rows as JSON Lines and read them back under the declared types."""
    path = output_dir or run_folder(spark, "sink_json")
    t = load_retail_tables(spark, data_dir)
    write_report(enrich.enrich_sales(t.sales, t.products, t.stores), "JSON", path)
    return read_table(spark, path, "json", ENRICHED_SCHEMA)


def sink_parquet_partitioned(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the enriched rows as Parquet by category, then sale date, and count rows per partition written."""
    path = output_dir or run_folder(spark, "sink_parquet_partitioned")
    t = load_retail_tables(spark, data_dir)
    write_report(
        enrich.enrich_sales(t.sales, t.products, t.stores),
        "PARQUET",
        path,
        partition_by=ENRICHED_PARTITIONS,
    )
    written = spark.read.schema(ENRICHED_SCHEMA).parquet(path)
    return written.groupBy(*ENRICHED_PARTITIONS).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def sink_overwrite(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the monthly report twice to one path with format name ``csv``; the second replaces the first."""
    path = output_dir or run_folder(spark, "sink_overwrite")
    t = load_retail_tables(spark, data_dir)
    monthly = reports.monthly_quantity(t.sales, t.products, t.stores)
    write_report(monthly, "csv", path)
    write_report(monthly, "csv", path)
    return read_table(spark, path, "csv", MONTHLY_SCHEMA)


def sink_append(spark: SparkSession, data_dir: str, output_dir: str | None = None, split_day: str = "2024-07-01") -> DataFrame:
    """Append enriched rows to a table partitioned by sale date in two runs and read it back.

    Run one adds rows dated before ``split_day`` or undated, run two the rest;
    appending only adds files, so the first run's files stay as they were.
    """
    path = output_dir or run_folder(spark, "sink_append")
    t = load_retail_tables(spark, data_dir)
    enriched = enrich.enrich_sales(t.sales, t.products, t.stores)
    early = F.col("transaction_date").isNull() | (F.col("transaction_date") < F.lit(split_day).cast("date"))
    write_table(enriched.where(early), path, "parquet", "append", ["transaction_date"])
    write_table(enriched.where(~early), path, "parquet", "append", ["transaction_date"])
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path).select(*ENRICHED_SCHEMA.fieldNames())


def validate_exports(spark: SparkSession, data_dir: str, export_dir: str) -> DataFrame:
    """One verdict per export that an earlier run left in ``export_dir``, against the tables in ``data_dir``.

    Checks ``enriched_dataset`` (the enriched rows as partitioned Parquet) and ``sales_dataset`` (the formatted revenue
    as CSV). Whole rows are compared, repeats counted; empty text equals null. The folder is only read.
    """
    t = load_retail_tables(spark, data_dir)
    checks = {
        "enriched_dataset": (
            spark.read.schema(ENRICHED_SCHEMA).parquet(f"{export_dir}/enriched_dataset"),
            enrich.enrich_sales(t.sales, t.products, t.stores),
        ),
        "sales_dataset": (
            read_table(spark, f"{export_dir}/sales_dataset", "csv", REVENUE_TEXT_SCHEMA),
            reports.revenue_formatted(t.sales, t.products, t.stores),
        ),
    }
    verdicts = [reconcile.verdict(exported, expected, name) for name, (exported, expected) in checks.items()]
    return verdicts[0].unionByName(verdicts[1])
