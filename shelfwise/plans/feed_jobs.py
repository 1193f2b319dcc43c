"""Jobs over the landed sales feed: type audit, validation, merge and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators import feed as feed_ops
from shelfwise.operators.feed_repair import repaired_rows
from shelfwise.operators.frequent import frequent_values
from shelfwise.operators.json_sales import json_sales, parsed_documents
from shelfwise.operators.price_watch import last_known_prices
from shelfwise.plans.workspace import run_folder
from shelfwise.sources.readers import load_retail_tables, read_table, table_path
from shelfwise.sources.schemas import FEED_SCHEMA, FEED_TEXT_FIELDS, SALES_SCHEMA
from shelfwise.sources.writers import write_table


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed table under ``data_dir``, with declared types."""
    return read_table(spark, table_path(data_dir, "transaction_feed"), "parquet", FEED_SCHEMA)


def enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the feed's text fields fit the declared sales types: converted, failed and null values."""
    return feed_ops.conversion_audit(read_feed(spark, data_dir))


def validate_and_store(typed: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write kept rows to a typed table and rejected rows, with raw text and reason, to a quarantine table.

    Both tables are replaced on each run. Each write reads the feed once;
    typing is cheap next to materializing the whole feed for reuse. (The
    incremental loader in :mod:`shelfwise.streaming.feed_stream` partitions
    the same tables by batch_id instead, so a batch can be replaced whole.)
    """
    kept_path = f"{output_dir}/typed_sales"
    quarantine_path = f"{output_dir}/quarantine"
    write_table(feed_ops.kept_rows(typed), kept_path, "parquet", "overwrite")
    write_table(feed_ops.quarantined_rows(typed), quarantine_path, "parquet", "overwrite")
    return kept_path, quarantine_path


def feed_validate_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type every feed line, store kept and quarantined lines, and return all lines with their outcome."""
    output_dir = output_dir or run_folder(spark, "feed_validate_quarantine")
    typed = feed_ops.typed_feed(read_feed(spark, data_dir))
    validate_and_store(typed, output_dir)
    return feed_ops.validated_rows(typed)


def feed_upsert_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge kept feed lines into the sales history by transaction_id and store the merged table.

    The result, with each merged feed row's landing position, is written as
    a new version of the sales table (the input is never overwritten while it
    is read) and returned as read back, without the landing position.
    """
    output_dir = output_dir or run_folder(spark, "feed_upsert_transactions")
    history = load_retail_tables(spark, data_dir).sales
    stored = table_path(data_dir, "transactions")
    if set(feed_ops.LINEAGE) <= set(spark.read.parquet(stored).columns):
        # An earlier result: its feed rows are known by their landing positions, so merging again changes nothing.
        history = read_table(spark, stored, "parquet", StructType([*SALES_SCHEMA.fields, *feed_ops.LINEAGE_FIELDS]))
    merged = feed_ops.merge_into_history(history, feed_ops.typed_feed(read_feed(spark, data_dir)))
    path = f"{output_dir}/sales"
    write_table(merged, path, "parquet", "overwrite")
    return spark.read.parquet(path).select(*[c for c in merged.columns if c not in feed_ops.LINEAGE])


def feed_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, rejected lines, stray headers, re-sent lines and late sales."""
    return feed_ops.batch_quality(feed_ops.typed_feed(read_feed(spark, data_dir)))


def feed_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that change an existing sale, with the fields they change."""
    history = load_retail_tables(spark, data_dir).sales
    return feed_ops.change_audit(history, feed_ops.typed_feed(read_feed(spark, data_dir)))


def feed_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines per landed file and failing field."""
    return feed_ops.rejects_by_reason(feed_ops.typed_feed(read_feed(spark, data_dir)))


def late_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of kept, dated feed lines per store that land more than seven days after the sale."""
    return feed_ops.late_share(feed_ops.typed_feed(read_feed(spark, data_dir)))


def late_sales_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same share per store and landing week, to see whether a store's files land later and later."""
    return feed_ops.late_share(feed_ops.typed_feed(read_feed(spark, data_dir)), by_week=True)


def feed_last_known_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept feed line beside the last earlier price of its product, to notice wrong prices on arrival."""
    landed = feed_ops.kept_rows(feed_ops.typed_feed(read_feed(spark, data_dir)))
    return last_known_prices(landed, load_retail_tables(spark, data_dir).sales)


def frequent_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts on more than 1% of the feed lines, per field: stray headers, default values and hot keys."""
    return frequent_values(read_feed(spark, data_dir), list(FEED_TEXT_FIELDS))


def json_sales_load(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Load sales files that are nested JSON documents (column ``text``) into typed lines, and return these.

    A broken document gives no line: it is written as it came to ``quarantine`` under ``output_dir``. The lines are in ``typed_sales``.
    """
    spark = documents.sparkSession
    output_dir = output_dir or run_folder(spark, "json_sales_load")
    parsed = parsed_documents(documents)
    broken = parsed.where(F.col("document").isNull()).drop("document")
    write_table(broken, f"{output_dir}/quarantine", "parquet", "overwrite")
    sales = json_sales(parsed)
    write_table(sales, f"{output_dir}/typed_sales", "parquet", "overwrite")
    return spark.read.schema(sales.schema).parquet(f"{output_dir}/typed_sales")


def feed_repair_rejects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Repair rejected feed lines that are only written oddly, and return each with its first field that still fails.

    Under ``output_dir``, ``typed_sales`` holds kept lines as ``origin=landed`` and repaired ones as ``origin=repaired``; ``quarantine``
    holds the raw text and reason of the others. A run replaces what an earlier one wrote, so no line is added twice.
    """
    output_dir = output_dir or run_folder(spark, "feed_repair_rejects")
    typed = feed_ops.typed_feed(read_feed(spark, data_dir))
    repaired = repaired_rows(typed)
    sound = repaired.where(F.col("open_reason").isNull()).select("batch_id", "line_no", "received_at", *feed_ops.TYPED_FIELDS)
    write_table(feed_ops.kept_rows(typed), f"{output_dir}/typed_sales/origin=landed", "parquet", "overwrite")
    write_table(sound, f"{output_dir}/typed_sales/origin=repaired", "parquet", "overwrite")
    still_open = repaired.where(F.col("open_reason").isNotNull()).select(
        *feed_ops.FEED_KEYS, *(F.col(f"raw_{name}").alias(name) for name in FEED_TEXT_FIELDS), "open_reason"
    )
    write_table(still_open, f"{output_dir}/quarantine", "parquet", "overwrite")
    return repaired.select("batch_id", "line_no", *feed_ops.TYPED_FIELDS, "open_reason")
