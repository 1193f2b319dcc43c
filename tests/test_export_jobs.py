"""The batch export run and band step on clean inputs, checked against recomputation."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.sources.writers import write_table
from shelfwise.sources.schemas import PRODUCTS_SCHEMA, SALES_SCHEMA, STORES_SCHEMA
from shelfwise.operators import quality, reports
from shelfwise.plans import export_jobs, retail_reports
from shelfwise.sources.readers import read_table


@pytest.fixture(scope="module")
def clean_dir(spark, small_dir, tmp_path_factory):
    """The small tables with sales of null or negative price left out, so the run can export."""
    folder = str(tmp_path_factory.mktemp("clean"))
    for name in ("products", "stores"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    sales = spark.read.parquet(f"{small_dir}/transactions.parquet")
    sales.where(F.col("price").isNotNull() & ~(F.col("price") < 0)).write.parquet(f"{folder}/transactions.parquet")
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_run_splits_rows(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "quarantine-run")
    kept = export_jobs.retail_export_job_quarantine(spark, small_dir, output_dir=out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    enriched = retail_reports.enriched_sales(spark, small_dir)
    assert kept.count() + quarantined.count() == enriched.count()
    assert {r["reason"] for r in quarantined.select("reason").distinct().collect()} == {"null_price", "negative_price"}
    assert kept.where(F.col("price").isNull() | (F.col("price") < 0)).count() == 0


def test_pivot_cells_equal_monthly_totals(spark, odd_dir):
    pivot = retail_reports.monthly_quantity_pivot(spark, odd_dir)
    monthly = retail_reports.monthly_quantity(spark, odd_dir).collect()
    cells = {}
    for r in pivot.collect():
        for c in pivot.columns[2:]:
            cells[(r["year"], r["month"], c)] = r[c]
    names = reports.column_names([r[0] for r in retail_reports.load_retail_tables(spark, odd_dir).products.select("category").distinct().collect()])
    for r in monthly:
        assert cells[(r["year"], r["month"], names[r["category"]])] == r["total_quantity_sold"]


def test_pivot_can_be_written(spark, scratch_dir):
    products = [("p1", "a", "Beverages"), ("p2", "b", "BEVERAGES"), ("p3", "c", None), ("p4", "d", "null"), ("p5", "e", ""), ("p6", "f", "Year")]
    sales = [(f"t{i}", "s1", p[0], i + 1, "2024-01-05", 1.0) for i, p in enumerate(products)]
    pivot = reports.monthly_quantity_pivot(
        spark.createDataFrame(sales, SALES_SCHEMA), spark.createDataFrame(products, PRODUCTS_SCHEMA), spark.createDataFrame([("s1", "x", "y")], STORES_SCHEMA)
    )
    pivot.write.parquet(os.path.join(scratch_dir, "pivot"))
    row = spark.read.parquet(os.path.join(scratch_dir, "pivot")).first()
    assert len(row) == 8 and sorted(row[2:]) == [1, 2, 3, 4, 5, 6]


def test_band_step_fails_however_it_is_read(spark, small_dir):
    with pytest.raises(quality.InvalidPriceError, match="invalid price"):
        retail_reports.enriched_with_band(spark, small_dir)


def test_exports_from_csv_equal_those_from_parquet(spark, clean_dir, scratch_dir):
    tables, folder = retail_reports.load_retail_tables(spark, clean_dir), os.path.join(scratch_dir, "csv")
    for name, table in (("products", tables.products), ("stores", tables.stores), ("transactions", tables.sales)):
        write_table(table, f"{folder}/{name}.csv", "csv", "overwrite")
    out = os.path.join(scratch_dir, "from-csv")
    export_jobs.retail_export_job(spark, folder, output_dir=out)
    revenue = read_table(spark, f"{out}/revenue_by_store_category", "csv", export_jobs.REVENUE_TEXT_SCHEMA)
    assert _same(revenue, retail_reports.revenue_formatted(spark, clean_dir))


def test_restated_report_replaces_the_published_one(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/monthly"
    write_table(spark.createDataFrame([(2020, 1, "Old", 5)], export_jobs.MONTHLY_SCHEMA), path, "csv", "overwrite")
    changed = export_jobs.monthly_report_restatement(spark, small_dir, path).collect()
    written = {(r.year, r.month, r.category): r.total_quantity_sold for r in read_table(spark, path, "csv", export_jobs.MONTHLY_SCHEMA).collect()}
    assert changed and (2020, 1, "Old") not in written
    assert all(written.get((r.year, r.month, r.category)) == r.new_quantity for r in changed)
