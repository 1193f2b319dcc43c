"""Physical plans: pruning, pushdown, partial aggregation and no Python on row paths."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from shelfwise.operators import reports
from shelfwise.plans import export_jobs, feed_jobs, retail_reports
from shelfwise.sources.readers import load_retail_tables
from shelfwise.sources.writers import write_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_revenue_reads_only_needed_columns_and_pushes_key_filters(spark, small_dir):
    plan = plan_text(retail_reports.revenue_by_store_category(spark, small_dir))
    assert "ReadSchema: struct<store_id:string,product_id:string,quantity:int,price:float>" in plan
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(store_id)]" in plan


def test_reports_leave_the_choice_of_join_to_spark(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    tree = lambda: plan_text(retail_reports.revenue_by_store_category(spark, small_dir)).split("\n\n")[0]
    assert tree().count("BroadcastHashJoin") == 2
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Broadcast" not in tree() and tree().count("SortMergeJoin") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_no_python_evaluation_on_row_paths(spark, small_dir):
    jobs = [
        retail_reports.price_bands,
        retail_reports.enriched_sales,
        retail_reports.revenue_formatted,
        retail_reports.monthly_quantity,
        retail_reports.standardize_dates,
        feed_jobs.feed_batch_quality,
        feed_jobs.enforce_types,
    ]
    for job in jobs:
        plan = plan_text(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_top_k_is_cut_before_the_shuffle(spark, small_dir):
    plan = plan_text(retail_reports.top_products_by_revenue(spark, small_dir)).split("\n\n")[0]
    lines = [line.strip() for line in plan.splitlines()]
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if line.endswith(")") and "Exchange" in line and "Broadcast" not in line]
    assert any(limit > exchanges[0] for limit in limits)


def test_partitioned_export_prunes_partitions(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "enriched")
    write_table(retail_reports.enriched_sales(spark, small_dir), path, "parquet", "overwrite", ["category", "transaction_date"])
    back = spark.read.schema(export_jobs.ENRICHED_SCHEMA).parquet(path).where(F.col("category") == "Dairy")
    plan = plan_text(back)
    assert "PartitionFilters: [isnotnull(category" in plan and "(category#" in plan


def test_profile_scans_each_table_once(spark, small_dir):
    plan = plan_text(retail_reports.input_quality_report(spark, small_dir)).split("\n\n")[0]
    assert plan.count("Scan parquet") == 3


def test_monthly_quantity_shuffles_no_store_ids_to_the_products(spark, small_dir):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = retail_reports.monthly_quantity(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    shuffled = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning(product_id" in line]
    assert len(shuffled) == 2 and not any("store_id" in line for line in shuffled)
