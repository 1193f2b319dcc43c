"""Readers and writers: argument checks and exact round trips of awkward values."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources import SALES_SCHEMA, read_csv_typed, read_table, write_report, write_table
from shelfwise.sources.schemas import enforce_types


def test_write_report_checks_arguments_first(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "a int")
    path = os.path.join(scratch_dir, "out")
    with pytest.raises(ValueError):
        write_report(df, "xml", path)
    with pytest.raises(ValueError):
        write_report(df, "csv", "")
    with pytest.raises(ValueError):
        write_report([(1,)], "csv", path)
    assert not os.path.exists(path)


def test_second_write_replaces_first_and_format_case_is_ignored(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    write_report(spark.createDataFrame([(1,), (2,)], "a int"), "csv", path)
    write_report(spark.createDataFrame([(3,)], "a int"), "CSV", path)
    assert [r["a"] for r in read_table(spark, path, "csv", T.StructType([T.StructField("a", T.IntegerType())])).collect()] == [3]
    write_report(spark.createDataFrame([(4,)], "a int"), "Parquet", path)
    assert [r["a"] for r in spark.read.parquet(path).collect()] == [4]


def test_csv_round_trip_keeps_text_and_reads_empty_as_null(spark, scratch_dir):
    rows = [("1,234.50", " padded ", "quote \"inside\""), (None, "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = os.path.join(scratch_dir, "text")
    write_report(df, "CSV", path)
    back = read_table(spark, path, "csv").collect()
    assert sorted(back, key=lambda r: r["c"]) == sorted(
        [("1,234.50", " padded ", "quote \"inside\""), (None, None, "x")], key=lambda r: r[2]
    )


def test_json_round_trip_reads_absent_fields_as_null(spark, scratch_dir):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("d", T.DateType()), T.StructField("p", T.FloatType())])
    df = spark.createDataFrame([("a", dt.date(2024, 2, 29), 1.5), ("b", None, None)], schema)
    path = os.path.join(scratch_dir, "json")
    write_report(df, "json", path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"p"' in text and text.count('"d"') == 1
    assert sorted(read_table(spark, path, "json", schema).collect()) == sorted(df.collect())


def test_partitioned_parquet_round_trip_keeps_awkward_values(spark, scratch_dir):
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("category", T.StringType()), T.StructField("day", T.DateType())])
    cats = ["a/b", "Épicerie Fine", " Snacks", "Wine, Beer & Spirits", "007", "x=y", None]
    rows = [(i, c, dt.date(2024, 1, 1) if i % 2 else None) for i, c in enumerate(cats)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "parts")
    write_table(df, path, "parquet", "overwrite", ["category", "day"])
    back = spark.read.schema(schema).parquet(path)
    assert back.columns == ["v", "category", "day"]
    assert sorted(back.collect(), key=lambda r: r["v"]) == sorted(df.collect(), key=lambda r: r["v"])


def test_append_adds_files_without_rewriting(spark, scratch_dir):
    path = os.path.join(scratch_dir, "appended")
    write_table(spark.createDataFrame([(1, "d1")], "v int, d string"), path, "parquet", "append", ["d"])
    before = {os.path.join(r, f): os.path.getmtime(os.path.join(r, f)) for r, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}
    write_table(spark.createDataFrame([(2, "d2")], "v int, d string"), path, "parquet", "append", ["d"])
    after = {os.path.join(r, f): os.path.getmtime(os.path.join(r, f)) for r, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}
    assert all(after[p] == t for p, t in before.items()) and len(after) == len(before) + 1
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == [1, 2]


def test_read_csv_typed_is_strict_and_keeps_stray_headers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landed", "batch_id=1")
    os.makedirs(folder)
    # Made-up landed file: a header, normal lines, junk numbers and a stray header line.
    lines = [
        "transaction_id,store_id,product_id,quantity,transaction_date,price",
        "t1,s1,p1, 3,2024-01-05,4.99 ",
        "t2,s1,p1,1e1,05-01-2024,$4.99",
        "t3,,p1,3.0,n/a,NaN",
        "transaction_id,store_id,product_id,quantity,transaction_date,price",
        '"t,5",s2,p2,-2,,"4,99"',
    ]
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_csv_typed(spark, os.path.join(scratch_dir, "landed"), SALES_SCHEMA).collect()
    assert len(rows) == 5
    got = {r["transaction_id"]: r for r in rows}
    assert (got["t1"]["quantity"], round(got["t1"]["price"], 2)) == (3, 4.99)
    assert (got["t2"]["quantity"], got["t2"]["price"], got["t2"]["transaction_date"]) == (None, None, "05-01-2024")
    assert got["t3"]["store_id"] is None and got["t3"]["quantity"] is None
    assert got["transaction_id"]["quantity"] is None and got["transaction_id"]["store_id"] == "store_id"
    assert (got["t,5"]["quantity"], got["t,5"]["transaction_date"], got["t,5"]["price"]) == (-2, None, None)


def test_enforce_types(spark):
    df = spark.createDataFrame([("1", "2.5", "x")], "quantity string, price string, extra string")
    schema = T.StructType([T.StructField("quantity", T.IntegerType()), T.StructField("price", T.FloatType())])
    out = enforce_types(df, schema)
    assert out.dtypes == [("quantity", "int"), ("price", "float")]
    assert tuple(out.first()) == (1, 2.5)
    with pytest.raises(ValueError):
        enforce_types(df.drop("price"), schema)


def test_command_line_runs_a_job(spark, small_dir, scratch_dir):
    from shelfwise.__main__ import find_job, main

    out = os.path.join(scratch_dir, "cli")
    main(["revenue_by_category", small_dir, "--output", out, "--format", "csv"], spark=spark)
    assert read_table(spark, out, "csv").count() > 0
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_partitioned_write_keeps_a_folder_in_one_file_when_a_task_size_is_passed(spark, scratch_dir):
    rows = spark.range(0, 40_000, 1, 4).select((F.col("id") % 200).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        write_table(rows, f"{scratch_dir}/days", "parquet", "overwrite", ["day"])
    finally:
        spark.conf.set(size, usual)
    written = spark.read.parquet(f"{scratch_dir}/days")
    assert written.count() == 40_000
    assert len(written.inputFiles()) == 200
