"""Sales files as nested JSON: order and spacing don't matter, and broken files are set aside whole. All lines are made up."""

from __future__ import annotations

from datetime import date

from shelfwise.plans.feed_jobs import json_sales_load

GOOD = """ {"lines": [
  {"price": "4.99", "line_no": 2, "store_id": " s\\"1, é", "quantity": "3", "transaction_date": "2024-02-29", "colour": ["red", {"a": 1}]},
  {"line_no": 3, "product_id": "", "quantity": "x"}], "batch_id": 12, "till": null} """
BROKEN = ['{"batch_id": 13, "lines": [{"line_no": 2, "quantity": "1"}]', '{"batch_id": 14, "lines": [{"line_no": 2,}]}', "", "no JSON"]
EMPTY = ['{"batch_id": 15, "lines": []}', '{"batch_id": 16}']


def test_broken_documents_are_set_aside_whole(spark, scratch_dir):
    texts = spark.createDataFrame([(t,) for t in [GOOD, *BROKEN, *EMPTY]], "text string")
    rows = [tuple(r) for r in json_sales_load(texts, scratch_dir).orderBy("line_no").collect()]
    first, second = rows
    assert first[:6] == (12, 2, None, ' s"1, é', None, 3) and first[6] == date(2024, 2, 29) and round(first[7], 2) == 4.99 and first[8] is None
    assert second == (12, 3, None, None, "", None, None, None, "quantity")
    assert sorted(r.text for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()) == sorted(BROKEN)
    assert spark.read.parquet(f"{scratch_dir}/typed_sales").count() == 2
