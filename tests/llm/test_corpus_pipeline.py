"""The whole chain over the small documents table and over odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm.common import read_documents
from tests.llm.texts import documents, odd_corpus


def test_stages_keep_the_columns_and_change_the_rows(spark, small_dir):
    docs, sizes = read_documents(spark, small_dir), []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.dtypes
        docs = corpus_pipeline.store(stage(spark, docs, small_dir))
        assert docs.dtypes == columns or name == "token encoding"
        sizes.append(docs.count())
    assert sizes[0] > 0.9 * read_documents(spark, small_dir).count() and sizes[1] < sizes[0] == max(sizes[:3]) and sizes[1] == sizes[2]
    assert docs.where("not decodes or n_tokens = 0").count() == 0


def test_odd_and_empty_tables(spark):
    for rows in (odd_corpus(), []):
        docs = documents(spark, rows)
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.store(stage(spark, docs, ""))
        assert bool(docs.count()) == bool(rows)


def test_missing_languages_are_filled_in(spark, small_dir):
    docs = read_documents(spark, small_dir)
    partly = docs.withColumn("lang", F.when(F.col("doc_id") % 5 != 0, F.col("lang")))
    told = corpus_pipeline.known_language(spark, partly, small_dir)
    assert told.where("lang IS NULL").count() == 0
    right = told.join(docs.select("doc_id", F.col("lang").alias("true_lang")).where("true_lang IS NOT NULL"), "doc_id").where("doc_id % 5 = 0")
    assert right.where("lang = true_lang").count() >= 0.95 * right.count() > 0
