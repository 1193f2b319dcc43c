"""Prepares a corpus for training a language model: a chain of stages over the documents table.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return the columns of documents.
Between stages the rows are written as Parquet, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import encode_documents
from shelfwise.llm.common import limit_batches, read_documents, store
from shelfwise.llm.language_id import UNDETERMINED, identify_languages
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_dedup import without_near_duplicates
from shelfwise.llm.personal_data import redact


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, each with a language; those without any letter go."""
    limit_batches(spark)
    told = identify_languages(docs).where(F.col("lang_pred") != UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources, in shuffled order."""
    return mix_sources(docs).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encode_documents(docs).select("doc_id", "source", "n_tokens", "ids", same.alias("decodes"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("personal data", without_personal_data),
    ("source mixing", mixed),
    ("token encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder))
    return docs
