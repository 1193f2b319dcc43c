"""Shared pieces of the text operators: reading tables, storing intermediate ones, and text as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.workspace import run_folder

#: Bytes that part words: space, tab, newline, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Texts are worked on in blocks of about so many bytes, so that arrays stay small.
BLOCK_BYTES = 1 << 18
#: Rows of an Arrow batch.
BATCH_ROWS = 2000


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand Python at most ``BATCH_ROWS`` rows at a time: texts are much longer than usual values."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the cluster's shared folder, and read it back.

    Later jobs read the table instead of computing it again, and it survives the loss of any executor.
    """
    spark = df.sparkSession
    path = run_folder(spark, "llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """A 64-bit key of a row's id and text: never null, and alike only for rows alike in both."""
    return F.xxhash64("doc_id", "text")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other characters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a text or binary column: index of the first row, the rows' bytes joined, and each row's start and end.

    Null texts are empty. A text longer than a block gets one of its own.
    """
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], (offsets[first : last + 1] - offsets[first]).astype(np.int64)
        first = last
