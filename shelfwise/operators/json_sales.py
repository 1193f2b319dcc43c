"""Sales files that arrive as nested JSON: one document per file, with a list of sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.feed import TYPED_FIELDS, typed_feed
from shelfwise.sources.schemas import FEED_TEXT_FIELDS


def parsed_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``document``, the JSON of ``text`` as a variant; null if any of the text isn't valid JSON."""
    return documents.withColumn("document", F.try_parse_json(text))


def document_lines(parsed: DataFrame) -> DataFrame:
    """Every line of the valid documents as a landed feed row, its sales fields still as text.

    A document is an object with ``batch_id`` and ``lines``, a list of objects with ``line_no`` and the sales fields. Missing fields are
    null, unknown ones are ignored, and order doesn't matter.
    """
    read = lambda value, name, kind: F.try_variant_get(value, f"$.{name}", kind)
    lines = parsed.where(F.col("document").isNotNull()).select(
        read("document", "batch_id", "bigint").alias("batch_id"), F.explode(read("document", "lines", "array<variant>")).alias("line")
    )
    return lines.select(
        "batch_id",
        F.lit(None).cast("string").alias("file_name"),
        read("line", "line_no", "int").alias("line_no"),
        F.lit(None).cast("timestamp").alias("received_at"),
        *(read("line", name, "string").alias(name) for name in FEED_TEXT_FIELDS),
    )


def json_sales(parsed: DataFrame) -> DataFrame:
    """Typed sale lines of the valid documents, with the first field that doesn't convert in ``reject_reason``."""
    return typed_feed(document_lines(parsed)).select("batch_id", "line_no", *TYPED_FIELDS, "reject_reason")
