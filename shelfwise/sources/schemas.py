"""Declared types of the retail tables and of user events.

All fields are nullable and no key is enforced: the quality operators report
what the data breaks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("price", T.FloatType()),
    ]
)

# Text fields of a landed sales file line, in file order.
FEED_TEXT_FIELDS: tuple[str, ...] = tuple(f.name for f in SALES_SCHEMA.fields)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FEED_TEXT_FIELDS]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)


def enforce_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, converted to its types.

    Values that do not fit become null (``try_cast``); columns outside the
    schema are dropped. A column missing from ``df`` raises ``ValueError``.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    current = dict(df.dtypes)
    return df.select(
        [
            F.col(f.name) if current[f.name] == f.dataType.simpleString() else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
