"""Readers for the retail tables and landed files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import parse_date
from shelfwise.functions.text_types import float_from_text, int_from_text
from shelfwise.sources.schemas import PRODUCTS_SCHEMA, SALES_SCHEMA, STORES_SCHEMA, enforce_types

READ_FORMATS = ("parquet", "csv", "json")


def read_table(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: T.StructType | None = None,
    header: bool = True,
) -> DataFrame:
    """Read a table, under ``schema`` when given (never inferring types for CSV).

    Parquet and JSON bind columns by name; CSV binds them by position and, with
    a schema, turns values that do not fit into nulls. Without a schema a CSV
    table has every column as text, named from its header.
    """
    fmt = format.lower()
    if fmt not in READ_FORMATS:
        raise ValueError(f"unsupported format {format!r}; expected one of {READ_FORMATS}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", header).option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.json(path)
    df = reader.parquet(path)
    return enforce_types(df, schema) if schema is not None else df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType = SALES_SCHEMA) -> DataFrame:
    """Read CSV files with a header under a declared schema, by column position.

    Fields are read as text and converted strictly: integers from an optional
    minus and digits, floats from an optional minus, digits and decimals or
    ``NaN`` (outer spaces ignored), dates by the sale-date layouts; other text
    becomes null. Text fields come back as written, empty text as null. Every
    data line gives a row, including stray copies of the header line, and
    nested folders are read without treating their names as partitions.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select([_typed_text(F.nullif(F.col(f.name), F.lit("")), f) for f in schema.fields])


def _typed_text(text, field: T.StructField):
    kind = field.dataType
    if isinstance(kind, T.StringType):
        converted = text
    elif isinstance(kind, (T.IntegerType, T.LongType, T.ShortType)):
        converted = int_from_text(text).cast(kind)
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        converted = float_from_text(text).cast(kind)
    elif isinstance(kind, T.DateType):
        converted = parse_date(text)
    else:
        converted = text.try_cast(kind)
    return converted.alias(field.name)


@dataclass(frozen=True)
class RetailTables:
    """The star of retail tables: sales facts and their two dimensions."""

    products: DataFrame
    stores: DataFrame
    sales: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def _stored_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Table ``name`` from Parquet, or from CSV with a header where there is no Parquet."""
    try:
        return read_table(spark, table_path(data_dir, name), "parquet", schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv_typed(spark, os.path.join(data_dir, f"{name}.csv"), schema)


def load_retail_tables(spark: SparkSession, data_dir: str, sales_table: str = "transactions") -> RetailTables:
    """Products, stores and sales under ``data_dir``, each as Parquet or else CSV, with declared types."""
    return RetailTables(
        products=_stored_table(spark, data_dir, "products", PRODUCTS_SCHEMA),
        stores=_stored_table(spark, data_dir, "stores", STORES_SCHEMA),
        sales=_stored_table(spark, data_dir, sales_table, SALES_SCHEMA),
    )
