"""Declared schemas, table readers and report writers."""

from shelfwise.sources.schemas import (
    EVENTS_SCHEMA,
    FEED_SCHEMA,
    FEED_TEXT_FIELDS,
    PRODUCTS_SCHEMA,
    SALES_SCHEMA,
    STORES_SCHEMA,
    enforce_types,
)
from shelfwise.sources.readers import RetailTables, load_retail_tables, read_csv_typed, read_table
from shelfwise.sources.writers import REPORT_FORMATS, write_report, write_table

__all__ = [
    "EVENTS_SCHEMA",
    "FEED_SCHEMA",
    "FEED_TEXT_FIELDS",
    "PRODUCTS_SCHEMA",
    "REPORT_FORMATS",
    "RetailTables",
    "SALES_SCHEMA",
    "STORES_SCHEMA",
    "enforce_types",
    "load_retail_tables",
    "read_csv_typed",
    "read_table",
    "write_report",
    "write_table",
]
