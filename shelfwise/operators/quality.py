"""Data-quality checks that return their findings as tables.

Checks never change the data. A table profile needs one scan: rows are first
grouped on all their columns (map-side, so exact repeats collapse before the
shuffle), and every count -- rows, distinct rows, nulls per column, repeated
keys -- is derived from those groups. Grouping treats nulls as equal and, as
Spark normalizes floating-point keys, NaN as equal to NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.bands import invalid_price_reason
from shelfwise.functions.row_hashes import row_hash


def _check_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is None:
        return list(df.columns)
    columns = list(columns)
    if not columns:
        raise ValueError("the column list is empty")
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    return columns


def _unpivot_counts(row: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    """Turn a one-row table of per-column counts (named by column) into one row per column."""
    pairs = [F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("bigint").alias(value)) for n in names]
    return row.select(F.inline(F.array(*pairs)))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count per chosen column (default all), and whether it holds any null.

    NaN, empty and blank text are values, not nulls. An empty table gives 0.
    Unknown columns or an empty list raise ``ValueError``. One aggregation pass.
    """
    columns = _check_columns(df, columns)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, columns, "null_count").withColumn("has_nulls", F.col("null_count") > 0)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null, unchanged; repeated rows stay repeated."""
    _check_columns(df, [column])
    return df.where(F.col(column).isNull())


def _copies_together(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition, so that they are compared there.

    Whole rows seldom repeat: collapsing them before the shuffle would hold nearly every row of an input split in one
    task's memory and spare the shuffle little.
    """
    return df.repartition(*(F.col(f"`{c}`") for c in df.columns))


def duplicate_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: row_count, distinct_count over the chosen columns, has_duplicates.

    Nulls count as one value, NaN equals NaN. Nothing is removed; an empty
    table gives 0, 0, false.
    """
    whole_rows = columns is None
    columns = _check_columns(df, columns)
    groups = (_copies_together(df) if whole_rows else df).groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    summary = groups.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_count"),
    )
    return summary.withColumn("has_duplicates", F.col("row_count") > F.col("distinct_count"))


def has_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> bool:
    """True when rows outnumber distinct rows over the chosen columns (runs a job)."""
    return bool(duplicate_summary(df, columns).first()["has_duplicates"])


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of the chosen columns, nulls counting as a value."""
    columns = _check_columns(df, columns)
    return df.select(*columns).distinct()


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Remove duplicates, keeping one row per distinct row or per distinct key.

    Without ``keys`` whole-row duplicates collapse to one copy. With ``keys``
    one input row per key survives, the same for the same input: by default
    the smallest row (compared column by column), found by a single
    aggregation that Spark runs map-side before its one shuffle, so a hot key
    never gathers its rows in one task. With ``order_by`` the first row in
    that order survives (ties broken by every column), via a ranking window
    whose limit Spark also applies before the shuffle. Every form is
    idempotent.
    """
    if keys is None:
        return _copies_together(df).distinct()
    keys = _check_columns(df, keys)
    rest = [c for c in df.columns if c not in keys]
    if order_by is None:
        if not rest:
            return df.distinct()
        smallest = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
        return smallest.select(*keys, "_row.*").select(*df.columns)
    tie_break = [F.col(c).asc_nulls_first() for c in df.columns]
    ordering = [F.col(o) if isinstance(o, str) else o for o in order_by] + tie_break
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_pick", F.row_number().over(window)).where(F.col("_pick") == 1).drop("_pick")


def table_profile(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Per column of ``df``: null_count, has_nulls, row_count, distinct_rows, has_duplicates, key_duplicates.

    ``key`` (default the first column) gets key_duplicates: distinct non-null
    values on more than one row; other columns get null. All from one scan and
    one shuffle, of hashes instead of rows: 128 bits for the key and 64 more
    for the row. Rows without a key are spread by their row hash.
    """
    columns = list(df.columns)
    key = key or columns[0]
    _check_columns(df, [key])
    no_key = F.col(f"`{key}`").isNull()
    owner = lambda seed: F.when(no_key, row_hash(columns, seed)).otherwise(row_hash([key], seed))
    hashed = df.select(
        owner(0).alias("_owner_0"),
        owner(1).alias("_owner_1"),
        row_hash(columns, 2).alias("_row"),
        no_key.alias("_no_key"),
        *[F.col(f"`{c}`").isNull().cast("int").alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    nulls = [F.sum(f"_null_{i}").alias(f"_null_{i}") for i in range(len(columns))]
    versions = hashed.repartition("_owner_0").groupBy("_owner_0", "_owner_1", "_no_key", "_row").agg(
        F.count(F.lit(1)).alias("_rows"), *nulls
    )
    per_key = versions.groupBy("_owner_0", "_owner_1", "_no_key").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions"), *nulls
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(~F.col("_no_key") & (F.col("_rows") > 1)).cast("bigint").alias("key_duplicates"),
        *[F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).cast("bigint").alias(f"_null_{i}") for i in range(len(columns))],
    )
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_null_{i}").alias("null_count"),
            F.when(F.lit(c == key), F.col("key_duplicates")).alias("key_duplicates"),
        )
        for i, c in enumerate(columns)
    ]
    return totals.select(
        F.lit(table_name).alias("table_name"), "row_count", "distinct_rows", F.inline(F.array(*per_column))
    ).select(
        "table_name",
        "column_name",
        "null_count",
        (F.col("null_count") > 0).alias("has_nulls"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") > F.col("distinct_rows")).alias("has_duplicates"),
        F.col("key_duplicates").cast("bigint").alias("key_duplicates"),
    )


def key_duplicate_summary(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row for ``table_name``: row_count, distinct values of ``key`` (null as one), has_duplicates."""
    summary = duplicate_summary(df, [key])
    return summary.select(F.lit(table_name).alias("table_name"), "row_count", "distinct_count", "has_duplicates")


def dimension_key_conflicts(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null keys on more than one row, with their row count and distinct whole-row versions."""
    _check_columns(df, [key])
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = versions.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_key.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "row_count", "versions"
    )


def outer_trimmed(column: str) -> Column:
    """Text without the white space before and after it."""
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")


def text_variants(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` that share their trimmed, lower-cased form with another.

    Output: normalized, the stored value (named after ``column``) and
    product_rows, the rows holding that exact value. Rows are counted per
    value map-side first, so the window sees distinct labels only.
    """
    _check_columns(df, [column])
    labels = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("product_rows"))
    normalized = labels.withColumn("normalized", F.lower(outer_trimmed(column)))
    spelled = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return normalized.withColumn("_spellings", spelled).where(F.col("_spellings") > 1).select(
        "normalized", column, "product_rows"
    )


def _value_text(df: DataFrame, column: str) -> Column:
    c = F.col(f"`{column}`")
    if dict(df.dtypes)[column] in ("float", "double"):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    return c.cast("string")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non_null values and distinct non-null values (NaN counts as one).

    One scan feeds every column: each row is expanded into (column, value)
    pairs that are counted map-side, so each column's distinct values are
    shuffled once, already collapsed.
    """
    columns = _check_columns(df, columns)
    pairs = F.array(*[F.struct(F.lit(i).alias("_column"), _value_text(df, c).alias("_value")) for i, c in enumerate(columns)])
    values = (
        df.select(F.inline(pairs))
        .where(F.col("_value").isNotNull())
        .groupBy("_column", "_value")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_column = values.groupBy("_column").agg(
        F.sum("_rows").cast("bigint").alias("non_null"), F.count(F.lit(1)).cast("bigint").alias("distinct_values")
    )
    all_columns = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "_column int, column_name string")
    return all_columns.join(per_column, "_column", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


class InvalidPriceError(ValueError):
    """Raised when a row has a null or negative price."""


def require_valid_prices(rows: DataFrame) -> None:
    """Look for one row of null or negative price now, and fail naming it."""
    bad = rows.where(invalid_price_reason("price").isNotNull()).select("transaction_id", "price").limit(1).collect()
    if bad:
        raise InvalidPriceError(
            f"invalid price {bad[0]['price']} for transaction {bad[0]['transaction_id']}: "
            "prices must be present and not negative"
        )
