"""Approximate and sampled views for very large sales tables.

Every sketch here is an aggregate with a map-side partial: each task folds its
rows into a small fixed-size sketch per group and only sketches are shuffled,
so no group's rows are ever gathered in one task, however skewed the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantiles reported per category.
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def approx_distinct(column: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values, from a Datasketches HLL sketch.

    With ``lg_k`` = 14 the relative standard error is about 0.8%. Small sets
    (tens of values) are kept as a list of coupons and counted exactly.
    """
    column = F.col(column) if isinstance(column, str) else column
    # The sketch skips empty text, so every value gets a letter in front; null stays null.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), column.cast("string")), lg_k))


def approx_distinct_per_group(df: DataFrame, group: str, column: str, lg_k: int = 14, name: str = "approx_distinct") -> DataFrame:
    """Per ``group`` (null its own group): estimated distinct non-null values of ``column``."""
    return df.groupBy(group).agg(
        F.coalesce(approx_distinct(column, lg_k), F.lit(0)).cast("bigint").alias(name)
    )


def approx_key_check(df: DataFrame, key: str, lg_k: int = 16) -> DataFrame:
    """One row: exact row_count, estimated distinct non-null keys, exact null keys."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.coalesce(approx_distinct(key, lg_k), F.lit(0)).cast("bigint").alias("approx_distinct_ids"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("null_ids"),
    )


def approx_quantiles_by(
    df: DataFrame,
    group: str,
    column: str,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10_000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per ``group``: approximate quantiles of ``column`` over non-null, non-NaN values.

    Each result is a value of the group whose rank is within about
    ``1/accuracy`` of the requested fraction (Greenwald-Khanna summaries,
    merged map-side).
    """
    names = list(names or [f"p{int(round(q * 100))}" for q in quantiles])
    valued = df.where(F.col(column).isNotNull() & ~F.isnan(column))
    summary = valued.groupBy(group).agg(
        F.percentile_approx(column, list(quantiles), accuracy).alias("_q")
    )
    return summary.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def bernoulli_keep(row_key: Column, fraction: float, seed: int) -> Column:
    """True for a row independently with probability ``fraction``, fixed by its key and ``seed``.

    The key must identify the row (not just its values), so that repeated
    rows are drawn independently; the 64-bit hash of key and seed is mapped to
    [0, 1) and compared with ``fraction``.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.xxhash64(F.lit(seed), row_key)
    unit = (F.shiftrightunsigned(draw, 11).cast("double")) / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def stratified_sample(df: DataFrame, row_key: Column, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction``, the same in every stratum.

    A stratum (such as a category, null included) therefore keeps about
    ``fraction`` of its rows. The draw depends only on the row key and the
    seed, so the same seed gives the same sample however Spark partitions or
    orders the rows.
    """
    return df.where(bernoulli_keep(row_key, fraction, seed))
