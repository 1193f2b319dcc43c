"""Money as whole cents.

Unit prices are stored as 32-bit floats. Revenue is computed on the price at its
nearest cent (halves away from zero), as a 64-bit count of cents, so sums are
exact, independent of row order and stay inside Spark's fast long arithmetic
instead of wide decimals. NaN or infinite prices carry no cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_cents(price: Column | str) -> Column:
    """Price rounded to whole cents as BIGINT; null for null, NaN or infinite prices."""
    price = _as_column(price).cast("double")
    finite = ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    cents = F.signum(price) * F.floor(F.abs(price) * 100 + F.lit(0.5))
    return F.when(finite, cents.try_cast("bigint"))


def line_cents(quantity: Column | str, price: Column | str) -> Column:
    """Revenue of a sale line in cents: quantity times the price in cents."""
    return _as_column(quantity).cast("bigint") * price_cents(price)


def cents_to_amount(cents: Column | str) -> Column:
    """Cents as a DOUBLE amount of money (the nearest double to the exact value)."""
    return _as_column(cents) / F.lit(100.0)


def format_cents(cents: Column | str) -> Column:
    """Cents as display text: optional minus, ``,`` every three digits, two decimals.

    ``123456780`` gives ``1,234,567.80``; null stays null.
    """
    exact = (_as_column(cents).cast("decimal(20,0)") / F.lit(100)).cast("decimal(22,2)")
    return F.format_number(exact, 2)
