"""Repair of rejected feed lines whose values are only written oddly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date
from shelfwise.functions.text_types import float_from_text
from shelfwise.operators.feed import CHECKED_FIELDS, FEED_KEYS, TYPED_FIELDS
from shelfwise.sources.schemas import FEED_TEXT_FIELDS

#: Texts, in lower case, that stand for a missing value.
MISSING = ("", "null", "n/a", "unknown", "tbd")
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")


def whole_number(text: Column) -> Column:
    """INT of a number of whole value, also with decimals or an exponent (``3.0``, ``1e1``)."""
    number = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    return F.when(number == F.floor(number), number.try_cast("int"))


def written_price(text: Column) -> Column:
    """FLOAT of a price that may have a ``$`` before it, or a comma before its last two digits instead of a point."""
    plain = F.regexp_replace(text, r"^\$", "")
    return float_from_text(F.when(plain.contains("."), plain).otherwise(F.regexp_replace(plain, r",([0-9]{2})\z", ".$1")))


def written_day(text: Column) -> Column:
    """The day of a date with a time behind it, one-digit days and months or a month name of three letters."""
    day = F.regexp_replace(text, r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "")
    day = F.regexp_replace(day, r"(?<![0-9])([0-9])(?![0-9])", "0$1")
    names = F.create_map(*(F.lit(part) for name in MONTHS for part in (name[:3].lower(), name)))
    full = names[F.lower(F.regexp_extract(day, r"^([A-Za-z]{3}) ", 1))]
    return parse_date(F.coalesce(F.concat(full, F.substr(day, F.lit(4))), day))


def repaired_rows(typed: DataFrame) -> DataFrame:
    """The rejected rows of ``typed_feed`` with repaired fields, and in ``open_reason`` the first field that still fails.

    Only texts that didn't convert are repaired; white space around them doesn't count. What stands for a missing value
    becomes null. Raw texts are kept as ``raw_<field>``.
    """
    repairs = {"quantity": whole_number, "price": written_price, "transaction_date": written_day}
    fixed, open_fields = {}, []
    for name in CHECKED_FIELDS:
        text = F.btrim(F.col(f"raw_{name}"), F.lit(" \t\n\x0b\f\r"))
        value = F.coalesce(F.col(name), repairs[name](text))
        fixed[name] = value.alias(name)
        open_fields.append(F.when(text.isNotNull() & ~F.lower(text).isin(*MISSING) & value.isNull(), name))
    return typed.where(F.col("reject_reason").isNotNull()).select(
        *FEED_KEYS,
        *(fixed.get(name, F.col(name)) for name in TYPED_FIELDS),
        F.coalesce(*open_fields).alias("open_reason"),
        *(F.col(f"raw_{name}") for name in FEED_TEXT_FIELDS),
    )
