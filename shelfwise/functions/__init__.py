"""Column builders: date parsing, money in cents, price bands and text typing."""
from shelfwise.functions.dates import (
    DATE_LAYOUTS,
    chosen_layout,
    layout_dates,
    other_reading,
    parse_date,
)
from shelfwise.functions.money import cents_to_amount, format_cents, line_cents, price_cents
from shelfwise.functions.text_types import float_from_text, int_from_text

__all__ = [
    "DATE_LAYOUTS",
    "cents_to_amount",
    "chosen_layout",
    "float_from_text",
    "format_cents",
    "int_from_text",
    "layout_dates",
    "line_cents",
    "other_reading",
    "parse_date",
    "price_cents",
]
