"""Sale-day text typed by tills in mixed layouts, read as dates.

A text is read by the first layout that takes the whole of it as a real day:
two-digit day and month, four-digit year, English month names in any case, no
trimming. Anything else is null. Slashed dates are month first and dashed
dates day first, falling back to month first, so ``03/05/2023`` is March 5 and
``03-05-2023`` is May 3.

Each layout is guarded by a cheap shape test (length and separator positions,
or a leading letter for month names) that only skips parses that would fail.
``try_to_date`` then does the strict check, so failed parses stay rare on the
hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts tried in order; the first that parses the whole text wins.
DATE_LAYOUTS: tuple[str, ...] = (
    "MMMM dd, yyyy",
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
)


def _as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _shape_guard(text: Column, layout: str) -> Column:
    """Whether ``text`` has the shape of ``layout``: a name for the month, digits for the rest, and nothing else."""
    shape = layout.replace("MMMM", "[A-Za-z]+").replace("yyyy", "[0-9]{4}").replace("dd", "[0-9]{2}").replace("MM", "[0-9]{2}")
    matches = text.rlike(f"^{shape}\\z")
    return matches if "MMMM" in layout else (F.length(text) == len(layout)) & matches


def layout_dates(text: Column | str, layouts: Sequence[str] = DATE_LAYOUTS) -> list[Column]:
    """One column per layout: the day that layout reads from ``text``, or null."""
    if not layouts:
        raise ValueError("at least one date layout is required")
    text = _as_column(text)
    return [F.when(_shape_guard(text, layout), F.try_to_date(text, layout)) for layout in layouts]


def parse_date(text: Column | str, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """The day read by the first layout that parses ``text``; null if none does."""
    return F.coalesce(*layout_dates(text, layouts))


def chosen_layout(text: Column | str, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Index (1-based) of the first layout that parses ``text``; null if none."""
    readings = layout_dates(text, layouts)
    return F.coalesce(*[F.when(day.isNotNull(), F.lit(i)) for i, day in enumerate(readings, start=1)])


def other_reading(text: Column | str, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """The day read by the next layout after the chosen one that gives a different day.

    Null when no later layout reads the text as another real day, i.e. when the
    text is not ambiguous.
    """
    readings = layout_dates(text, layouts)
    chosen = chosen_layout(text, layouts)
    chosen_day = F.coalesce(*readings)
    return F.coalesce(
        *[
            F.when((chosen < i) & day.isNotNull() & (day != chosen_day), day)
            for i, day in enumerate(readings, start=1)
        ]
    )


def standardize_dates(
    df,
    columns: Sequence[str],
    layouts: Sequence[str] = DATE_LAYOUTS,
    ignore_missing: bool = False,
):
    """Replace each listed text column of ``df`` with the date it reads as.

    Unknown columns raise ``ValueError`` unless ``ignore_missing`` is set, in
    which case they are skipped.
    """
    if not columns:
        raise ValueError("no date columns given")
    missing = [c for c in columns if c not in df.columns]
    if missing and not ignore_missing:
        raise ValueError(f"columns not in the table: {missing}")
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_date(F.col(c), layouts) for c in present})
