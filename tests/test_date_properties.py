"""Date parsing against a plain-Python strict reading of the same layouts, on generated texts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.functions import parse_date

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]

# The same layouts as Python strptime formats, each with its full-text shape.
REFERENCE = [
    (r"[A-Za-z]+ \d{2}, \d{4}", "%B %d, %Y"),
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
    (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
    (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"),
    (r"\d{2}-\d{2}-\d{4}", "%m-%d-%Y"),
]


def reference_parse(text):
    if text is None:
        return None
    for shape, fmt in REFERENCE:
        if re.fullmatch(shape, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                continue
    return None


def _num(lo, hi, width):
    return st.integers(lo, hi).map(lambda n: str(n).zfill(width))


_parts = st.tuples(_num(0, 13, 2), _num(0, 32, 2), _num(1, 2999, 4))
_month = st.sampled_from(MONTHS + ["Sept", "Mar"]).flatmap(lambda m: st.sampled_from([m, m.lower(), m.upper()]))
_texts = st.one_of(
    st.builds(lambda m, p: f"{m} {p[1]}, {p[2]}", _month, _parts),
    st.builds(lambda p, sep: f"{p[2]}{sep}{p[0]}{sep}{p[1]}", _parts, st.sampled_from(["-", "/", "."])),
    st.builds(lambda p, sep: f"{p[0]}{sep}{p[1]}{sep}{p[2]}", _parts, st.sampled_from(["-", "/", "."])),
    st.builds(lambda p: f"{int(p[0])}-{int(p[1])}-{p[2]}", _parts),
    st.builds(lambda t, pad: pad + t, st.just("2023-03-05"), st.sampled_from([" ", "", "\t"])),
    st.text(alphabet="0123456789-/ ,aJnM", max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_texts, min_size=20, max_size=60))
def test_parse_date_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [reference_parse(t) for t in texts]
