"""The most frequent values of columns, from summaries of fixed size instead of a count for every value."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FrequentValues:
    """Counts of at most ``size`` values. A count is too low by at most the number of values seen divided by ``size``.

    When there are more values, the count of the first one too many is taken off all counts, and values without a
    count are forgotten. Each such step costs ``size`` other values as much, which bounds the error. Summaries of parts are
    merged by adding their counts: the error stays within the same share of all values.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts: Counter = Counter()

    def add(self, values: pa.Array) -> None:
        for found in values.value_counts().to_pylist():
            self.counts[found["values"]] += found["counts"]
        if len(self.counts) > self.size:
            excess = self.counts.most_common(self.size + 1)[-1][1]
            self.counts = Counter({value: n - excess for value, n in self.counts.items() if n > excess})


def frequent_values(table: DataFrame, columns: list[str], share: float = 0.01) -> DataFrame:
    """Texts that more than ``share`` of the rows hold in a column, null included, with about how many do.

    ``approx_rows`` is at most a tenth of ``share`` of all rows too low, and never too high. So every text above ``share`` is listed,
    and none below 0.9 times that.
    """
    size = math.ceil(10 / share)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {name: FrequentValues(size) for name in columns}
        for batch in batches:
            for name in columns:
                found[name].add(batch[name])
        rows = [(name, value, n) for name in columns for value, n in found[name].counts.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("column_name", "value", "n"), row)) for row in rows],
            pa.schema([("column_name", pa.string()), ("value", pa.string()), ("n", pa.int64())]),
        )

    texts = table.select(*[F.col(c).cast("string").alias(c) for c in columns])
    counts = texts.mapInArrow(summarize, "column_name string, value string, n bigint").groupBy("column_name", "value").agg(F.sum("n").alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= 0.9 * share * table.select(F.count(F.lit(1))).scalar())
