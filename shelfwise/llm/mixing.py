"""Mix document sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the rows over its present share. A document's number of
copies is drawn from a Poisson distribution with that mean, by inverting the distribution at a uniform number hashed
from the seed and the document. The draw needs no state, so a lost task repeats it exactly, and the result is the same
however the rows are partitioned. The copies are then dealt out and ordered by another hash: a global shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, store

#: A Poisson number with a larger mean is the sum of several with at most this mean each.
LARGEST_MEAN = 16.0
#: Entries of the cumulative distribution; for a mean of 16 the chance of more than 80 is under 1e-30.
STEPS = 80


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """One row per source: its rows, target share and mean repetition rate.

    ``weights`` gives target weights by source; sources it does not name get none. Without it a source's weight is its
    number of rows to the power ``temperature``, which lifts small sources and thins large ones. A null source is a
    source of its own (named by the key null, ``None``, in ``weights``).
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
    if weights is None:
        weight = F.pow(F.col("n_rows").cast("double"), F.lit(float(temperature)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    totals = counts.withColumn("weight", weight).agg(F.sum("n_rows").alias("rows"), F.sum("weight").alias("weights"))
    rows, all_weights = totals.first()
    share = F.when(F.lit(bool(all_weights)), weight / F.lit(float(all_weights or 1))).otherwise(F.lit(0.0))
    return counts.select("source", "n_rows", share.alias("share"), (share * F.lit(float(rows or 0)) / F.col("n_rows")).alias("rate"))


def cumulative_poisson(mean: Column) -> Column:
    """Array of P(X <= k) for k from 0 to ``STEPS``, for a mean of at most ``LARGEST_MEAN``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)),
        start,
        lambda acc, k: F.struct(
            (acc["p"] * mean / k).alias("p"),
            F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + acc["p"] * mean / k)).alias("cdf"),
        ),
    )
    return grown["cdf"]


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, seed: int = 17
) -> DataFrame:
    """Repeat or thin the rows of ``docs`` so that sources reach their target weights, in globally shuffled order.

    Returns the columns of ``docs`` and ``copy`` (int, from 1; it replaces a column of that name). The expected number
    of rows equals that of the input. Rows alike in ``doc_id`` and ``text`` get the same number of copies; null ids,
    texts and sources are values like any other; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    rates = repetition_rates(docs, weights, temperature).withColumn("parts", parts)
    # Stored, so that Spark knows its size when it plans the join below.
    rates = store(rates.select(F.col("source").alias("of_source"), "parts", cumulative_poisson(F.col("rate") / parts).alias("cdf")))

    kept = [c for c in docs.columns if c != "copy"]
    rows = docs.select(F.struct(*kept).alias("doc"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    drawn = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("of_source")))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("cdf", lambda c: c <= uniform(F.col("key"), part))),
    )
    repeated = (
        drawn.select("doc", "key", copies.alias("n"))
        .where("n > 0")
        .select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
        .withColumn("place", F.xxhash64("key", "copy", F.lit(seed)))
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffled = repeated.repartition(tasks, "place").sortWithinPartitions(F.xxhash64("place"))
    return shuffled.select("doc.*", "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` mixed with weights by the square root of each source's size."""
    return mix_sources(read_documents(spark, folder))
