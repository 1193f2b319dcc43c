"""The history of a master table: which version of each row was valid when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.writers import write_table


def with_delivery(history: DataFrame, delivery: DataFrame, key: str, attributes: Sequence[str], day: str) -> DataFrame:
    """``history`` after the master was delivered whole on ``day``.

    ``history`` has ``key``, ``attributes``, ``valid_from`` and ``valid_to`` (null while valid). A row that is delivered unchanged stays valid. One
    that is missing or changed ends on ``day``, and new or changed ones start then. ``delivery`` has one row per key; rows without a
    key are left out.
    """
    columns = [key, *attributes, "valid_from", "valid_to"]
    delivered = delivery.where(F.col(key).isNotNull()).select(key, F.struct(*attributes).alias("_new"))
    valid = history.where(F.col("valid_to").isNull()).select(key, F.struct(*attributes).alias("_old"), "valid_from")
    both = valid.join(delivered, key, "full")
    same = F.col("_old").isNotNull() & F.col("_new").isNotNull() & F.col("_old").eqNullSafe(F.col("_new"))
    day_column, never = F.lit(day).cast("date"), F.lit(None).cast("date")
    version = lambda values, since, until: F.struct(values.alias("values"), since.alias("valid_from"), until.alias("valid_to"))
    old = F.when(F.col("_old").isNotNull(), version(F.col("_old"), F.col("valid_from"), F.when(~same, day_column)))
    new = F.when(F.col("_new").isNotNull() & ~same, version(F.col("_new"), day_column, never))
    versions = both.select(key, F.explode(F.array_compact(F.array(old, new))).alias("v")).select(key, "v.values.*", "v.valid_from", "v.valid_to")
    return history.where(F.col("valid_to").isNotNull()).select(*columns).unionByName(versions)


def load_delivery(spark: SparkSession, history_path: str, delivery: DataFrame, key: str, day: str) -> DataFrame:
    """Update the history stored under ``history_path`` with the delivery of ``day``, and return it.

    Each delivery writes a version of its own (``loaded=<day>``) from the one before it, so loading the latest again changes nothing.
    """
    attributes = [c for c in delivery.columns if c != key]
    schema = delivery.select(key, *attributes, F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to")).schema
    try:
        stored = spark.read.parquet(history_path).select(F.col("loaded").cast("string").alias("loaded"))
        earlier = stored.where(F.col("loaded") < day).agg(F.max("loaded")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        earlier = None
    history = spark.read.schema(schema).parquet(f"{history_path}/loaded={earlier}") if earlier else spark.createDataFrame([], schema)
    write_table(with_delivery(history, delivery, key, attributes, day), f"{history_path}/loaded={day}", "parquet", "overwrite")
    return spark.read.schema(schema).parquet(f"{history_path}/loaded={day}")
