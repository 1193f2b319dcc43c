"""Streaming jobs over a landing folder of sales feed files.

Files are picked up in landing order, a bounded number per micro-batch
(``maxFilesPerTrigger``), so each micro-batch holds whole landing batches.
A long backlog is taken in larger steps (``backlog_share``).
Progress lives in each query's checkpoint folder: a restart resumes after the
last committed micro-batch, and every sink here is idempotent for a replayed
micro-batch, so nothing is lost or counted twice.

Arrival time (``received_at``) drives the watermark. A file landing an hour or
more after another has a larger batch id, so with files taken in batch order
no row arrives more than an hour behind the latest one: a one-hour watermark
delay never drops a row, and per-key state can be evicted once the watermark
passes the key's horizon.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.functions.money import cents_to_amount, line_cents
from shelfwise.operators.feed import kept_rows, late_days, quarantined_rows, typed_feed
from shelfwise.sources.schemas import FEED_SCHEMA, FEED_TEXT_FIELDS

ARRIVAL_DELAY = "1 hour"


def read_landed_feed(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed feed files (Parquet, feed schema) as a stream, oldest first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def backlog_share(spark: SparkSession, landing_dir: str, micro_batches: int = 24, at_least: int = 16) -> int:
    """Files per micro-batch with which what has landed is taken in about ``micro_batches`` steps.

    Every micro-batch has a cost of its own, however little it holds. With a fixed number of files, a long backlog of
    small files would take time by their number and not by their size.
    """
    landed = len(spark.read.schema(FEED_SCHEMA).parquet(landing_dir).inputFiles())
    return max(at_least, -(-landed // micro_batches))


def run_to_end(query) -> None:
    """Block until a query started with an available-now trigger has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Late sales: a stateless side output.


def late_sales(feed: DataFrame, max_days_late: int = 7) -> DataFrame:
    """Kept feed rows whose sale day is more than ``max_days_late`` days before their UTC landing date."""
    typed = typed_feed(feed).where(F.col("reject_reason").isNull())
    lateness = late_days(F.col("transaction_date"), F.col("received_at"))
    return typed.where(lateness > max_days_late).select(
        "batch_id",
        "line_no",
        "received_at",
        "store_id",
        "transaction_id",
        F.col("transaction_date").alias("sale_date"),
        lateness.cast("int").alias("days_late"),
    )


# Revenue per store and sale day, with state evicted after the lateness horizon.

def counted_sales(feed: DataFrame, max_days_late: int = 7) -> DataFrame:
    """Store, sale day, revenue in cents and quantity of the kept feed rows that count.

    A row counts if it is dated at most ``max_days_late`` days before its UTC landing date; later sales are dropped
    (see :func:`late_sales`).
    """
    typed = typed_feed(feed).where(F.col("reject_reason").isNull() & F.col("transaction_date").isNotNull())
    on_time = typed.where(late_days(F.col("transaction_date"), F.col("received_at")) <= max_days_late)
    return on_time.select(
        "store_id",
        F.col("transaction_date").alias("sale_date"),
        line_cents("quantity", "price").alias("revenue_cents"),
        F.col("quantity").cast("long").alias("units"),
    )


def _day_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store_id", "sale_date").agg(F.sum("revenue_cents").alias("revenue_cents"), F.sum("units").alias("units"))


def write_revenue_stream(feed: DataFrame, changelog_path: str, checkpoint_path: str):
    """Start summing revenue and units per store and sale day; returns the streaming query.

    Whether a row counts depends on that row alone, so each micro-batch is summed on its own and its sums are stored
    under its number. No state is kept between micro-batches, and a busy store's rows are summed map-side.
    """
    store = changelog_writer(changelog_path)
    return (
        counted_sales(feed)
        .writeStream.foreachBatch(lambda batch, number: store(_day_sums(batch), number))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


# Re-delivered lines: drop a line whose id landed within the horizon before it.

# Ids share a state by hash: one Python call then settles many ids at once. Changing the number needs a new checkpoint.
_DEDUP_GROUPS = 256
_DEDUP_STATE = "ids array<string>, latest_received_us array<long>"


def _dedup_schema() -> str:
    return (
        "batch_id long, file_name string, line_no int, received_at timestamp, "
        + ", ".join(f"{name} string" for name in FEED_TEXT_FIELDS)
    )


def first_of_each_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop lines that follow another of the same id, file and landing time in their Arrow batch.

    Such a line is a re-delivery at any horizon and tells later lines nothing new. Dropping it before the shuffle keeps
    an id with very many lines, like that of stray headers, from filling one task. Lines without an id stay.
    """
    same = ["transaction_id", "batch_id", "received_at"]
    for batch in batches:
        lines = batch.select([*same, "line_no"]).to_pandas().sort_values("line_no", kind="stable")
        again = lines.duplicated(same) & lines["transaction_id"].notna()
        yield batch.filter(pa.array(~again.sort_index().to_numpy()))


def _make_dedup(horizon_us: int):
    def _drop_resent(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        chunks = [chunk for chunk in batches if len(chunk)]
        if not chunks:
            return
        rows = pd.concat(chunks, ignore_index=True).sort_values(["batch_id", "line_no"], kind="stable")
        ids, arrived = rows["transaction_id"], rows["_received_us"].astype("int64")
        latest = arrived.groupby(ids).max()
        earlier = arrived.groupby(ids).cummax().groupby(ids).shift(1)
        if state.exists:
            known, times = state.get
            seen = pd.Series(times, index=known, dtype="int64")
            earlier = np.fmax(earlier, ids.map(seen))
            latest = pd.concat([seen, latest]).groupby(level=0).max()
        watermark_ms = state.getCurrentWatermarkMs()
        latest = latest[latest + horizon_us >= watermark_ms * 1000]
        if len(latest):
            state.update((latest.index.tolist(), latest.tolist()))
            state.setTimeoutTimestamp(max((int(latest.max()) + horizon_us) // 1000, watermark_ms + 1))
        elif state.exists:
            state.remove()
        kept = rows[(earlier.isna() | (arrived - earlier > horizon_us)).to_numpy()]
        if len(kept):
            yield kept.drop(columns=["_received_us", "_group"])

    return _drop_resent


def drop_resent_lines(feed: DataFrame, horizon_hours: int = 72) -> DataFrame:
    """Feed lines without an earlier line of the same id landed at most ``horizon_hours`` before.

    Earlier means a smaller (batch_id, line_no); it may itself have been
    dropped. Lines without an id are all kept. The state is the latest landing
    time seen of each id, dropped once the watermark passes it by the horizon.
    Repeats within a file mostly go before the shuffle; the remaining rows of
    one id are sorted within a micro-batch, which holds a bounded number of
    landing files.
    """
    horizon_us = horizon_hours * 3_600_000_000
    first = feed.where(F.col("transaction_id").isNotNull()).mapInArrow(first_of_each_file, feed.schema)
    named = first.withWatermark("received_at", ARRIVAL_DELAY).withColumns(
        {"_received_us": F.unix_micros("received_at"), "_group": F.pmod(F.xxhash64("transaction_id"), F.lit(_DEDUP_GROUPS))}
    )
    deduped = named.groupBy("_group").applyInPandasWithState(
        _make_dedup(horizon_us), _dedup_schema(), _DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return deduped.unionByName(feed.where(F.col("transaction_id").isNull()))


# Monthly quantity per category, joined with the static masters.


def matched_quantities(feed: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Year, month, category and quantity of the kept feed rows, one for each match with both masters."""
    typed = typed_feed(feed).where(F.col("reject_reason").isNull())
    matched = typed.join(products.select("product_id", "category"), "product_id", "inner").join(
        stores.select("store_id"), "store_id", "inner"
    )
    return matched.select(
        F.year("transaction_date").cast("int").alias("year"),
        F.month("transaction_date").cast("int").alias("month"),
        "category",
        F.col("quantity").cast("bigint").alias("total_quantity_sold"),
    )


def _month_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year", "month", "category").agg(F.sum("total_quantity_sold").alias("total_quantity_sold"))


def write_monthly_quantity_stream(feed: DataFrame, products: DataFrame, stores: DataFrame, changelog_path: str, checkpoint_path: str):
    """Start summing quantity per month and category; returns the streaming query.

    Each micro-batch joins the static masters and is summed on its own; its sums are stored under its number. No state is
    kept between micro-batches: a state store costs every micro-batch a task and files per shuffle partition, however few
    months and categories there are.
    """
    store = changelog_writer(changelog_path)
    return (
        matched_quantities(feed, products, stores)
        .writeStream.foreachBatch(lambda batch, number: store(_month_sums(batch), number))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def monthly_quantity_final(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Quantity per year, month and category, over the sums of all micro-batches."""
    return _month_sums(spark.read.parquet(changelog_path))


# Sinks.


def changelog_writer(path: str):
    """A foreachBatch sink storing each micro-batch's sums under its number.

    A replayed micro-batch overwrites its own partition (dynamic partition
    overwrite), so replays never count twice.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("_epoch", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_epoch")
            .parquet(path)
        )

    return write


def revenue_by_store_day_final(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Revenue and units per store and sale day, over the sums of all micro-batches."""
    return _day_sums(spark.read.parquet(changelog_path)).select(
        "store_id", "sale_date", cents_to_amount("revenue_cents").alias("revenue"), F.col("units").cast("bigint").alias("units")
    )


def batch_loader(table_path: str, quarantine_path: str):
    """A foreachBatch sink loading whole landing batches into the typed table and quarantine.

    Both tables are partitioned by micro-batch (``load_id``), then landing
    batch, and written with dynamic partition overwrite: a micro-batch replayed
    after a stop replaces exactly what it wrote before, and a landing batch that
    arrives in several files keeps all of them.
    """

    def load(batch: DataFrame, epoch_id: int) -> None:
        typed = typed_feed(batch).persist()
        try:
            for rows, path in ((kept_rows(typed), table_path), (quarantined_rows(typed), quarantine_path)):
                rows = rows.withColumn("load_id", F.lit(epoch_id).cast("long"))
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id", "batch_id").parquet(path)
        finally:
            typed.unpersist()

    return load


def start_feed_load(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
):
    """Start loading landed files into the typed sales table; returns the streaming query."""
    feed = read_landed_feed(spark, landing_dir, files_per_trigger)
    return (
        feed.writeStream.foreachBatch(batch_loader(table_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def write_append_stream(df: DataFrame, path: str, checkpoint_path: str, partition_by: list[str] | None = None):
    """Start an exactly-once Parquet file sink for an append-only stream.

    State is split over one task per core of the cluster. Every micro-batch opens and writes each part of it, so the many small
    shuffle partitions that suit a large batch job would take most of a stream's time. The checkpoint keeps the number.
    """
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf, name = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    conf.set(name, min(int(usual), df.sparkSession.sparkContext.defaultParallelism))
    try:
        return writer.outputMode("append").trigger(availableNow=True).start()
    finally:
        conf.set(name, usual)
