"""Landed sales feed: typing, validation, merge into the sales history, audits.

A feed row is one data line of a landed CSV file: batch_id (one per file),
file_name, line_no, received_at and the six sales fields as raw text. Typing
keeps ids as text, converts quantity and price strictly and reads the date by
the sale-date layouts. A row whose non-null quantity, price or date text does
not convert is rejected, with the first failing field as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import parse_date
from shelfwise.functions.text_types import float_from_text, int_from_text
from shelfwise.sources.schemas import FEED_TEXT_FIELDS

FEED_KEYS = ("batch_id", "file_name", "line_no", "received_at")
TYPED_FIELDS = ("transaction_id", "store_id", "product_id", "quantity", "transaction_date", "price")
# Fields checked for conversion, in the order that decides the reject reason.
CHECKED_FIELDS = ("quantity", "price", "transaction_date")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with typed fields, raw text kept as ``raw_<field>`` and ``reject_reason``.

    Typed quantity and price are null where their text is null or fails;
    transaction_date becomes the parsed date. reject_reason is null for kept
    rows, else ``quantity``, ``price`` or ``transaction_date``: the first field
    whose non-null text does not convert.
    """
    quantity = int_from_text(F.col("quantity"))
    price = float_from_text(F.col("price"))
    day = parse_date(F.col("transaction_date"))
    typed = {"quantity": quantity, "price": price, "transaction_date": day}
    failed = {name: F.col(name).isNotNull() & typed[name].isNull() for name in CHECKED_FIELDS}
    reason = F.lit(None).cast("string")
    for name in reversed(CHECKED_FIELDS):
        reason = F.when(failed[name], F.lit(name)).otherwise(reason)
    return feed.select(
        *FEED_KEYS,
        F.col("transaction_id"),
        F.col("store_id"),
        F.col("product_id"),
        quantity.alias("quantity"),
        day.alias("transaction_date"),
        price.alias("price"),
        reason.alias("reject_reason"),
        *[F.col(name).alias(f"raw_{name}") for name in FEED_TEXT_FIELDS],
    )


def validated_rows(typed: DataFrame) -> DataFrame:
    """Every feed row with its typed fields and reject reason (null when kept)."""
    return typed.select("batch_id", "line_no", "received_at", *TYPED_FIELDS, "reject_reason")


def kept_rows(typed: DataFrame) -> DataFrame:
    """Feed rows that convert, with their landing keys and typed fields."""
    return typed.where(F.col("reject_reason").isNull()).select("batch_id", "line_no", "received_at", *TYPED_FIELDS)


def quarantined_rows(typed: DataFrame) -> DataFrame:
    """Rejected feed rows with their raw text and reason."""
    return typed.where(F.col("reject_reason").isNotNull()).select(
        *FEED_KEYS, *[F.col(f"raw_{name}").alias(name) for name in FEED_TEXT_FIELDS], "reject_reason"
    )


def conversion_audit(feed: DataFrame) -> DataFrame:
    """Per feed text field: target type and rows converted, failed and null (one scan)."""
    typed = {
        "transaction_id": ("string", None),
        "store_id": ("string", None),
        "product_id": ("string", None),
        "quantity": ("int", int_from_text(F.col("quantity"))),
        "transaction_date": ("date", parse_date(F.col("transaction_date"))),
        "price": ("float", float_from_text(F.col("price"))),
    }
    aggs = []
    for name, (_, converted) in typed.items():
        text = F.col(name)
        aggs.append(F.count_if(text.isNull()).alias(f"{name}__null"))
        fails = F.lit(False) if converted is None else text.isNotNull() & converted.isNull()
        aggs.append(F.count_if(fails).alias(f"{name}__failed"))
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    counts = feed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(target).alias("target_type"),
            (F.col("__rows") - F.col(f"{name}__null") - F.col(f"{name}__failed")).cast("bigint").alias("converted_values"),
            F.col(f"{name}__failed").cast("bigint").alias("failed_values"),
            F.col(f"{name}__null").cast("bigint").alias("null_values"),
        )
        for name, (target, _) in typed.items()
    ]
    return counts.select(F.inline(F.array(*rows)))


# Landing position of merged feed rows, kept in the stored sales table.
LINEAGE = ("feed_batch_id", "feed_line_no")
LINEAGE_FIELDS = (T.StructField(LINEAGE[0], T.LongType()), T.StructField(LINEAGE[1], T.IntegerType()))


# Ids are marked by hash in a map of this many bits, 32 MB at most however many ids there are.
_ID_BITS = 2**28


def _without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose transaction_id is not in ``ids``; rows without an id stay.

    Most sales are never sent again. A bit map of the hashed ids, small enough for every task, tells which rows surely
    have no match; these skip the shuffle. Only the others are joined with the ids themselves, which decides.
    """
    place = F.pmod(F.xxhash64("transaction_id"), F.lit(_ID_BITS))
    marks = (
        ids.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    )
    bit = F.bitmap_bit_position(place)
    byte = F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    marked = F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket", "left")
    unmatched = looked_up.where(~marked).select(*rows.columns)
    return unmatched.unionByName(looked_up.where(marked).select(*rows.columns).join(ids, "transaction_id", "left_anti"))


def merge_into_history(history: DataFrame, typed: DataFrame) -> DataFrame:
    """Sales history with kept feed rows merged in by transaction_id, newest feed version winning.

    History rows whose id no kept feed row carries stay unchanged (source
    ``history``); each non-null feed id contributes its row with the largest
    (batch_id, line_no) once; feed rows without an id are each kept once
    (source ``feed``). Feed rows keep their date text as landed. The newest
    version is picked with ``max_by``, which aggregates map-side, so a hot id
    never gathers all its rows in one task.

    Merged feed rows carry their landing position (feed_batch_id,
    feed_line_no). When ``history`` is an earlier merge result holding those
    columns, its rows from landing lines of this feed are replaced rather
    than kept, so merging again with the same feed changes nothing, rows
    without an id included.
    """
    feed = typed.where(F.col("reject_reason").isNull()).select(
        "batch_id",
        "line_no",
        "transaction_id",
        "store_id",
        "product_id",
        "quantity",
        F.col("raw_transaction_date").alias("transaction_date"),
        "price",
    )
    fields = ["transaction_id", "store_id", "product_id", "quantity", "transaction_date", "price"]
    # One aggregation over the feed: lines with an id group by it and keep their
    # newest version; lines without one also group by their landing position,
    # so each stays a group of its own.
    no_id = F.col("transaction_id").isNull()
    latest = (
        feed.groupBy(
            "transaction_id",
            F.when(no_id, F.col("batch_id")).alias("_own_batch"),
            F.when(no_id, F.col("line_no")).alias("_own_line"),
        )
        .agg(F.max_by(F.struct(*fields[1:], "batch_id", "line_no"), F.struct("batch_id", "line_no")).alias("_row"))
        .select("transaction_id", "_row.*")
    )
    if all(c in history.columns for c in LINEAGE):
        landed = latest.select(F.col("batch_id").alias(LINEAGE[0]), F.col("line_no").alias(LINEAGE[1]))
        history = history.join(landed, list(LINEAGE), "left_anti")
        old = history.select(*fields, *LINEAGE)
    else:
        old = history.select(*fields, F.lit(None).cast("long").alias(LINEAGE[0]), F.lit(None).cast("int").alias(LINEAGE[1]))
    kept_history = _without_ids(old, feed.where(~no_id).select("transaction_id").distinct())
    return kept_history.select(*fields, F.lit("history").alias("source"), *LINEAGE).unionByName(
        latest.select(
            *fields, F.lit("feed").alias("source"), F.col("batch_id").alias(LINEAGE[0]), F.col("line_no").alias(LINEAGE[1])
        )
    )


def _same(a: Column, b: Column) -> Column:
    """Null-safe equality that also treats NaN as equal to NaN."""
    return a.eqNullSafe(b)


def change_audit(history: DataFrame, typed: DataFrame) -> DataFrame:
    """Pairs of a kept feed row and a history row with its id where a sales field differs.

    changed_columns lists the differing fields among store_id, product_id,
    quantity and price, in that order (nulls and NaN compare equal). Each
    history row is shuffled once, for the join: collapsing repeated rows first
    would shuffle the whole history a second time.
    """
    compared = ("store_id", "product_id", "quantity", "price")
    feed = typed.where(F.col("reject_reason").isNull() & F.col("transaction_id").isNotNull()).select(
        "batch_id", "line_no", "transaction_id", *[F.col(c).alias(f"new_{c}") for c in compared]
    )
    old = history.select("transaction_id", *[F.col(c).alias(f"old_{c}") for c in compared])
    paired = feed.join(old, "transaction_id", "inner")
    changed = F.filter(
        F.array(*[F.when(~_same(F.col(f"old_{c}"), F.col(f"new_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return (
        paired.withColumn("changed_columns", changed)
        .where(F.size("changed_columns") > 0)
        .select(
            "batch_id",
            "line_no",
            "transaction_id",
            "changed_columns",
            "old_quantity",
            "new_quantity",
            "old_price",
            "new_price",
        )
    )


def late_days(sale_day: Column, received_at: Column) -> Column:
    """Days from the sale day to the UTC landing date."""
    return F.datediff(utc_date(received_at), sale_day)


def batch_quality(typed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per landed batch: rows, rejected rows, stray header lines, re-sent lines and late sales.

    A re-sent line repeats the six fields (nulls equal) of a line with a
    smaller (batch_id, line_no). Identical lines are grouped, map-side first,
    to find each content's first landing, so the many identical stray header
    lines never pile up in one task. A batch has one file name and landing
    time, so they are grouping keys rather than picked values. Late sales are kept rows dated more than
    ``late_after_days`` days before the UTC landing date.
    """
    raw = [F.col(f"raw_{name}") for name in FEED_TEXT_FIELDS]
    header = F.lit(True)
    for name, text in zip(FEED_TEXT_FIELDS, raw):
        header = header & (text == F.lit(name))
    flagged = typed.select(
        "batch_id",
        "file_name",
        "received_at",
        "line_no",
        F.col("reject_reason").isNotNull().alias("_rejected"),
        F.coalesce(header, F.lit(False)).alias("_header"),
        (F.col("reject_reason").isNull() & (late_days(F.col("transaction_date"), F.col("received_at")) > late_after_days)).alias("_late"),
        *raw,
    )
    # The first landing of a line's content is in the smallest batch holding it,
    # so each batch's first lines are the contents whose minimum batch it is.
    firsts = (
        flagged.groupBy(*[f"raw_{name}" for name in FEED_TEXT_FIELDS])
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("_first_lines"))
    )
    per_batch = flagged.groupBy("batch_id", "file_name", "received_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if("_rejected").cast("bigint").alias("rejected_rows"),
        F.count_if("_header").cast("bigint").alias("header_lines"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).cast("bigint").alias("late_rows"),
    )
    return per_batch.join(firsts, "batch_id", "left").select(
        "batch_id",
        "file_name",
        "received_at",
        "row_count",
        "rejected_rows",
        "header_lines",
        (F.col("row_count") - F.coalesce(F.col("_first_lines"), F.lit(0))).cast("bigint").alias("resent_lines"),
        "late_rows",
    )


def rejects_by_reason(typed: DataFrame) -> DataFrame:
    """Rejected lines per landed file and failing field: batch_id, file_name, reject_reason, rows."""
    return (
        typed.where(F.col("reject_reason").isNotNull())
        .groupBy("batch_id", "file_name", "reject_reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def late_share(typed: DataFrame, by_week: bool = False, late_after_days: int = 7) -> DataFrame:
    """Per store_id of kept, dated feed lines: lines, lines landing more than ``late_after_days`` late, and their share.

    With ``by_week`` also per ``week_start``, the Monday on or before the UTC landing day.
    """
    keys = ["store_id", *([F.trunc(utc_date("received_at"), "week").alias("week_start")] if by_week else [])]
    dated = typed.where(F.col("reject_reason").isNull() & F.col("transaction_date").isNotNull())
    late = late_days(F.col("transaction_date"), F.col("received_at")) > late_after_days
    counted = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("dated_lines"), F.count_if(late).cast("bigint").alias("late_lines")
    )
    return counted.withColumn("late_share", F.col("late_lines") / F.col("dated_lines"))
