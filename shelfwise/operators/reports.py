"""Revenue and volume reports over enriched sales.

Aggregate reports never materialize the enriched rows: sales are joined to the
masters and summed per report key, map-side first, so only partial sums are
shuffled for the report.

Revenue is summed in whole cents (see :mod:`shelfwise.functions.money`) and
returned as DOUBLE; it is null for a group where nothing was added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.bands import price_band
from shelfwise.functions.dates import parse_date
from shelfwise.functions.money import cents_to_amount, format_cents, line_cents

PRODUCT_ATTRIBUTES = ("product_name", "category")
STORE_ATTRIBUTES = ("store_name", "location")


def sale_date(column: str = "transaction_date") -> Column:
    return parse_date(F.col(column))


def sale_totals(sales: DataFrame, keys: Sequence[str], derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Per ``keys`` of sales (after adding ``derived`` columns): revenue_cents, units, sale_lines."""
    facts = sales.withColumns(dict(derived)) if derived else sales
    return facts.groupBy(*keys).agg(
        F.sum(line_cents("quantity", "price")).alias("revenue_cents"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


def star_totals(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    keys: Sequence[str],
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Totals of the enriched sales per ``keys``: revenue_cents, units and sale_lines.

    ``keys`` may name sales columns, ``derived`` sale-level columns, product
    attributes (product_name, category) and store attributes (store_name,
    location).

    Sales are joined to the masters as they are and summed per report key;
    only partial sums are shuffled for that. Whether a master is broadcast is
    left to Spark, which knows its size in bytes and splits skewed join keys.
    Where the report has no store ids, stores come first: they are by far the
    smaller master, and sales shuffled to meet their products no longer carry
    the ids.
    """
    product_side = products.select("product_id", *[k for k in keys if k in PRODUCT_ATTRIBUTES])
    store_side = stores.select("store_id", *[k for k in keys if k in STORE_ATTRIBUTES])
    facts = sales.withColumns(dict(derived)) if derived else sales
    if "store_id" in keys:
        enriched = facts.join(product_side, "product_id").join(store_side, "store_id")
    else:
        enriched = facts.join(store_side, "store_id").join(product_side, "product_id")
    return sale_totals(enriched, list(keys))


def revenue_by(sales: DataFrame, products: DataFrame, stores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Revenue (DOUBLE), units and sale lines of the enriched sales per ``keys``."""
    totals = star_totals(sales, products, stores, keys)
    return totals.select(
        *keys,
        cents_to_amount("revenue_cents").alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
        F.col("sale_lines").cast("bigint").alias("sale_lines"),
    )


def revenue_by_store_category(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Total revenue per (store_id, category); categories as stored, null its own group."""
    totals = star_totals(sales, products, stores, ["store_id", "category"])
    return totals.select("store_id", "category", cents_to_amount("revenue_cents").alias("total_revenue"))


def revenue_formatted(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per (store_id, category) as display text such as ``1,234,567.80``."""
    totals = star_totals(sales, products, stores, ["store_id", "category"])
    return totals.select("store_id", "category", format_cents("revenue_cents").alias("total_revenue"))


def monthly_totals(sales: DataFrame, products: DataFrame, stores: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Totals per calendar (year, month) of the parsed sale date and ``keys``."""
    day = sale_date()
    derived = {"year": F.year(day), "month": F.month(day)}
    return star_totals(sales, products, stores, ["year", "month", *keys], derived)


def monthly_quantity(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Quantity sold per (year, month, category), ordered with nulls first.

    Sales whose date does not parse form a null year and month group.
    """
    totals = monthly_totals(sales, products, stores)
    return totals.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "category",
        F.col("units").cast("bigint").alias("total_quantity_sold"),
    ).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), F.col("category").asc_nulls_first())


def changed_quantities(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Groups whose total differs between two monthly quantity reports: old_quantity, new_quantity and the change.

    A group missing from a report counts as one whose total is null.
    """
    keys = ["year", "month", "category"]
    both = published.select(*keys, F.col("total_quantity_sold").alias("old_quantity")).unionByName(
        rebuilt.select(*keys, F.col("total_quantity_sold").alias("new_quantity")), allowMissingColumns=True
    )
    totals = both.groupBy(*keys).agg(F.max("old_quantity").alias("old_quantity"), F.max("new_quantity").alias("new_quantity"))
    change = F.coalesce("new_quantity", F.lit(0)) - F.coalesce("old_quantity", F.lit(0))
    return totals.where(~F.col("old_quantity").eqNullSafe(F.col("new_quantity"))).withColumn("change", change.cast("bigint"))


def monthly_revenue_by_category(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per (year, month, category)."""
    totals = monthly_totals(sales, products, stores)
    return totals.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "category",
        cents_to_amount("revenue_cents").alias("revenue"),
    )


def dated_monthly_quantity(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Quantity per (category, year, month) over sales with a parsed date; 0 if all quantities are null."""
    totals = monthly_totals(sales.where(sale_date().isNotNull()), products, stores)
    return totals.select(
        "category",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("quantity"),
    )


def cumulative_monthly_quantity(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly quantity per category with its running total up to each month."""
    monthly = dated_monthly_quantity(sales, products, stores)
    running = (
        Window.partitionBy("category")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("cumulative_quantity", F.sum("quantity").over(running).cast("bigint"))


def month_over_month_quantity_change(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly quantity per category against the category's quantity in the calendar month before."""
    monthly = dated_monthly_quantity(sales, products, stores).withColumn(
        "_month_index", F.col("year") * 12 + F.col("month")
    )
    ordered = Window.partitionBy("category").orderBy("_month_index")
    previous = F.when(
        F.lag("_month_index").over(ordered) == F.col("_month_index") - 1, F.lag("quantity").over(ordered)
    )
    return (
        monthly.withColumn("previous_quantity", previous.cast("bigint"))
        .withColumn("change", (F.col("quantity") - F.col("previous_quantity")).cast("bigint"))
        .drop("_month_index")
    )


def daily_quantity_by_store(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Units and sale lines per (store_id, sale_date) over enriched sales with a parsed date."""
    dated = sales.withColumn("sale_date", sale_date()).where(F.col("sale_date").isNotNull())
    totals = star_totals(dated, products, stores, ["store_id", "sale_date"])
    return totals.select(
        "store_id",
        "sale_date",
        F.col("units").cast("bigint").alias("units"),
        F.col("sale_lines").cast("bigint").alias("sale_lines"),
    )


def top_products_by_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each category, ranked 1.. with ties broken by product_id.

    The rank filter lets Spark cut each category to its top rows within every
    partition before the window's shuffle.
    """
    totals = star_totals(sales, products, stores, ["category", "product_id"]).where(
        F.col("revenue_cents").isNotNull()
    )
    ranked = Window.partitionBy("category").orderBy(F.col("revenue_cents").desc(), F.col("product_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
        .select("category", F.col("rank").cast("int").alias("rank"), "product_id", cents_to_amount("revenue_cents").alias("revenue"))
    )


def store_revenue_rank(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores ranked by revenue within their location; ties share a rank."""
    totals = star_totals(sales, products, stores, ["location", "store_id"]).where(F.col("revenue_cents").isNotNull())
    ranked = Window.partitionBy("location").orderBy(F.col("revenue_cents").desc())
    return totals.select(
        "location",
        "store_id",
        cents_to_amount("revenue_cents").alias("revenue"),
        F.rank().over(ranked).cast("int").alias("rank"),
    )


def category_revenue_share_by_store(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Each category's revenue and its share of the store's revenue over all categories."""
    totals = star_totals(sales, products, stores, ["store_id", "category"])
    store_cents = F.sum("revenue_cents").over(Window.partitionBy("store_id"))
    share = F.when(store_cents != 0, F.col("revenue_cents") / store_cents)
    return totals.select(
        "store_id",
        "category",
        cents_to_amount("revenue_cents").alias("revenue"),
        share.cast("double").alias("share"),
    )


def revenue_by_location(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and number of distinct stores per store location."""
    per_store = star_totals(sales, products, stores, ["location", "store_id"])
    return per_store.groupBy("location").agg(
        cents_to_amount(F.sum("revenue_cents")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("stores"),
    )


def revenue_rollup(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per (store_id, category), per store and in total, told apart by ``level``.

    Level 0 rows may have a null category of their own; level 1 rows always
    have a null category and level 2 is the single grand total. The rollup
    runs over the already aggregated (store, category) totals.
    """
    totals = star_totals(sales, products, stores, ["store_id", "category"])
    rolled = totals.rollup("store_id", "category").agg(
        F.sum("revenue_cents").alias("revenue_cents"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("level"), "store_id", "category", cents_to_amount("revenue_cents").alias("revenue")
    )


def column_names(labels: Sequence[str | None], taken: Sequence[str] = ("year", "month")) -> dict[str | None, str]:
    """A column name for each label, unique without regard to case so that any format can hold the columns.

    Labels keep their text where they can; null becomes ``null`` and blank text ``blank``, and a name already in use
    gets a number after it.
    """
    names, used = {}, {t.lower() for t in taken}
    for label in sorted(labels, key=lambda x: (x is None, x or "")):
        wanted = "null" if label is None else label if label.strip() else "blank"
        name, number = wanted, 2
        while name.lower() in used:
            name, number = f"{wanted} ({number})", number + 1
        used.add(name.lower())
        names[label] = name
    return names


def monthly_quantity_pivot(sales: DataFrame, products: DataFrame, stores: DataFrame, max_categories: int = 1000) -> DataFrame:
    """Quantity per (year, month) with one column per category, for spreadsheets.

    The categories are collected once for their columns, which
    :func:`column_names` names; more than ``max_categories`` are refused. Null
    year and month hold the sales whose date did not parse.
    """
    labels = [r[0] for r in products.select("category").distinct().limit(max_categories + 1).collect()]
    if len(labels) > max_categories:
        raise ValueError(f"more than {max_categories} categories; a pivot needs a column for each")
    cells = [
        F.sum(F.when(F.col("category").eqNullSafe(F.lit(label)), F.col("units"))).cast("bigint").alias(name)
        for label, name in column_names(labels).items()
    ]
    return (
        monthly_totals(sales, products, stores)
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("_groups"), *cells)
        .drop("_groups")
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def weekday_revenue_by_category(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units and sale lines per category and ISO weekday (1 Monday to 7 Sunday) of the parsed sale date.

    Sales whose date does not parse are left out.
    """
    dated = sales.where(sale_date().isNotNull())
    derived = {"weekday": F.weekday(sale_date()) + 1}
    totals = star_totals(dated, products, stores, ["category", "weekday"], derived)
    return totals.select(
        "category",
        F.col("weekday").cast("int").alias("weekday"),
        cents_to_amount("revenue_cents").alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
        F.col("sale_lines").cast("bigint").alias("sale_lines"),
    )


def price_band_summary(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sale lines, units and revenue per (category, price band)."""
    totals = star_totals(sales, products, stores, ["category", "price_category"], {"price_category": price_band("price")})
    return totals.select(
        "category",
        "price_category",
        F.col("sale_lines").cast("bigint").alias("sale_lines"),
        F.col("units").cast("bigint").alias("units"),
        cents_to_amount("revenue_cents").alias("revenue"),
    )


def line_revenue(enriched: DataFrame) -> DataFrame:
    """Enriched rows with the revenue of each line (quantity times price at its nearest cent)."""
    return enriched.withColumn("line_revenue", cents_to_amount(line_cents("quantity", "price")))


def like_for_like_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame, days: int = 28, back: int = 364) -> DataFrame:
    """For each day a store sold: its revenue of the ``days`` up to then, the same ``back`` days earlier, and their ratio.

    The frames count calendar days, so days without sales are part of them. Windows run over one row per store and day.
    """
    dated = sales.withColumn("sale_date", sale_date()).where(F.col("sale_date").isNotNull())
    in_time = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date"))
    revenue = lambda last: cents_to_amount(F.sum("revenue_cents").over(in_time.rangeBetween(last - days + 1, last)))
    recent, year_ago = F.col("revenue_28d"), F.col("revenue_28d_year_ago")
    return (
        star_totals(dated, products, stores, ["store_id", "sale_date"])
        .select("store_id", "sale_date", revenue(0).alias("revenue_28d"), revenue(-back).alias("revenue_28d_year_ago"))
        .withColumn("ratio", F.when(year_ago > 0, recent / year_ago))
    )
