"""Prices over time: the last known price of a landed sale, and what price cuts did to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date
from shelfwise.operators.sales_stats import product_median_price
from shelfwise.operators.time_joins import as_of_join, days_in_periods


def dated_prices(sales: DataFrame) -> DataFrame:
    """Sales with a product, a day that can be read and a price above 0: ``product_id``, ``day``, ``quantity``, ``price``."""
    rows = sales.select("product_id", parse_date("transaction_date").alias("day"), "quantity", "price")
    return rows.where(F.col("product_id").isNotNull() & F.col("day").isNotNull() & (F.col("price") > 0) & ~F.isnan("price"))


def last_known_prices(landed: DataFrame, sales: DataFrame) -> DataFrame:
    """Each landed sale beside the last earlier price of its product in the sales history.

    ``landed`` holds typed feed rows. A product's price of a day is its highest. Sales of the same day aren't earlier.
    """
    rows = landed.select("batch_id", "line_no", "product_id", F.col("transaction_date").alias("sale_date"), "price")
    daily = dated_prices(sales).groupBy("product_id", F.col("day").alias("last_sale_date")).agg(F.max("price").alias("last_price"))
    return as_of_join(rows, daily, "product_id", "sale_date", "last_sale_date")


def price_cut_effect(sales: DataFrame) -> DataFrame:
    """Units sold in each price cut of a product, and in as many days before it.

    A cut is a run of selling days on which the product always sold below its median price; days without sales don't end it.
    After the first step there is one row per product and day, however often the product sold.
    """
    prices = dated_prices(sales)
    daily = prices.groupBy("product_id", "day").agg(F.sum("quantity").alias("units"), F.max("price").cast("double").alias("highest"))
    usual = product_median_price(prices).withColumnRenamed("median_price", "usual_price")
    is_cut = F.col("highest") < F.col("usual_price")
    in_time = Window.partitionBy("product_id").orderBy("day")
    runs = daily.join(usual, "product_id").withColumn("run", F.count_if(~is_cut).over(in_time)).where(is_cut)
    cuts = runs.groupBy("product_id", "run", "usual_price").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("units").alias("cut_units")
    )
    length = F.datediff("last_day", "first_day") + 1
    before = cuts.select("product_id", "first_day", F.date_sub("first_day", length).alias("since"), F.date_sub("first_day", 1).alias("until"))
    sold = days_in_periods(daily.select("product_id", "day", "units"), before, "product_id", "day", "since", "until")
    units_before = sold.groupBy("product_id", "first_day").agg(F.sum("units").alias("units_before"))
    amount = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return cuts.join(units_before, ["product_id", "first_day"], "left").select(
        "product_id", "first_day", "last_day", "usual_price", amount("cut_units"), amount("units_before")
    )
