"""Time series of clean revenue: daily, monthly smoothing, year over year, seasonality.

Each starts with an aggregate keyed by a calendar unit (day, month, quarter,
weekday-hour); those domains are bounded by the time span, so the windows over
them (moving averages, shares of a year) run on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_day, year_month
from salesmart.schema import MONEY_SUM_TYPE


def _revenue() -> F.Column:
    return F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue")


def daily_revenue(clean_with_text: DataFrame) -> DataFrame:
    """Revenue, lines and distinct invoices per invoice day (null day is its own row).

    Takes clean lines carrying the invoice_date text.  Lines are summed per
    (text, invoice) first -- lines of an invoice share their text -- so each
    distinct text is parsed once; per-(day, invoice) sums then give exact
    distinct invoice counts even if one invoice's texts differ.
    """
    per_text = clean_with_text.groupBy("invoice_date", "invoice").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    per_invoice = per_text.groupBy(invoice_day("invoice_date").alias("invoice_day"), "invoice").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")
    )
    return per_invoice.groupBy("invoice_day").agg(
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("invoices"),
    )


def country_month_revenue(clean_with_text: DataFrame) -> DataFrame:
    """Revenue and lines per country and month; summing over countries gives the sales trend.

    Sums per (country, invoice_date text) first, so each distinct text is
    parsed once rather than once per line.
    """
    per_text = clean_with_text.groupBy("country", "invoice_date").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )
    return per_text.groupBy("country", year_month(invoice_day("invoice_date")).alias("year_month")).agg(
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"), F.sum("transactions").alias("transactions")
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per month with a month-start date; lines with a null day are left out."""
    month = F.trunc("invoice_day", "month")
    return clean.where(F.col("invoice_day").isNotNull()).groupBy(month.alias("month")).agg(_revenue())


def revenue_moving_average(clean: DataFrame) -> DataFrame:
    """Every month from the first to the last (empty months at 0) with a trailing three-month mean."""
    monthly = monthly_revenue(clean).withColumn("_sold", F.lit(True))
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(monthly, "month", "left").select(
        "month", F.when(F.col("_sold").isNull(), F.lit(0)).otherwise(F.col("revenue")).cast(MONEY_SUM_TYPE).alias("revenue")
    )
    trailing = Window.orderBy("month").rowsBetween(-2, Window.currentRow)
    return filled.select(
        year_month("month").alias("year_month"),
        "revenue",
        F.avg(F.col("revenue").cast("double")).over(trailing).alias("avg_3m"),
    )


def year_over_year_months(clean: DataFrame) -> DataFrame:
    """Each month's revenue against the same month a year earlier, with growth as double."""
    monthly = monthly_revenue(clean)
    prior = monthly.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("prior_revenue"))
    j = monthly.join(prior, "month", "left")
    growth = F.when(
        F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0),
        (F.col("revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"),
    )
    return j.select(year_month("month").alias("year_month"), "revenue", "prior_revenue", growth.alias("growth"))


def weekday_hour_profile(clean_with_time: DataFrame) -> DataFrame:
    """Revenue and lines per weekday (1 Monday .. 7 Sunday) and hour of the invoice time."""
    t = F.col("invoice_time")
    weekday = ((F.dayofweek(t) + 5) % 7 + 1).cast("int")
    return (
        clean_with_time.where(t.isNotNull())
        .groupBy(weekday.alias("weekday"), F.hour(t).cast("int").alias("hour"))
        .agg(_revenue(), F.count(F.lit(1)).alias("lines"))
    )


def quarterly_seasonality(clean: DataFrame) -> DataFrame:
    """Revenue per year and quarter with the quarter's share of its year."""
    q = (
        clean.where(F.col("invoice_day").isNotNull())
        .groupBy(F.year("invoice_day").alias("year"), F.quarter("invoice_day").alias("quarter"))
        .agg(_revenue())
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(
        F.col("revenue").isNotNull() & year_total.isNotNull() & (year_total != 0),
        F.col("revenue").cast("double") / year_total.cast("double"),
    )
    return q.select("year", "quarter", "revenue", share.alias("year_share"))
