"""Stock plans for the year-end season, October to December."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON_MONTHS = (10, 12)
# Plans are made on 1 September.
PLANNED_FROM = (9, 1)
# A product's share of all units is taken over as many days.
SHARE_DAYS = 730


def _season(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, SEASON_MONTHS[0], 1), dt.date(year, SEASON_MONTHS[1], 31)


def peak_stock_plan(daily: DataFrame) -> DataFrame:
    """Units of each product in the last complete season with what would have been planned, and the plan for the next.

    Takes units by ``stock_code`` and ``invoice_day``.  A plan uses only days before 1 September of its year.  It
    expects all products together to sell what they sold in the last season, times the growth of all sales over one year,
    and each product to keep its share of two years.  A product's own last season would be a worse guide: it is one
    quarter, and a few large orders decide it.
    """
    first, last = daily.agg(F.min("invoice_day"), F.max("invoice_day")).first()
    if last is None:
        return daily.select("stock_code", F.lit(0).alias("year"), F.lit(0).cast("bigint").alias("units"), F.lit(0.0).alias("planned_units")).limit(0)
    year = last.year if last >= _season(last.year)[1] else last.year - 1
    plans = None
    for planned in (year, year + 1):
        plan = _plan(daily, planned, first, min(dt.date(planned, *PLANNED_FROM), last + dt.timedelta(1)), planned == year)
        plans = plan if plans is None else plans.unionByName(plan)
    return plans


def _plan(daily: DataFrame, year: int, first: dt.date, cut: dt.date, complete: bool) -> DataFrame:
    day = F.col("invoice_day")
    units = lambda a, b: F.coalesce(F.sum(F.when((day >= F.lit(a)) & (day <= F.lit(b)), F.col("units"))), F.lit(0))
    back = lambda date, days: date - dt.timedelta(days)
    yesterday = back(cut, 1)
    # Growth compares days that both years have data for.
    start = max(back(cut, 365), first + dt.timedelta(365))
    sold = daily.groupBy("stock_code").agg(
        units(*_season(year)).alias("units"),
        units(*_season(year - 1)).alias("season"),
        units(back(cut, SHARE_DAYS), yesterday).alias("own"),
        units(back(cut, 365), yesterday).alias("recent"),
        units(start, yesterday).alias("now"),
        units(back(start, 365), back(yesterday, 365)).alias("before"),
    )
    total = sold.agg(*(F.sum(c).alias(c) for c in ("season", "own", "recent", "now", "before"))).first()
    growth = total.now / total.before if total.before and total.now else 1.0
    days = (_season(year)[1] - _season(year)[0]).days + 1
    expected = growth * (total.season or total.recent * days / 365)
    return sold.select(
        "stock_code",
        F.lit(year).alias("year"),
        (F.col("units") if complete else F.lit(None)).cast("bigint").alias("units"),
        (F.col("own") * F.lit(expected / (total.own or 1))).cast("double").alias("planned_units"),
    )


def stockout_gaps(daily: DataFrame, least_days: int = 7, before: int = 20, sold_on: int = 10) -> DataFrame:
    """Runs of trading days in the season without a product that sold well just before: it was probably out of stock.

    Takes units by ``stock_code`` and ``invoice_day``.  A gap has ``least_days`` trading days or more, begins in the season,
    and follows ``before`` trading days on ``sold_on`` of which the product sold.  ``missed_units`` is what it would have sold at
    the rate of these days.  Trading days are numbered, so gaps are differences of numbers; there is one row for each.
    """
    days = daily.select("invoice_day").distinct().withColumn("number", F.row_number().over(Window.orderBy("invoice_day")))
    of_product = Window.partitionBy("stock_code").orderBy("number")
    recent = of_product.rangeBetween(1 - before, 0)
    last = days.agg(F.max("number").alias("last"))
    numbered = daily.join(days, "invoice_day").select("stock_code", "units", "number")
    gaps = numbered.select(
        "stock_code",
        F.col("number").alias("sold"),
        F.lead("number").over(of_product).alias("next"),
        F.count(F.lit(1)).over(recent).alias("sale_days"),
        F.sum("units").over(recent).alias("recent_units"),
    ).where(F.col("sale_days") >= sold_on)
    end = F.coalesce(F.col("next") - 1, F.lit(last.first()["last"]))
    found = gaps.withColumn("end", end).withColumn("trading_days", F.col("end") - F.col("sold")).where(F.col("trading_days") >= least_days)
    starts = days.select((F.col("number") - 1).alias("sold"), F.col("invoice_day").alias("gap_start"))
    ends = days.select(F.col("number").alias("end"), F.col("invoice_day").alias("gap_end"))
    return found.join(starts, "sold").join(ends, "end").where(F.month("gap_start").between(*SEASON_MONTHS)).select(
        "stock_code", "gap_start", "gap_end", "trading_days", (F.col("trading_days") * F.col("recent_units") / before).cast("double").alias("missed_units")
    )
