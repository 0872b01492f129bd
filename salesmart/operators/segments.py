"""Customer segments and per-country revenue forecasts.

Segments score each customer's recency, frequency and spend into quintiles.
The quintile cut-offs come from ``percentile_approx`` sketches merged across
tasks (no global sort or single-task window), then every customer is scored
by comparison with them.  Forecasts work on the monthly revenue of each
country, a table bounded by countries x months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schema import MONEY_SUM_TYPE
from salesmart.session import saved

QUINTILES = [0.2, 0.4, 0.6, 0.8]
# Average units per line from which a frequent, high-spending customer counts as wholesale.
WHOLESALE_UNITS_PER_LINE = 12.0


def _score(value: F.Column, cuts: F.Column, higher_is_better: bool = True) -> F.Column:
    """1..5 by how many quintile cut-offs ``value`` exceeds (reversed when lower is better)."""
    above = sum(F.when(value > cuts[i], 1).otherwise(0) for i in range(len(QUINTILES)))
    return (above + 1 if higher_is_better else 5 - above).cast("int")


def customer_segments(clean: DataFrame) -> DataFrame:
    """One row per customer: RFM figures, 1-5 scores and a segment name.

    Segments, first match wins: wholesale (frequent, top spend, bulk lines),
    champions, loyal, new, at_risk, lapsed, occasional_retail.
    """
    totals = clean.groupBy("customer_id").agg(
        F.max("invoice_day").alias("last_day"),
        F.count_distinct("invoice").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    totals = saved(totals, "customers")  # read three times below, in place of the lines
    as_of = totals.select(F.max("last_day")).scalar()
    per = totals.select(
        "customer_id",
        F.datediff(as_of, "last_day").alias("recency_days"),
        "invoices",
        "revenue",
        (F.col("units") / F.col("lines")).alias("units_per_line"),
    )
    cuts = per.select(
        F.struct(
            F.percentile_approx("recency_days", QUINTILES, 10_000).alias("r"),
            F.percentile_approx("invoices", QUINTILES, 10_000).alias("f"),
            F.percentile_approx(F.col("revenue").cast("double"), QUINTILES, 10_000).alias("m"),
        )
    ).scalar()
    scored = per.select(
        "*",
        _score(F.col("recency_days"), cuts["r"], higher_is_better=False).alias("r_score"),
        _score(F.col("invoices"), cuts["f"]).alias("f_score"),
        _score(F.col("revenue").cast("double"), cuts["m"]).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((m == 5) & (f >= 4) & (F.col("units_per_line") >= WHOLESALE_UNITS_PER_LINE), "wholesale")
        .when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((f >= 4) & (r >= 3), "loyal")
        .when((r == 5) & (f <= 2), "new")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r <= 2) & (f <= 2), "lapsed")
        .otherwise("occasional_retail")
    )
    return scored.withColumn("segment", segment)


def _month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def revenue_forecast(clean: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue per country for the ``horizon`` months after the last complete month of data.

    Seasonal naive with growth: the same month a year earlier times the
    country's last-12-months over previous-12-months revenue ratio (clipped to
    0.5..2).  Countries with less than 13 months of history fall back to the
    mean of their last three months.  Months without sales count as 0; a final
    month that the data covers only partly is left out of the history, except
    for countries that have no other.
    """
    dated = clean.where(F.col("invoice_day").isNotNull())
    monthly = saved(
        dated.groupBy("country", _month_index(F.col("invoice_day")).alias("m")).agg(
            F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"), F.max("invoice_day").alias("last_day")
        ),
        "country-months",
    )
    last_day = monthly.select(F.max("last_day")).scalar()
    # The last complete month: the month of last_day if it ends there, else the month before.
    end_idx = F.when(last_day == F.last_day(last_day), _month_index(last_day)).otherwise(_month_index(last_day) - 1)
    # Where all sales fall in the unfinished month, that month stands for the last complete one.
    only_unfinished = F.min("m").over(Window.partitionBy("country")) > end_idx
    monthly = monthly.withColumn("m", F.when(only_unfinished, end_idx).otherwise(F.col("m"))).where(F.col("m") <= end_idx)
    first = monthly.groupBy("country").agg(F.min("m").alias("first_m"))
    grid = first.select("country", "first_m", F.explode(F.sequence("first_m", end_idx)).alias("m"))
    # Lines without a country have a forecast of their own, so countries are matched null-safely.
    same = F.col("g.country").eqNullSafe(F.col("s.country"))
    history = grid.alias("g").join(monthly.alias("s"), same & (F.col("g.m") == F.col("s.m")), "left").select(
        "g.country", "first_m", "g.m", F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue")
    )
    w = Window.partitionBy("country").orderBy("m")
    stats = history.select(
        "country",
        "m",
        "revenue",
        (F.col("m") - F.col("first_m") + 1).alias("months_seen"),
        F.sum("revenue").over(w.rowsBetween(-11, 0)).alias("last12"),
        F.sum("revenue").over(w.rowsBetween(-23, -12)).alias("prev12"),
        F.avg("revenue").over(w.rowsBetween(-2, 0)).alias("last3"),
    )
    at_end = stats.where(F.col("m") == end_idx).select(
        "country",
        "months_seen",
        "last3",
        F.when((F.col("months_seen") >= 24) & (F.col("prev12") > 0), F.col("last12") / F.col("prev12"))
        .otherwise(F.lit(1.0))
        .alias("growth"),
    )
    ahead = at_end.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).withColumn(
        "target", end_idx + F.col("h")
    )
    same_month = history.select("country", (F.col("m") + 12).alias("target"), F.col("revenue").alias("seasonal"))
    joined = (
        ahead.alias("g")
        .join(same_month.alias("s"), same & (F.col("g.target") == F.col("s.target")), "left")
        .select("g.*", "seasonal")
    )
    growth = F.least(F.greatest(F.col("growth"), F.lit(0.5)), F.lit(2.0))
    seasonal_ok = (F.col("months_seen") >= 13) & F.col("seasonal").isNotNull()
    forecast = F.when(seasonal_ok, F.col("seasonal") * growth).otherwise(F.col("last3"))
    target_date = F.make_date((F.col("target") / 12).cast("int"), (F.col("target") % 12 + 1).cast("int"), F.lit(1))
    return joined.select(
        "country",
        F.date_format(target_date, "yyyy-MM").alias("year_month"),
        F.col("h").alias("months_ahead"),
        F.round(forecast, 3).alias("forecast_revenue"),
        F.when(seasonal_ok, F.lit("seasonal_growth")).otherwise(F.lit("recent_mean")).alias("method"),
    )
