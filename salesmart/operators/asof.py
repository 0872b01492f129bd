"""Market answers as of the moment of each selection.

Each dashboard pick is answered with the clean lines that had landed by its
``picked_at``.  The as-of sums are exact and skew-aware:

* lines are read once and totalled per country and minute of ingested_at; only
  minutes that some pick falls in keep the exact times of their lines;
* a running sum over those minutes gives every minute's opening balance;
* only the minutes of picks are revisited: their totals and picks are
  ordered by time and summed, so a pick adds the lines of its own minute landed
  at or before it.

No window over lines spans more than one key and minute, so the home market's
volume never lands in one task, and no pick is paired with every line before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schema import GLOBAL_SENTINEL, MONEY_SUM_TYPE
from salesmart.session import saved

# What a pick asks for: the global view, or the country named by ``key``.
KEY = ["is_global", "key"]


def _minute(time: str) -> Column:
    """The local time's minute.  (`date_trunc` would pass through the session's time zone and its clock changes.)"""
    return F.col(time) - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), F.col(time)))


def _timed_sums(lines: DataFrame, picks: DataFrame) -> DataFrame:
    """lines(country, t, amount, n) summed by country and minute b, and by their time t in minutes that hold picks."""
    picked = picks.select(_minute("picked_at").alias("b")).distinct().withColumn("picked", F.lit(True))
    timed = lines.withColumn("b", _minute("t")).join(picked, "b", "left")
    sums = timed.groupBy("country", "b", F.when(F.col("picked"), F.col("t")).alias("t")).agg(
        F.sum("amount").alias("amount"), F.sum("n").alias("n")
    )
    return saved(sums, "market-sums")


def _as_of_sums(sums: DataFrame, picks: DataFrame) -> DataFrame:
    """sums(*KEY, b, t, amount, n) and picks(pick_id, *KEY, t) -> pick_id, revenue, transactions (sum of n) as of t."""
    bucket = [*KEY, "b"]
    pb = picks.withColumn("b", _minute("t"))
    pick_buckets = pb.select(*bucket).distinct()
    per_bucket = (
        sums.select(*bucket, "amount", "n")
        .unionByName(pick_buckets.select(*bucket, F.lit(None).cast(MONEY_SUM_TYPE).alias("amount"), F.lit(0).cast("bigint").alias("n")))
        .groupBy(*bucket)
        .agg(F.sum("amount").alias("rev"), F.sum("n").alias("n"))
    )
    before = Window.partitionBy(*KEY).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    opening = per_bucket.select(
        *bucket, F.sum("rev").over(before).alias("open_rev"), F.sum("n").over(before).alias("open_n")
    ).join(pick_buckets, bucket, "left_semi")
    touched = sums.where(F.col("t").isNotNull()).join(pick_buckets, bucket, "left_semi")
    events = touched.select(*bucket, "t", "amount", "n", F.lit(None).cast("bigint").alias("pick_id")).unionByName(
        pb.select(*bucket, "t", F.lit(None).cast(MONEY_SUM_TYPE).alias("amount"), F.lit(0).cast("bigint").alias("n"), "pick_id")
    )
    # Lines landed at the very moment of a pick count: lines sort before picks at equal times.
    within = Window.partitionBy(*bucket).orderBy("t", F.col("pick_id").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = events.select(
        *bucket, "pick_id", F.sum("amount").over(within).alias("run_rev"), F.sum("n").over(within).alias("run_n")
    ).where(F.col("pick_id").isNotNull())
    answered = running.join(opening, bucket, "left")
    return answered.select(
        "pick_id",
        (F.coalesce("open_rev", F.lit(0)) + F.coalesce("run_rev", F.lit(0))).cast(MONEY_SUM_TYPE).alias("revenue"),
        (F.coalesce("open_n", F.lit(0)) + F.coalesce("run_n", F.lit(0))).cast("bigint").alias("transactions"),
    )


def daily_totals(clean: DataFrame) -> DataFrame:
    """Clean lines summed by country and landing day: country, day, revenue, transactions."""
    return clean.groupBy("country", F.to_date("ingested_at").alias("day")).agg(
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )


def market_answers(
    picks: DataFrame, clean: DataFrame, sentinel: str = GLOBAL_SENTINEL, earlier: DataFrame | None = None
) -> DataFrame:
    """pick_id, market, is_global, revenue, transactions from clean lines landed by each pick's time.

    ``earlier`` may stand for the lines of whole days before the first pick, by their :func:`daily_totals`.

    ``market`` exactly equal to the sentinel is the global view; any other
    value matches a country exactly and null matches nothing (0 and 0).
    """
    tagged = picks.select(
        "pick_id", "market", "picked_at", F.coalesce(F.col("market") == F.lit(sentinel), F.lit(False)).alias("is_global")
    )
    amount = F.col("amount").cast(MONEY_SUM_TYPE).alias("amount")
    lines = clean.select("country", F.col("ingested_at").alias("t"), amount, F.lit(1).cast("bigint").alias("n"))
    if earlier is not None:
        opening = earlier.select("country", F.col("day").cast("timestamp_ntz"), "revenue", "transactions")
        lines = lines.unionByName(opening.toDF(*lines.columns))
    # Every sum counts for the global view and, where it has a country, for that.
    key = lambda country: F.when(F.col("is_global"), F.lit("")).otherwise(F.col(country)).alias("key")
    views = _timed_sums(lines, tagged).withColumn("is_global", F.explode(F.array(F.lit(True), F.lit(False))))
    sums = views.select("is_global", key("country"), "b", "t", "amount", "n").where(F.col("key").isNotNull())
    asked = tagged.select("pick_id", "is_global", key("market"), F.col("picked_at").alias("t")).where(F.col("key").isNotNull())
    figures = _as_of_sums(sums, asked)
    return tagged.join(figures, "pick_id", "left").select(
        "pick_id",
        "market",
        "is_global",
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
    )
