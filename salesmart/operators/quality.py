"""Data-quality checks on raw lines: duplicates, unknown countries, late landings, feed volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_time
from salesmart.functions.rules import is_clean
from salesmart.schema import CANCEL_PREFIX, LATE_AFTER_HOURS, LINE_IDENTITY
from salesmart.session import saved


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines (all columns but ingested_at, nulls equal) occurring two or more times.

    Lines are first counted by a hash, which is all that is exchanged of most of
    them.  Only lines whose hash occurs twice or more are compared in full.

    The distinct count of landing times plans as a two-level aggregation:
    first by (line, ingested_at), then by line, each combining map-side before
    its shuffle.  Copies of one line -- even a line copied into a large share
    of all rows -- reach the final task as one partial row per task.
    """
    hashed = lines.withColumn("line_hash", F.xxhash64(*LINE_IDENTITY))
    repeated = hashed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    suspects = hashed.join(saved(repeated.select("line_hash"), "repeated-hashes"), "line_hash", "left_semi")
    per = suspects.groupBy(*LINE_IDENTITY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("ingested_at").alias("landings"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per.where(F.col("copies") >= 2)


def unknown_countries(lines: DataFrame, market_list: DataFrame) -> DataFrame:
    """Country values missing from the market list (exact text; null is one row), with volume."""
    unknown = lines.join(market_list.select("country"), "country", "left_anti")
    return unknown.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers")
    )


def is_late(hours: int = LATE_AFTER_HOURS) -> F.Column:
    """Landed more than ``hours`` after the invoice time (null invoice time is never late)."""
    limit = F.col("invoice_time") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return F.coalesce(F.col("ingested_at") > limit, F.lit(False))


def late_lines(lines: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Invoices (text and time) with at least one line landing more than ``hours`` late."""
    timed = lines.where(F.col("invoice").isNotNull() & F.col("invoice_date").isNotNull()).select(
        "invoice", invoice_time("invoice_date").alias("invoice_time"), "ingested_at"
    )
    # Local times are subtracted as they are; a difference of timestamps would count a change of the clocks.
    delay = F.col("ingested_at") - F.col("invoice_time")
    part = lambda unit: F.extract(F.lit(unit), delay).cast("double")
    delay_h = part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600
    per = timed.groupBy("invoice", "invoice_time").agg(
        F.count_if(is_late(hours)).alias("late_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.max(delay_h).alias("max_delay_hours"),
    )
    return per.where(F.col("late_rows") > 0)


def landing_volume(lines: DataFrame, hours: int = LATE_AFTER_HOURS, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Rows landed per hour of ingested_at, with clean and late counts.

    A line whose invoice_date can't be read counts as landed but never as late, so it doesn't stop the monitor.
    """
    tagged = lines.select(
        "ingested_at",
        is_clean(prefix).alias("clean"),
        invoice_time("invoice_date", strict=False).alias("invoice_time"),
    )
    return (
        tagged.groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("clean").alias("clean_rows"),
            F.count_if(is_late(hours)).alias("late_rows"),
        )
    )
