"""Stored reports and customer profiles refreshed by landing-day batches.

A store is a folder of versions.  Applying batches writes version n+1 -- the
merged tables -- into folders of its own and, last, an ``applied`` log entry
listing the landing days it covers.  A version without its log entry is
ignored and is rewritten by the next apply, so a stop at any point loses
nothing and applies nothing twice; a day already in the log is skipped, so
re-applying a batch changes nothing.

Lines are first summed to one row per landing day and key (*changes*).  All
merging then works on changes and stored tables, both much smaller than the
lines.  Top products are re-ranked only for the countries a batch touched.

One call can apply many landing days.  It takes them in order all the same:
beside each table, ``<table>_days`` keeps the rows that each day changed, as
they stood after that day, so the table can be read as of every landing day.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month
from salesmart.operators import reports as rp
from salesmart.operators.cleaning import clean_lines
from salesmart.plans.reports import COUNTRY_TOTALS
from salesmart.plans.sql import with_clean
from salesmart.schema import MONEY_SUM_TYPE, TOP_PRODUCTS_K
from salesmart.session import fresh_dir, saved
from salesmart.sources.csv import is_missing_path
from salesmart.sources.tables import invoice_lines

STATS_SCHEMA = "country string, revenue decimal(38,3), transactions bigint"
TREND_SCHEMA = "year_month string, revenue decimal(38,3)"
UNITS_SCHEMA = "country string, description string, units bigint, lines bigint"
TOP_SCHEMA = "country string, description string, units bigint, rank int"
APPLIED_SCHEMA = "landing_day date"
PROFILE_SCHEMA = (
    "customer_id string, first_day date, last_day date, invoices bigint, lines bigint, revenue decimal(38,3)"
)
PAIRS_SCHEMA = "landing_day date, customer_id string, invoice string"


def landing_day() -> F.Column:
    """Calendar date of ingested_at: the batch a line belongs to."""
    return F.to_date("ingested_at")


class _VersionedStore:
    """Versions of named tables under ``root`` plus the log of applied landing days."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema + ", version int").parquet(f"{self.root}/{name}")
        except Exception as error:
            if is_missing_path(error):
                return None
            raise

    def applied(self) -> DataFrame | None:
        return self._read("applied", APPLIED_SCHEMA)

    def state(self) -> tuple[int, set]:
        """Latest complete version (0 for an empty store) and the landing days applied so far."""
        log = self.applied()
        if log is None:
            return 0, set()
        rows = log.collect()
        return max((r.version for r in rows), default=0), {r.landing_day for r in rows}

    def version(self) -> int:
        return self.state()[0]

    def table(self, name: str, schema: str, version: int) -> DataFrame:
        df = self._read(name, schema)
        if df is None or version == 0:
            return self.spark.createDataFrame([], schema)
        return df.where(F.col("version") == version).drop("version")

    def write(self, name: str, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/version={version}")

    def as_of(self, name: str, schema: str, key: str, day) -> DataFrame:
        """A table as it stood once the landing days up to ``day`` were applied.

        Batches count in the order in which they were applied: by version, then by day.
        """
        batch, log = F.struct("version", "landing_day"), self.applied()
        last = None if log is None else log.where(F.col("landing_day") <= F.lit(day)).agg(F.max(batch)).first()[0]
        if last is None:
            return self.spark.createDataFrame([], schema)
        rows = self._read(f"{name}_days", f"landing_day date, {schema}").where(
            (F.col("version") < last.version) | ((F.col("version") == last.version) & (F.col("landing_day") <= F.lit(last.landing_day)))
        )
        latest = F.rank().over(Window.partitionBy(key).orderBy(F.desc("version"), F.desc("landing_day")))
        return rows.withColumn("latest", latest).where(F.col("latest") == 1).drop("latest", "landing_day", "version")

    def add(self, name: str, schema: str, key: str, by_day: DataFrame, current: int, new: int, combine: dict[str, Callable]) -> None:
        """Merge figures of single landing days (one row per day and ``key``) into a stored table.

        ``combine`` names the aggregate function by which each figure is carried on.
        """
        stored = self.table(name, schema, current)
        kinds = {c: stored.schema[c].dataType for c in combine}
        rows = stored.withColumn("landing_day", F.lit(None).cast("date")).unionByName(by_day)
        so_far = Window.partitionBy(key).orderBy(F.asc_nulls_first("landing_day"))
        running = [f(c).over(so_far).cast(kinds[c]).alias(c) for c, f in combine.items()]
        self.write(f"{name}_days", rows.select("landing_day", key, *running).where(F.col("landing_day").isNotNull()), new)
        self.write(name, rows.groupBy(key).agg(*(f(c).cast(kinds[c]).alias(c) for c, f in combine.items())), new)

    def apply(self, lines: DataFrame, days: list | None = None, **options) -> int:
        """Merge the lines of every landing day not applied yet (optionally only ``days``); returns the version."""
        picked = lines if days is None else lines.where(landing_day().isin(days))
        return self.apply_changes(saved(self.changes(picked), "changes"), days, **options)

    def apply_changes(self, changes: DataFrame, days: list | None = None, **options) -> int:
        """Like :meth:`apply`, from stored changes."""
        if days is None:
            days = landing_days(changes)
        current, done = self.state()
        pending = sorted(d for d in days if d not in done)
        if not pending:
            return current
        self.merge(changes.where(F.col("landing_day").isin(pending)), current, current + 1, **options)
        self.log(pending, current + 1)
        return current + 1

    def log(self, days: list, version: int) -> None:
        self.write("applied", self.spark.createDataFrame([(d,) for d in days], APPLIED_SCHEMA), version)


def landing_days(changes: DataFrame) -> list:
    """The landing days in order: one value per calendar day."""
    return sorted(r[0] for r in changes.where(F.col("landing_day").isNotNull()).select("landing_day").distinct().collect())


def _total(column: str, kind=MONEY_SUM_TYPE) -> F.Column:
    return F.sum(column).cast(kind).alias(column)


class ReportStore(_VersionedStore):
    """The three reports, each a stored table, kept up to date by merging landing-day batches."""

    @staticmethod
    def changes(lines: DataFrame) -> DataFrame:
        """Clean lines summed by landing day, country, product and month."""
        return (
            clean_lines(lines)
            .groupBy(landing_day().alias("landing_day"), "country", "description", year_month("invoice_day").alias("year_month"))
            .agg(
                F.sum("quantity").alias("units"),
                _total("amount").alias("revenue"),
                F.count(F.lit(1)).alias("lines"),
            )
        )

    def merge(self, changes: DataFrame, current: int, new: int, k: int = TOP_PRODUCTS_K) -> None:
        countries = changes.groupBy("landing_day", "country").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("transactions"))
        self.add("country_stats", STATS_SCHEMA, "country", countries, current, new, {"revenue": F.sum, "transactions": F.sum})
        months = changes.groupBy("landing_day", "year_month").agg(F.sum("revenue").alias("revenue"))
        self.add("sales_trend", TREND_SCHEMA, "year_month", months, current, new, {"revenue": F.sum})
        old_units, old_top = self.table("units", UNITS_SCHEMA, current), self.table("top_products", TOP_SCHEMA, current)
        self.write("units", rp.units_by_product(old_units.unionByName(rp.units_by_product(changes))), new)
        self.write("top_products_days", self._daily_top(changes, old_units, old_top, k), new)
        # A country that the batch touched has its new products under the last of its days; the others keep theirs.
        days = self.table("top_products_days", f"landing_day date, {TOP_SCHEMA}", new)
        last = F.rank().over(Window.partitionBy("country").orderBy(F.desc("landing_day")))
        reranked = days.withColumn("last", last).where(F.col("last") == 1).drop("last", "landing_day")
        changed = changes.select(F.col("country").alias("changed")).distinct()
        untouched = old_top.join(changed, old_top["country"].eqNullSafe(changed["changed"]), "left_anti")
        self.write("top_products", untouched.unionByName(reranked), new)

    @staticmethod
    def _daily_top(changes: DataFrame, old_units: DataFrame, old_top: DataFrame, k: int) -> DataFrame:
        """The top ``k`` products of each country after each landing day that changed it.

        Units of clean lines only grow.  So a product can enter only if its units after the last day reach those that
        the country's kth product had before the first.
        """
        daily = changes.groupBy("landing_day", "country", "description").agg(F.sum("units").alias("units"))
        rows = old_units.select(F.lit(None).cast("date").alias("landing_day"), "country", "description", "units").unionByName(daily)
        products = rows.groupBy("country", "description").agg(
            F.sum("units").alias("total"), F.collect_list(F.struct("landing_day", "units")).alias("steps")
        )
        floors = old_top.where(F.col("rank") == k).select("country", F.col("units").alias("floor"), F.lit(None).cast("date").alias("landing_day"))
        days = changes.select("country", F.lit(None).cast("bigint").alias("floor"), "landing_day").unionByName(floors)
        days = days.groupBy(F.col("country").alias("changed")).agg(F.max("floor").alias("floor"), F.collect_set("landing_day").alias("days"))
        able = products["country"].eqNullSafe(days["changed"]) & (F.col("total") >= F.coalesce("floor", F.lit(0)))
        then = products.join(days, able).select("country", "description", "steps", F.explode("days").alias("day"))
        then = then.withColumn("steps", F.filter("steps", lambda s: s.landing_day.isNull() | (s.landing_day <= F.col("day"))))
        units = F.aggregate("steps", F.lit(0).cast("bigint"), lambda sum, s: sum + s.units)
        sold = then.where(F.size("steps") > 0).select(F.col("day").alias("landing_day"), "country", "description", units.alias("units"))
        rank = F.row_number().over(Window.partitionBy("country", "landing_day").orderBy(*rp.product_order()))
        return sold.withColumn("rank", rank).where(F.col("rank") <= F.lit(k))

    def country_stats(self, day=None) -> DataFrame:
        """Revenue and lines per country: now, or once the landing days up to ``day`` were applied."""
        return self._report("country_stats", STATS_SCHEMA, "country", day)

    def sales_trend(self, day=None) -> DataFrame:
        return self._report("sales_trend", TREND_SCHEMA, "year_month", day)

    def top_products(self, day=None) -> DataFrame:
        return self._report("top_products", TOP_SCHEMA, "country", day)

    def _report(self, name: str, schema: str, key: str, day) -> DataFrame:
        return self.table(name, schema, self.version()) if day is None else self.as_of(name, schema, key, day)


class ProfileStore(_VersionedStore):
    """One profile row per customer, upserted from landing-day batches of clean lines."""

    @staticmethod
    def changes(lines: DataFrame) -> DataFrame:
        """Clean lines summed by landing day, customer and invoice."""
        return (
            clean_lines(lines)
            .groupBy(landing_day().alias("landing_day"), "customer_id", "invoice")
            .agg(
                F.min("invoice_day").alias("first_day"),
                F.max("invoice_day").alias("last_day"),
                F.count(F.lit(1)).alias("lines"),
                _total("amount").alias("revenue"),
            )
        )

    def merge(self, changes: DataFrame, current: int, new: int) -> None:
        # An invoice can land on several days; it counts on the first, and the pairs kept here keep it from counting again.
        pairs = changes.groupBy("customer_id", "invoice").agg(F.min("landing_day").alias("landing_day"))
        seen = self._read("pairs", PAIRS_SCHEMA)
        if seen is not None:
            pairs = pairs.join(seen.where(F.col("version") <= current), ["customer_id", "invoice"], "left_anti")
        self.write("pairs", pairs, new)
        counted = self.table("pairs", PAIRS_SCHEMA, new).select("landing_day", "customer_id", F.lit(1).cast("bigint").alias("invoices"))
        combine = {"first_day": F.min, "last_day": F.max, "invoices": F.sum, "lines": F.sum, "revenue": F.sum}
        by_day = (
            changes.drop("invoice")
            .unionByName(counted, allowMissingColumns=True)
            .groupBy("landing_day", "customer_id")
            .agg(*(F.coalesce(f(c), F.lit(0)).alias(c) if c == "invoices" else f(c).alias(c) for c, f in combine.items()))
        )
        self.add("profiles", PROFILE_SCHEMA, "customer_id", by_day, current, new, combine)

    def profiles(self, day=None) -> DataFrame:
        """Every customer's profile: now, or once the landing days up to ``day`` were applied."""
        if day is not None:
            return self.as_of("profiles", PROFILE_SCHEMA, "customer_id", day)
        return self.table("profiles", PROFILE_SCHEMA, self.version())


def _replay(store: _VersionedStore, lines: DataFrame) -> None:
    """Apply a table's landing days in order, the days of one calendar quarter per call.

    The lines are read once, for their changes.  These are stored in the order
    of landing days, so each call reads only the part that holds its own.
    """
    changes = store.changes(lines)
    keys = [c for c in ("landing_day", "country", "description", "customer_id") if c in changes.columns]
    changes = saved(changes.repartitionByRange(*keys).sortWithinPartitions("landing_day"), "changes")
    for _, days in groupby(landing_days(changes), key=lambda d: (d.year, (d.month - 1) // 3)):
        store.apply_changes(changes, list(days))


def incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new report store batch by batch over a data folder's lines; returns its country stats."""
    store = ReportStore(spark, fresh_dir(spark, "report-store"))
    _replay(store, invoice_lines(spark, data_dir))
    return store.country_stats()


def customer_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer profiles batch by batch over a data folder's lines; returns the final profiles."""
    store = ProfileStore(spark, fresh_dir(spark, "profile-store"))
    _replay(store, invoice_lines(spark, data_dir))
    return store.profiles()


INCREMENTAL_REPORTS_SQL = with_clean(COUNTRY_TOTALS)
CUSTOMER_PROFILE_UPSERT_SQL = with_clean(
    """
SELECT customer_id, min(invoice_day) AS first_day, max(invoice_day) AS last_day, count(DISTINCT invoice) AS invoices,
       count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue
FROM clean GROUP BY customer_id
"""
)
