"""Clean lines in a store divided by invoice month, which rewrites no more than the months that new lines belong to.

A batch writes, for each month that it has lines of, that month's lines old and new to a folder of its own.  Last it
writes its log entries, one for each of these months, which make the folders the current ones.  A batch that stops before
that is applied again from the start; one that is in the log is passed over.

Customers who stopped buying can be forgotten: the store is copied to a new folder without their numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month
from salesmart.operators.cleaning import clean_lines
from salesmart.plans.sql import INVOICE_TIME, IS_CLEAN, PRICE, with_clean
from salesmart.schema import MONEY_SUM_TYPE, RAW_COLUMNS
from salesmart.session import fresh_dir, saved, write_divided
from salesmart.sources.csv import is_missing_path
from salesmart.sources.tables import invoice_lines

LOG_SCHEMA = "batch string, version int, year_month string, holds_lines boolean"
FORGOTTEN = "forgotten"
FORGET_AFTER_DAYS = 365


def landing_month() -> Column:
    """yyyy-MM of ingested_at: the batch that a line belongs to."""
    return year_month("ingested_at")


class MonthlyLineStore:
    """Clean lines below ``root``, divided by ``year_month``; lines without an invoice date have a division of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> list:
        """One entry for each batch and month; a batch without clean lines has one that holds no lines."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/applied").collect()
        except Exception as error:
            if is_missing_path(error):
                return []
            raise

    def folders(self, log: list | None = None) -> dict[str | None, str]:
        """Where the current lines of each month are."""
        current: dict[str | None, int] = {}
        for entry in self.log() if log is None else log:
            if entry.holds_lines:
                current[entry.year_month] = max(entry.version, current.get(entry.year_month, 0))
        name = lambda month: "__HIVE_DEFAULT_PARTITION__" if month is None else month
        return {month: f"{self.root}/lines/version={version}/year_month={name(month)}" for month, version in current.items()}

    def apply(self, batch: str, clean: DataFrame) -> bool:
        """Add a batch of clean lines; False if it was applied before."""
        log = self.log()
        if batch in {entry.batch for entry in log}:
            return False
        version = max((entry.version for entry in log), default=0) + 1
        lines = clean.withColumn("year_month", year_month("invoice_day"))
        months = [row.year_month for row in lines.select("year_month").distinct().collect()]
        current = self.folders(log)
        stored = [current[month] for month in months if month in current]
        if stored:
            lines = lines.unionByName(self._read(stored, lines.schema))
        if months:
            write_divided(lines, "year_month", f"{self.root}/lines/version={version}", len(months))
        self._record([(batch, version, month, True) for month in months] or [(batch, version, None, False)])
        return True

    def _record(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/applied")

    def _read(self, folders: list[str], schema) -> DataFrame:
        month = F.regexp_extract(F.col("_metadata.file_path"), "year_month=([0-9]{4}-[0-9]{2})/", 1)
        own = [field for field in schema.fields if field.name != "year_month"]
        stored = self.spark.read.schema(type(schema)(own)).parquet(*folders)
        return stored.select("*", F.when(month != "", month).alias("year_month"))

    def lines(self, months: list[str | None] | None = None) -> DataFrame:
        """The clean lines of all months, or of some; only these months' files are read."""
        empty = self.spark.createDataFrame([], LINE_SCHEMA)
        folders = [folder for month, folder in self.folders().items() if months is None or month in months]
        return self._read(folders, empty.schema) if folders else empty

    def forget_inactive(self, root: str, days: int = FORGET_AFTER_DAYS) -> MonthlyLineStore:
        """Copy the store to the new folder ``root``, where customers who stopped buying are all called ``forgotten``.

        These are the customers whose latest invoice day lies more than ``days`` days before the latest of all; on their
        undated lines they are forgotten too.  Customers without any invoice day keep their number.  No other value
        changes, so neither does any report by country, product or month.

        The log is written last and names the same batches, so the copy takes the place of this store.  A copy that
        stopped halfway has no log and counts as empty; start again with another folder.  This store's own folder is left
        as it is: it still holds the numbers, and its owner deletes it once the copy is in use.
        """
        lines = self.lines()
        last = lines.groupBy("customer_id").agg(F.max("invoice_day").alias("last_day"))
        latest = last.agg(F.max("last_day")).first()[0]
        gone = last.where(F.date_diff(F.lit(latest), "last_day") > days).select("customer_id", F.lit(FORGOTTEN).alias("name"))
        # Stored first: joined straight from the grouping, all lines of a customer would have to go to one task.
        gone = saved(gone, "inactive-customers")
        named = lines.join(gone, "customer_id", "left").withColumn("customer_id", F.coalesce("name", "customer_id")).drop("name")
        copy, log = MonthlyLineStore(self.spark, root), self.log()
        if any(entry.holds_lines for entry in log):
            _by_month(named).parquet(f"{copy.root}/lines/version=1")
        if log:
            copy._record([(entry.batch, 1, entry.year_month, entry.holds_lines) for entry in log])
        return copy

    def summary(self) -> DataFrame:
        """For each month its clean lines, their revenue, and the number of batches that had lines of it."""
        batches = [(entry.year_month, 1) for entry in self.log() if entry.holds_lines]
        counted = self.spark.createDataFrame(batches, "year_month string, batches bigint").groupBy("year_month").agg(F.sum("batches").alias("batches"))
        totals = self.lines().groupBy("year_month").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue")
        )
        same = totals["year_month"].eqNullSafe(counted["year_month"])
        return totals.join(counted, same).select(totals["year_month"], "lines", "revenue", "batches")


# invoice_date, the text that invoice_day was read from, is null where the lines were stored without it.
LINE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity int, price decimal(18,3), amount decimal(29,3), "
    "invoice_day date, customer_id string, country string, ingested_at timestamp_ntz, invoice_date string, year_month string"
)


def _by_month(lines: DataFrame) -> DataFrameWriter:
    """Writes lines to a folder for each month.  Spark divides large months among tasks and lets small ones share one."""
    return lines.hint("rebalance", F.col("year_month")).write.partitionBy("year_month")


def monthly_line_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new store with a data folder's lines, one landing month after the other; returns a row for each month."""
    store = MonthlyLineStore(spark, fresh_dir(spark, "line-store"))
    # The lines are read once, and stored so that each batch reads its own part only.
    landed, folder = clean_lines(invoice_lines(spark, data_dir)).withColumn("batch", landing_month()), fresh_dir(spark, "landed-lines")
    months = sorted(row.batch for row in landed.select("batch").distinct().collect())
    write_divided(landed, "batch", folder, len(months))
    landed = spark.read.schema(landed.schema).parquet(folder)
    for month in months:
        store.apply(month, landed.where(F.col("batch") == month).drop("batch"))
    return store.summary()


def forget_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a data folder's clean lines, then forget who has not bought for a year; returns the lines stored afterwards."""
    store = MonthlyLineStore(spark, fresh_dir(spark, "line-store"))
    store.apply("all", clean_lines(invoice_lines(spark, data_dir), with_text=True))
    return store.forget_inactive(fresh_dir(spark, "line-store")).lines().select(*RAW_COLUMNS)


MONTHLY_LINE_STORE_SQL = with_clean(
    """
SELECT year_month, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue,
       count(DISTINCT strftime(ingested_at, '%Y-%m')) AS batches
FROM clean GROUP BY year_month
"""
)
FORGET_INACTIVE_CUSTOMERS_SQL = f"""
WITH sales AS (SELECT *, CAST({INVOICE_TIME} AS DATE) AS invoice_day FROM invoice_lines WHERE {IS_CLEAN}),
last AS (SELECT customer_id, max(invoice_day) AS last_day FROM sales GROUP BY customer_id)
SELECT invoice, stock_code, description, quantity, invoice_date, {PRICE} AS price,
       CASE WHEN (SELECT max(last_day) FROM last) - last_day > 365 THEN 'forgotten' ELSE customer_id END AS customer_id,
       country, ingested_at
FROM sales JOIN last USING (customer_id)
"""
