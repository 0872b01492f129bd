"""Cleaning queries over the raw invoice lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import cleaning as ops
from salesmart.operators.conform import conform_lines
from salesmart.plans.sql import AMOUNT, CLEAN_LINES, INVOICE_TIME, PRICE
from salesmart.sources.tables import invoice_lines, markets, stock_catalog

RAW = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, ingested_at"

REQUIRE_CUSTOMER_SQL = f"SELECT {RAW} FROM invoice_lines WHERE customer_id IS NOT NULL"
EXCLUDE_CANCELLATIONS_SQL = (
    f"SELECT {RAW} FROM invoice_lines WHERE invoice IS NOT NULL AND NOT starts_with(invoice, 'C')"
)
POSITIVE_QUANTITY_SQL = f"SELECT {RAW} FROM invoice_lines WHERE quantity > 0"
LINE_AMOUNT_SQL = f"SELECT invoice, stock_code, quantity, {PRICE} AS price, {AMOUNT} AS amount FROM invoice_lines"
CLEAN_LINES_SQL = f"""
SELECT invoice, stock_code, description, quantity, price, amount, invoice_day, customer_id, country, ingested_at
FROM ({CLEAN_LINES})
"""
INVOICE_DAY_SQL = f"""
SELECT invoice_date, CAST({INVOICE_TIME} AS DATE) AS invoice_day,
       strftime({INVOICE_TIME}, '%Y-%m') AS year_month
FROM (SELECT DISTINCT invoice_date FROM invoice_lines WHERE invoice_date IS NOT NULL)
"""
CLEANING_AUDIT_SQL = """
WITH flags AS (
  SELECT customer_id IS NULL AS m,
         (invoice IS NULL OR starts_with(invoice, 'C')) AS c,
         (quantity IS NULL OR quantity <= 0) AS q
  FROM invoice_lines)
SELECT 'missing_customer' AS rule, count(*) FILTER (WHERE m) AS failing,
       count(*) FILTER (WHERE m AND NOT c AND NOT q) AS only_this FROM flags
UNION ALL SELECT 'cancellation', count(*) FILTER (WHERE c), count(*) FILTER (WHERE c AND NOT m AND NOT q) FROM flags
UNION ALL SELECT 'non_positive_quantity', count(*) FILTER (WHERE q),
       count(*) FILTER (WHERE q AND NOT m AND NOT c) FROM flags
UNION ALL SELECT 'raw', count(*), count(*) FROM flags
UNION ALL SELECT 'clean', count(*) FILTER (WHERE NOT m AND NOT c AND NOT q),
       count(*) FILTER (WHERE NOT m AND NOT c AND NOT q) FROM flags
"""
QUARANTINE_LINES_SQL = f"""
SELECT * FROM (
  SELECT {RAW},
         CASE WHEN invoice IS NULL THEN 'missing_invoice'
              WHEN quantity IS NULL THEN 'missing_quantity'
              WHEN price IS NULL THEN 'missing_price'
              WHEN {INVOICE_TIME} IS NULL THEN 'bad_invoice_date'
              WHEN country IS NULL THEN 'missing_country' END AS reason
  FROM invoice_lines)
WHERE reason IS NOT NULL
"""


def require_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.require_customer(invoice_lines(spark, data_dir))


def exclude_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.exclude_cancellations(invoice_lines(spark, data_dir))


def positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keep_positive_quantity(invoice_lines(spark, data_dir))


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_line_amount(invoice_lines(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_lines(invoice_lines(spark, data_dir))


def invoice_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_days(invoice_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cleaning_audit(invoice_lines(spark, data_dir))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable and unusable lines to tables of their own; returns the unusable ones with the first failing check."""
    _, quarantined = ops.split_quarantine(invoice_lines(spark, data_dir))
    return quarantined


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``yyyy-MM`` key of every distinct invoice_date text."""
    return ops.invoice_days(invoice_lines(spark, data_dir)).select("invoice_date", "year_month")


YEAR_MONTH_SQL = f"""
SELECT invoice_date, strftime({INVOICE_TIME}, '%Y-%m') AS year_month
FROM (SELECT DISTINCT invoice_date FROM invoice_lines WHERE invoice_date IS NOT NULL)
"""


def conformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with the market and the catalog code that its spellings stand for."""
    lines = invoice_lines(spark, data_dir).select(
        "invoice", "stock_code", "description", "quantity", "price", "country", "ingested_at"
    )
    return conform_lines(lines, markets(spark, data_dir), stock_catalog(spark, data_dir))


_KEY = "trim(regexp_replace(lower(nfc_normalize({})), ' +', ' ', 'g'), ' ')"
CONFORMED_LINES_SQL = f"""
WITH texts AS (
  SELECT DISTINCT country, stock_code, description, {_KEY.format("country")} AS country_key,
         {_KEY.format("stock_code")} AS code_key, {_KEY.format("description")} AS text_key
  FROM invoice_lines),
m AS (SELECT country AS name, {_KEY.format("country")} AS key FROM markets),
c AS (SELECT stock_code AS code, {_KEY.format("stock_code")} AS code_key, {_KEY.format("description")} AS text_key
      FROM stock_catalog),
by_country AS (
  SELECT t.country, arg_min(name, (name <> t.country, name)) AS market
  FROM (SELECT DISTINCT country, country_key FROM texts) t JOIN m ON m.key = t.country_key GROUP BY t.country),
by_code AS (
  SELECT t.stock_code, arg_min(code, (code <> t.stock_code, code)) AS code
  FROM (SELECT DISTINCT stock_code, code_key FROM texts) t JOIN c ON c.code_key = t.code_key GROUP BY t.stock_code),
by_text AS (
  SELECT t.description, any_value(code) AS code
  FROM (SELECT DISTINCT description, text_key FROM texts) t JOIN c ON c.text_key = t.text_key
  GROUP BY t.description HAVING count(*) = 1)
SELECT invoice, l.stock_code, l.description, quantity, price, l.country, ingested_at, market,
       coalesce(by_code.code, by_text.code) AS catalog_code,
       CASE WHEN by_code.code IS NOT NULL THEN 'code' WHEN by_text.code IS NOT NULL THEN 'description' END AS matched_by
FROM invoice_lines l LEFT JOIN by_country ON by_country.country = l.country
  LEFT JOIN by_code ON by_code.stock_code = l.stock_code LEFT JOIN by_text ON by_text.description = l.description
"""
