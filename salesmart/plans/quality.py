"""Data-quality queries on the raw lines of a data folder."""

from __future__ import annotations

from salesmart.operators import quality as qa
from salesmart.plans.sql import INVOICE_TIME, IS_CLEAN
from salesmart.sources.tables import invoice_lines, markets


def duplicate_lines(spark, data_dir):
    return qa.duplicate_lines(invoice_lines(spark, data_dir))


def unknown_countries(spark, data_dir):
    return qa.unknown_countries(invoice_lines(spark, data_dir), markets(spark, data_dir))


def late_lines(spark, data_dir):
    return qa.late_lines(invoice_lines(spark, data_dir))


IDENTITY = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
DUPLICATE_LINES_SQL = f"""
SELECT {IDENTITY}, count(*) AS copies, count(DISTINCT ingested_at) AS landings,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2
"""
UNKNOWN_COUNTRIES_SQL = """
SELECT country, count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM invoice_lines l WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE m.country = l.country)
GROUP BY country
"""
LATE_LINES_SQL = f"""
WITH t AS (SELECT invoice, {INVOICE_TIME} AS invoice_time, ingested_at FROM invoice_lines
           WHERE invoice IS NOT NULL AND invoice_date IS NOT NULL)
SELECT invoice, invoice_time, count(*) FILTER (WHERE ingested_at > invoice_time + INTERVAL 48 HOUR) AS late_rows,
       count(*) AS rows, max(epoch_us(ingested_at) - epoch_us(invoice_time)) / 3.6e9 AS max_delay_hours
FROM t GROUP BY invoice, invoice_time
HAVING count(*) FILTER (WHERE ingested_at > invoice_time + INTERVAL 48 HOUR) > 0
"""
LANDING_VOLUME_HOURLY_SQL = f"""
SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE {IS_CLEAN}) AS clean_rows,
       count(*) FILTER (WHERE ingested_at > {INVOICE_TIME} + INTERVAL 48 HOUR) AS late_rows
FROM invoice_lines GROUP BY 1
"""
