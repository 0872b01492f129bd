"""The three reports and their building blocks over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import markets as mk
from salesmart.operators import reports as rp
from salesmart.operators.cleaning import clean_lines
from salesmart.plans.sql import with_clean
from salesmart.schema import TOP_PRODUCTS_K
from salesmart.sources.tables import invoice_lines

COUNTRY_TOTALS = """
SELECT country, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(*) AS transactions
FROM clean GROUP BY country
"""
COUNTRY_STATS_SQL = with_clean(
    f"""
SELECT country, revenue, transactions,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS position
FROM ({COUNTRY_TOTALS})
"""
)
UNITS_BY_PRODUCT_SQL = with_clean(
    """
SELECT country, description, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM clean GROUP BY country, description
"""
)
PRODUCT_RANK_SQL = with_clean(
    """
SELECT country, description, units,
       CAST(row_number() OVER (PARTITION BY country ORDER BY units DESC, description ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT country, description, CAST(sum(quantity) AS BIGINT) AS units FROM clean GROUP BY country, description)
"""
)
TOP_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCT_RANK_SQL}) WHERE rank <= {TOP_PRODUCTS_K}"
SALES_TREND_SQL = with_clean(
    "SELECT year_month, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue FROM clean GROUP BY year_month"
)


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.measures(clean_lines(invoice_lines(spark, data_dir)))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: revenue and line count per country, largest revenue first."""
    return rp.country_stats(_measures(spark, data_dir)).sortWithinPartitions("position")


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.country_totals(_measures(spark, data_dir)).select("country", "revenue")


def lines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.country_totals(_measures(spark, data_dir)).select("country", "transactions")


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.units_by_product(_measures(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.product_rank(rp.units_by_product(_measures(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: each country's five best-selling products."""
    return rp.top_products(_measures(spark, data_dir), TOP_PRODUCTS_K)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: revenue per calendar month over all countries, oldest first."""
    clean = clean_lines(invoice_lines(spark, data_dir), with_text=True)
    return rp.sales_trend_by_text(clean).coalesce(1).sortWithinPartitions(F.asc_nulls_last("year_month"))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month over all countries (unordered)."""
    return rp.sales_trend(_measures(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals over all clean lines in one global aggregate; one row even for empty input."""
    return mk.global_totals(_measures(spark, data_dir).withColumnRenamed("lines", "transactions"))


GLOBAL_TOTALS_SQL = with_clean(
    """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,3)) AS revenue, count(*) AS transactions FROM clean
"""
)
REVENUE_BY_COUNTRY_SQL = with_clean(
    "SELECT country, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue FROM clean GROUP BY country"
)
LINES_BY_COUNTRY_SQL = with_clean("SELECT country, count(*) AS transactions FROM clean GROUP BY country")
REVENUE_BY_MONTH_SQL = SALES_TREND_SQL
