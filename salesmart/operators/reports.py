"""The three published reports and the aggregates behind them.

Every report is an aggregate over clean lines.  The functions accept a
*measures* relation -- any grain of (country, description, year_month) with
``units``, ``revenue`` and ``lines`` -- so the same code serves a direct pass
over clean lines and sums of them, such as the batch job's
(:func:`report_rollups`) or the changes of a landing day.

Skew: one country holds most lines.  Sums and counts aggregate partially in
each task before the shuffle, and the per-country top-k runs as a
``WindowGroupLimit`` on both sides of the shuffle, so no task receives more
than k rows per country and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_day, year_month
from salesmart.schema import MONEY_SUM_TYPE, TOP_PRODUCTS_K


def measures(clean: DataFrame) -> DataFrame:
    """Clean lines as (country, description, year_month, units, revenue, lines)."""
    return clean.select(
        "country",
        "description",
        year_month("invoice_day").alias("year_month"),
        F.col("quantity").cast("bigint").alias("units"),
        F.col("amount").alias("revenue"),
        F.lit(1).cast("bigint").alias("lines"),
    )


# grouping_id() of the grouping sets over (country, description, invoice_date): the product set and the text set.
BY_PRODUCT, BY_TEXT = 0b001, 0b110


def _text_measures(clean: DataFrame) -> DataFrame:
    """Like :func:`measures`, keyed by the raw invoice_date text instead of the month."""
    return clean.select(
        "country",
        "description",
        "invoice_date",
        F.col("quantity").cast("bigint").alias("units"),
        F.col("amount").alias("revenue"),
        F.lit(1).cast("bigint").alias("lines"),
    )


def _months_from_texts(per_text: DataFrame) -> DataFrame:
    """Roll per-invoice_date-text sums up to months, parsing each distinct text once."""
    return (
        per_text.select(year_month(invoice_day("invoice_date")).alias("year_month"), "revenue", "lines")
        .groupBy("year_month")
        .agg(F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"), F.sum("lines").alias("lines"))
    )


def report_rollups(clean_with_text: DataFrame) -> DataFrame:
    """Both groupings the reports need, from one scan: (country, description) and (invoice_date text).

    Takes clean lines carrying the raw ``invoice_date`` text.  ``GROUPING
    SETS`` expands each line once per set before the partial aggregation, so
    each set is shuffled only after map-side combining.  ``level`` tells the
    sets apart.  Write the result before taking :func:`by_product` and
    :func:`by_month` from it: a filter on ``level`` would otherwise be pushed
    into a copy of the aggregate for each of them, with a scan of its own.
    """
    return (
        _text_measures(clean_with_text)
        .groupingSets([["country", "description"], ["invoice_date"]], "country", "description", "invoice_date")
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
            F.sum("lines").alias("lines"),
            F.grouping_id().alias("level"),
        )
    )


def sales_trend_by_text(clean_with_text: DataFrame) -> DataFrame:
    """Report 3 from clean lines carrying the invoice_date text: sum per text first, then per month."""
    per_text = clean_with_text.groupBy("invoice_date").agg(
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    return _months_from_texts(per_text).select("year_month", "revenue")


def by_product(rollups: DataFrame) -> DataFrame:
    return rollups.where(F.col("level") == BY_PRODUCT).drop("level", "invoice_date")


def by_month(rollups: DataFrame) -> DataFrame:
    """Months from the invoice_date texts.  All lines of an invoice share one text, so few are parsed."""
    return _months_from_texts(rollups.where(F.col("level") == BY_TEXT))


def country_totals(m: DataFrame) -> DataFrame:
    """Revenue (nulls skipped; null only if all are null) and line count per exact country value."""
    return m.groupBy("country").agg(
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"), F.sum("lines").alias("transactions")
    )


def revenue_order() -> list:
    """Largest revenue first, null revenue last, ties by country in code-point order."""
    return [F.desc_nulls_last("revenue"), F.asc_nulls_last("country")]


def country_stats(m: DataFrame) -> DataFrame:
    """Report 1: country, revenue, transactions (clean lines, not invoices) and position.

    The position window has no partition key: it runs over the per-country
    aggregate, whose size is the number of distinct country values.  Its
    output is one partition, so sorting within it orders the whole report
    without another exchange.
    """
    return country_totals(m).withColumn("position", F.row_number().over(Window.orderBy(*revenue_order())))


def units_by_product(m: DataFrame) -> DataFrame:
    """Units and lines per exact (country, description); nulls are groups of their own."""
    return m.groupBy("country", "description").agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"))


def product_order() -> list:
    return [F.desc("units"), F.asc_nulls_last("description")]


def product_rank(units: DataFrame) -> DataFrame:
    """Rank each country's products 1, 2, 3... by units, then description (null last); no shared ranks."""
    w = Window.partitionBy("country").orderBy(*product_order())
    return units.select("country", "description", "units", F.row_number().over(w).alias("rank"))


def top_products(m: DataFrame, k: int = TOP_PRODUCTS_K) -> DataFrame:
    """Report 2: each country's k best-selling products by units.

    The rank filter against a literal lets Spark insert ``WindowGroupLimit``
    before and after the shuffle, so the hot country costs k rows per task.
    """
    return product_rank(units_by_product(m)).where(F.col("rank") <= F.lit(k))


def sales_trend(m: DataFrame) -> DataFrame:
    """Report 3: revenue per calendar month of invoice time over all countries.

    Sparse: a month without clean lines has no row.  Lines with a null
    invoice_date form one row with null year_month.
    """
    return m.groupBy("year_month").agg(F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"))
