"""Invoice-level views of clean lines: totals, sizes, value bands, true baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import avg_basket
from salesmart.schema import MONEY_SUM_TYPE

# Invoice-value bands in pounds: name and lower bound (inclusive), ascending.
VALUE_BANDS = [("under_10", None), ("10_to_50", 10), ("50_to_200", 50), ("200_to_1000", 200), ("1000_plus", 1000)]


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per distinct (invoice, customer_id, country, invoice_day): lines, units and value."""
    return clean.groupBy("invoice", "customer_id", "country", "invoice_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("value"),
    )


def invoice_size_histogram(clean: DataFrame) -> DataFrame:
    """Number of invoices per count of clean lines."""
    sizes = clean.groupBy("invoice").agg(F.count(F.lit(1)).alias("lines_per_invoice"))
    return sizes.groupBy("lines_per_invoice").agg(F.count(F.lit(1)).alias("invoices"))


def value_band(v: F.Column) -> F.Column:
    expr = None
    for name, low in reversed(VALUE_BANDS):
        if low is None:
            expr = expr.otherwise(F.lit(name))
        else:
            expr = (F.when(v >= low, F.lit(name)) if expr is None else expr.when(v >= low, F.lit(name)))
    return expr


def basket_value_bands(clean: DataFrame) -> DataFrame:
    """Invoices and their total value per invoice-value band."""
    per = clean.groupBy("invoice").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("v"))
    return per.groupBy(value_band(F.col("v")).alias("band")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("v").cast(MONEY_SUM_TYPE).alias("value")
    )


def invoice_baskets(clean: DataFrame) -> DataFrame:
    """Distinct invoices per country and the true average invoice value."""
    per = clean.groupBy("country").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    return per.withColumn("avg_invoice_value", avg_basket("revenue", "invoices"))
