"""The dashboard's figures for every mix of market, period and category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_day, year_month
from salesmart.schema import MONEY_SUM_TYPE
from salesmart.session import saved

ALL = "all"


MIX = ["all_countries", "country", "period", "all_categories", "category"]


def dashboard_cube(clean_with_text: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, lines, invoices and customers by country or all, month, year or all time, and category or all.

    ``all_countries`` and ``all_categories`` mark totals; elsewhere a null country or category is a value of its own.
    Lines without a date count under all time only.

    Lines are first summed by invoice, customer and cell: a country, month and category.  Cells and mixes are numbered.  An
    invoice or customer is then counted in two steps: its own mixes are listed, each once, and the lists are counted by mix.
    So what is exchanged for the twelve mixes of a line are counts, not invoice and customer numbers.
    """
    month = year_month(invoice_day("invoice_date")).alias("month")
    sales = clean_with_text.join(catalog.select("stock_code", "category"), "stock_code", "left")
    revenue = F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue")
    per_invoice = saved(
        sales.groupBy("invoice", "customer_id", "country", month, "category").agg(
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"), F.count(F.lit(1)).alias("lines")
        ),
        "invoice-cells",
    )
    summed = per_invoice.groupBy("country", "month", "category").agg(revenue, F.sum("lines").alias("lines"))
    cells = saved(summed.withColumn("cell", F.monotonically_increasing_id()), "cells")
    mixed = cells.select("cell", F.explode(_mixes()).alias("mix"), "revenue", "lines").select("cell", "mix.*", "revenue", "lines")
    totals = mixed.groupBy(*MIX).agg(revenue, F.sum("lines").alias("transactions"), F.collect_list("cell").alias("cells"))
    totals = saved(totals.withColumn("mix", F.monotonically_increasing_id()), "mixes")
    mixes = totals.select("mix", F.explode("cells").alias("cell")).groupBy("cell").agg(F.collect_list("mix").alias("mixes"))
    mixes = saved(mixes, "mixes-of-cells")

    same = [per_invoice[c].eqNullSafe(cells[c]) for c in ("country", "month", "category")]
    sold = per_invoice.join(cells, reduce(Column.__and__, same)).select("invoice", "customer_id", "cell")
    invoices, customers = _holders(sold, "invoice", mixes, "invoices"), _holders(sold, "customer_id", mixes, "customers")
    return totals.join(invoices, "mix").join(customers, "mix").select(*MIX, "revenue", "transactions", "invoices", "customers")


def _mixes() -> Column:
    """The mixes that a row with ``country``, ``month`` and ``category`` counts in."""
    nothing = F.lit(None).cast("string")
    return F.array_compact(
        F.array(
            *[
                F.when(
                    period.isNotNull(),
                    F.struct(
                        F.lit(all_countries).alias("all_countries"),
                        (nothing if all_countries else F.col("country")).alias("country"),
                        period.alias("period"),
                        F.lit(all_categories).alias("all_categories"),
                        (nothing if all_categories else F.col("category")).alias("category"),
                    ),
                )
                for period in (F.col("month"), F.substring("month", 1, 4), F.lit(ALL))
                for all_countries in (False, True)
                for all_categories in (False, True)
            ]
        )
    )


def _holders(sold: DataFrame, column: str, mixes: DataFrame, name: str) -> DataFrame:
    """For each mix, how many different values of ``column`` have sales in it."""
    cells = sold.groupBy(column).agg(F.collect_set("cell").alias("cells")).select(column, F.explode("cells").alias("cell"))
    own = cells.join(mixes, "cell").groupBy(column).agg(F.array_distinct(F.flatten(F.collect_list("mixes"))).alias("mixes"))
    return own.select(F.explode("mixes").alias("mix")).groupBy("mix").agg(F.count(F.lit(1)).alias(name))
