"""Market geography: regions, shares, export markets, netted revenue and cancellation rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.rules import is_cancellation, not_cancelled, positive_quantity
from salesmart.operators.reports import country_totals, measures, revenue_order
from salesmart.schema import CANCEL_PREFIX, HOME_MARKET, MONEY_SUM_TYPE, PRICE_TYPE


def revenue_by_region(clean: DataFrame, market_list: DataFrame) -> DataFrame:
    """Revenue, lines and distinct countries per world region; unlisted countries form a null region.

    Lines are reduced to one row per country before the lookup, so the join
    touches only the per-country aggregate.
    """
    per_country = country_totals(measures(clean))
    j = per_country.join(market_list.select("country", "region"), "country", "left")
    return j.groupBy("region").agg(
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.count("country").alias("countries"),
    )


def _share(num: F.Column, den: F.Column) -> F.Column:
    return F.when(num.isNotNull() & den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def market_share(clean: DataFrame) -> DataFrame:
    """Each country's share of total clean revenue (negative revenue gives a negative share)."""
    per = country_totals(measures(clean))
    total = per.select(F.sum("revenue")).scalar()
    return per.select("country", "revenue", _share(F.col("revenue"), total).alias("share"))


def export_markets(clean: DataFrame, home: str = HOME_MARKET, n: int = 10) -> DataFrame:
    """The n largest markets other than the home market, with their share of export revenue.

    Works on the per-country aggregate (one row per country value); its
    position window therefore needs no partition key.
    """
    per = country_totals(measures(clean)).where(F.col("country").isNotNull() & (F.col("country") != F.lit(home)))
    total = per.select(F.sum("revenue")).scalar()
    ranked = per.select(
        F.row_number().over(Window.orderBy(*revenue_order())).alias("position"),
        "country",
        "revenue",
        _share(F.col("revenue"), total).alias("export_share"),
    )
    return ranked.where(F.col("position") <= F.lit(n))


def _sale_or_cancel(lines: DataFrame, prefix: str) -> DataFrame:
    base = lines.where(F.col("customer_id").isNotNull() & F.col("invoice").isNotNull())
    return base.select(
        "country",
        (not_cancelled(prefix) & positive_quantity()).alias("is_sale"),
        is_cancellation(prefix).alias("is_cancel"),
        (F.col("quantity") * F.col("price").cast(PRICE_TYPE)).alias("amount"),
    ).where(F.col("is_sale") | F.col("is_cancel"))


def net_revenue_by_country(lines: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Gross sales, cancelled value (credit notes, normally negative) and their sum per country."""
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    per = _sale_or_cancel(lines, prefix).groupBy("country").agg(
        F.coalesce(F.sum(F.when(F.col("is_sale"), F.col("amount"))), zero).cast(MONEY_SUM_TYPE).alias("gross"),
        F.coalesce(F.sum(F.when(F.col("is_cancel"), F.col("amount"))), zero).cast(MONEY_SUM_TYPE).alias("cancelled"),
    )
    return per.withColumn("net", (F.col("gross") + F.col("cancelled")).cast(MONEY_SUM_TYPE))


def cancellation_rate_by_country(lines: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Credit-note lines against sale lines per country."""
    per = _sale_or_cancel(lines, prefix).groupBy("country").agg(
        F.count_if("is_sale").alias("sale_lines"), F.count_if("is_cancel").alias("cancel_lines")
    )
    return per.withColumn(
        "cancel_share", F.col("cancel_lines").cast("double") / (F.col("sale_lines") + F.col("cancel_lines"))
    )
