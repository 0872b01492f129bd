"""Dashboard operators: market list, top markets, KPIs and products per selection.

They take the published reports (or the same aggregates computed on the fly)
as input.  Selections (one row per dashboard pick) grow with use; the country
figures they look up are one row per country.  Lookups are ordinary joins: with
adaptive execution Spark measures the per-country side at run time and
broadcasts it when it is small, falling back to a shuffle join otherwise.
Global figures enter as scalar subqueries, not joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import avg_basket, count_label, money_label
from salesmart.schema import GLOBAL_SENTINEL, HOME_MARKET, MONEY_SUM_TYPE, TOP_MARKETS_N
from salesmart.session import saved


def global_totals(stats: DataFrame) -> DataFrame:
    """Exactly one row: revenue (sum of non-null revenues, 0 if none) and transactions (0 if none)."""
    return stats.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
    )


def distinct_markets(stats: DataFrame) -> DataFrame:
    """Distinct non-null country values."""
    return stats.where(F.col("country").isNotNull()).select("country").distinct()


def market_options(stats: DataFrame) -> DataFrame:
    """Market list: position 0 is the global entry, then countries 1, 2, 3... by code point.

    A country literally named ``All`` is an ordinary entry; the global entry is
    told apart by ``is_global``, not by its name.
    """
    countries = distinct_markets(stats).select(
        F.row_number().over(Window.orderBy("country")).alias("position"), F.lit(False).alias("is_global"), "country"
    )
    everything = countries.sparkSession.range(1).select(
        F.lit(0).alias("position"), F.lit(True).alias("is_global"), F.lit(None).cast("string").alias("country")
    )
    return everything.unionByName(countries)


def top_markets(stats: DataFrame, n: int = TOP_MARKETS_N) -> DataFrame:
    """The first n countries by position (revenue descending, null last, ties by country)."""
    return stats.where(F.col("position") <= F.lit(n)).select("position", "country", "revenue", "transactions")


def top_markets_ascending(top: DataFrame) -> DataFrame:
    """The chart's order of the top markets: lowest revenue first (reverse position)."""
    return top.orderBy(F.desc("position"))


def market_figures(picks: DataFrame, stats: DataFrame, sentinel: str = GLOBAL_SENTINEL) -> DataFrame:
    """pick_id, market, is_global, revenue, transactions for each selection.

    ``market`` exactly equal to the sentinel is the global view; anything else
    is matched to a country by exact equality (null matches nothing).  A known
    country keeps its revenue even when null; an unknown one gives 0 and 0.
    """
    stats = saved(stats.select("country", "revenue", "transactions"), "country-figures")  # serves both views
    totals = global_totals(stats).select(F.struct("revenue", "transactions")).scalar()
    is_global = F.coalesce(F.col("p.market") == F.lit(sentinel), F.lit(False))
    joined = picks.alias("p").join(
        stats.select("country", "revenue", "transactions").alias("s"),
        (F.col("p.market") == F.col("s.country")) & (F.col("p.market") != F.lit(sentinel)),
        "left",
    )
    matched = F.col("s.transactions").isNotNull()
    return joined.select(
        F.col("p.pick_id").alias("pick_id"),
        F.col("p.market").alias("market"),
        is_global.alias("is_global"),
        F.when(is_global, totals["revenue"])
        .when(matched, F.col("s.revenue"))
        .otherwise(F.lit(0))
        .cast(MONEY_SUM_TYPE)
        .alias("revenue"),
        F.when(is_global, totals["transactions"])
        .when(matched, F.col("s.transactions"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("transactions"),
    )


def market_defaults(market_list: DataFrame, stats: DataFrame) -> DataFrame:
    """Figures for each market of a list: its country's, or 0 and 0 when it has no row."""
    joined = market_list.alias("m").join(
        stats.select("country", "revenue", "transactions").alias("s"), F.col("m.market") == F.col("s.country"), "left"
    )
    matched = F.col("s.transactions").isNotNull()
    return joined.select(
        F.col("m.market").alias("market"),
        F.when(matched, F.col("s.revenue")).otherwise(F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
        F.when(matched, F.col("s.transactions")).otherwise(F.lit(0)).cast("bigint").alias("transactions"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Add avg_basket and the three display labels ('£ 1,234.50', '1,234')."""
    return kpis.withColumn("avg_basket", avg_basket("revenue", "transactions")).select(
        "*",
        money_label("revenue").alias("revenue_label"),
        count_label("transactions").alias("lines_label"),
        money_label("avg_basket").alias("basket_label"),
    )


def market_kpis(picks: DataFrame, stats: DataFrame, sentinel: str = GLOBAL_SENTINEL) -> DataFrame:
    """KPIs per selection: revenue, line count, average basket and labels."""
    return kpi_labels(market_figures(picks, stats, sentinel))


def market_products(
    picks: DataFrame, top: DataFrame, home: str = HOME_MARKET, sentinel: str = GLOBAL_SENTINEL
) -> DataFrame:
    """Each selection's top products; the global view shows the home market's list.

    A selection that matches no country yields no rows, which is a valid answer.
    """
    target = F.when(F.col("p.market") == F.lit(sentinel), F.lit(home)).otherwise(F.col("p.market"))
    return picks.alias("p").join(top.alias("t"), F.col("t.country") == target, "inner").select(
        F.col("p.pick_id").alias("pick_id"),
        F.col("t.country").alias("country"),
        F.col("t.description").alias("description"),
        F.col("t.units").alias("units"),
        F.col("t.rank").alias("rank"),
    )


def home_market_products(top: DataFrame, home: str = HOME_MARKET) -> DataFrame:
    """The home market's ranked products (exact match), zero to k rows."""
    return top.where(F.col("country") == F.lit(home))


def products_ascending(products: DataFrame) -> DataFrame:
    """The product chart's order: fewest units first (reverse rank)."""
    return products.orderBy("units", F.desc("rank"))
