"""Dashboard queries: market list, top markets, KPIs and products per selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import avg_basket as fn_avg_basket
from salesmart.operators import markets as mk
from salesmart.operators import reports as rp
from salesmart.operators.cleaning import clean_lines
from salesmart.plans.reports import COUNTRY_STATS_SQL, TOP_PRODUCTS_SQL
from salesmart.plans.sql import with_clean
from salesmart.schema import HOME_MARKET, TOP_MARKETS_N, TOP_PRODUCTS_K
from salesmart.sources.tables import invoice_lines, market_picks, markets


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.measures(clean_lines(invoice_lines(spark, data_dir)))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.country_stats(_measures(spark, data_dir))


def market_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global entry, then every country with clean lines in code-point order."""
    return mk.market_options(rp.country_totals(_measures(spark, data_dir))).orderBy("position")


def markets_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country values of clean lines, sorted by code point."""
    return mk.distinct_markets(rp.country_totals(_measures(spark, data_dir))).orderBy("country")


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the highest clean revenue."""
    return mk.top_markets(_stats(spark, data_dir), TOP_MARKETS_N).orderBy("position")


def top_markets_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking chart's rows: the top ten, lowest revenue first."""
    return mk.top_markets_ascending(mk.top_markets(_stats(spark, data_dir), TOP_MARKETS_N))


def home_market_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products of the home market (the global selection's product list)."""
    top = rp.top_products(_measures(spark, data_dir), TOP_PRODUCTS_K)
    return mk.home_market_products(top, HOME_MARKET).orderBy("rank")


def products_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home market's product chart rows, fewest units first."""
    top = rp.top_products(_measures(spark, data_dir), TOP_PRODUCTS_K)
    return mk.products_ascending(mk.home_market_products(top, HOME_MARKET))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, line count, average basket and labels for every market selection."""
    stats = rp.country_totals(_measures(spark, data_dir))
    return mk.market_kpis(market_picks(spark, data_dir), stats)


def market_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country figures of every selection, zero for an unknown country (no labels)."""
    stats = rp.country_totals(_measures(spark, data_dir))
    return mk.market_figures(market_picks(spark, data_dir), stats)


def market_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selection's top five products; the global view shows the home market's list."""
    top = rp.top_products(_measures(spark, data_dir), TOP_PRODUCTS_K)
    return mk.market_products(market_picks(spark, data_dir), top, HOME_MARKET)


MARKET_OPTIONS_SQL = with_clean(
    """
SELECT 0 AS position, true AS is_global, CAST(NULL AS VARCHAR) AS country
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER), false, country
FROM (SELECT DISTINCT country FROM clean WHERE country IS NOT NULL)
"""
)
MARKETS_SORTED_SQL = with_clean("SELECT DISTINCT country FROM clean WHERE country IS NOT NULL")
TOP_MARKETS_SQL = f"""
SELECT position, country, revenue, transactions FROM ({COUNTRY_STATS_SQL}) WHERE position <= {TOP_MARKETS_N}
"""
TOP_MARKETS_ASCENDING_SQL = TOP_MARKETS_SQL
HOME_MARKET_PRODUCTS_SQL = f"SELECT * FROM ({TOP_PRODUCTS_SQL}) WHERE country = '{HOME_MARKET}'"
PRODUCTS_ASCENDING_SQL = HOME_MARKET_PRODUCTS_SQL
MARKET_LOOKUP_SQL = f"""
WITH stats AS ({COUNTRY_STATS_SQL}),
totals AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,3)) AS revenue,
                  CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions FROM stats)
SELECT p.pick_id, p.market, coalesce(p.market = 'All', false) AS is_global,
       CAST(CASE WHEN p.market = 'All' THEN (SELECT revenue FROM totals)
                 WHEN s.transactions IS NOT NULL THEN s.revenue ELSE 0 END AS DECIMAL(38,3)) AS revenue,
       CAST(CASE WHEN p.market = 'All' THEN (SELECT transactions FROM totals)
                 WHEN s.transactions IS NOT NULL THEN s.transactions ELSE 0 END AS BIGINT) AS transactions
FROM market_picks p LEFT JOIN stats s ON p.market = s.country AND p.market <> 'All'
"""
MARKET_KPIS_SQL = f"""
WITH f AS ({MARKET_LOOKUP_SQL}),
k AS (SELECT *, CASE WHEN transactions > 0 THEN CAST(revenue AS DOUBLE) / transactions ELSE 0.0 END AS avg_basket
      FROM f)
SELECT pick_id, market, is_global, revenue, transactions, avg_basket,
       '£ ' || format('{{:,.2f}}', CAST(revenue AS DOUBLE)) AS revenue_label,
       format('{{:,d}}', transactions) AS lines_label,
       '£ ' || format('{{:,.2f}}', avg_basket) AS basket_label
FROM k
"""
MARKET_PRODUCTS_SQL = f"""
SELECT p.pick_id, t.country, t.description, t.units, t.rank
FROM market_picks p JOIN ({TOP_PRODUCTS_SQL}) t
  ON t.country = CASE WHEN p.market = 'All' THEN '{HOME_MARKET}' ELSE p.market END
"""


def distinct_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null country values of clean lines (unordered)."""
    return mk.distinct_markets(rp.country_totals(_measures(spark, data_dir)))


def market_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country figures for every listed market, zero for a market with no clean lines."""
    stats = rp.country_totals(_measures(spark, data_dir))
    listed = markets(spark, data_dir).select(F.col("country").alias("market"))
    return mk.market_defaults(listed, stats)


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average basket and display labels for every country of the country stats."""
    stats = rp.country_totals(_measures(spark, data_dir))
    return mk.kpi_labels(stats)


DISTINCT_MARKETS_SQL = MARKETS_SORTED_SQL
MARKET_DEFAULT_SQL = with_clean(
    """
, s AS (SELECT country, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(*) AS transactions
        FROM clean GROUP BY country)
SELECT m.country AS market,
       CAST(CASE WHEN s.transactions IS NULL THEN 0 ELSE s.revenue END AS DECIMAL(38,3)) AS revenue,
       CAST(coalesce(s.transactions, 0) AS BIGINT) AS transactions
FROM markets m LEFT JOIN s ON m.country = s.country
"""
)
KPI_LABELS_SQL = with_clean(
    """
, s AS (SELECT country, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(*) AS transactions
        FROM clean GROUP BY country),
k AS (SELECT *, CASE WHEN transactions > 0 THEN CAST(revenue AS DOUBLE) / transactions ELSE 0.0 END AS avg_basket
      FROM s)
SELECT country, revenue, transactions, avg_basket,
       '£ ' || format('{:,.2f}', CAST(revenue AS DOUBLE)) AS revenue_label,
       format('{:,d}', transactions) AS lines_label,
       '£ ' || format('{:,.2f}', avg_basket) AS basket_label
FROM k
"""
)


def avg_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per clean line of every country (0 without lines, null when revenue is null)."""
    stats = rp.country_totals(_measures(spark, data_dir))
    return stats.select("country", "revenue", "transactions", fn_avg_basket("revenue", "transactions").alias("avg_basket"))


AVG_BASKET_SQL = with_clean(
    """
SELECT country, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(*) AS transactions,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_basket
FROM clean GROUP BY country
"""
)
