"""Country and region queries over a data folder."""

from __future__ import annotations

from salesmart.operators import geography as geo
from salesmart.operators.cleaning import clean_lines
from salesmart.plans.reports import COUNTRY_TOTALS
from salesmart.plans.sql import AMOUNT, with_clean
from salesmart.schema import HOME_MARKET
from salesmart.sources.tables import invoice_lines, markets


def revenue_by_region(spark, data_dir):
    return geo.revenue_by_region(clean_lines(invoice_lines(spark, data_dir)), markets(spark, data_dir))


def market_share(spark, data_dir):
    return geo.market_share(clean_lines(invoice_lines(spark, data_dir)))


def export_markets(spark, data_dir):
    return geo.export_markets(clean_lines(invoice_lines(spark, data_dir)), HOME_MARKET, 10)


def net_revenue_by_country(spark, data_dir):
    return geo.net_revenue_by_country(invoice_lines(spark, data_dir))


def cancellation_rate_by_country(spark, data_dir):
    return geo.cancellation_rate_by_country(invoice_lines(spark, data_dir))


REVENUE_BY_REGION_SQL = with_clean(
    """
SELECT m.region, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(*) AS transactions,
       count(DISTINCT l.country) AS countries
FROM clean l LEFT JOIN markets m ON l.country = m.country GROUP BY m.region
"""
)
MARKET_SHARE_SQL = with_clean(
    f"""
, per AS ({COUNTRY_TOTALS})
SELECT country, revenue,
       CASE WHEN revenue IS NOT NULL AND (SELECT sum(revenue) FROM per) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM per) AS DOUBLE) END AS share
FROM per
"""
)
EXPORT_MARKETS_SQL = with_clean(
    f"""
, per AS (SELECT * FROM ({COUNTRY_TOTALS}) WHERE country IS NOT NULL AND country <> '{HOME_MARKET}'),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, country) AS INTEGER) AS position, country,
             revenue,
             CASE WHEN revenue IS NOT NULL AND (SELECT sum(revenue) FROM per) <> 0
                  THEN CAST(revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM per) AS DOUBLE) END AS export_share
      FROM per)
SELECT * FROM r WHERE position <= 10
"""
)
_SALE_OR_CANCEL = f"""
WITH t AS (
  SELECT country, NOT starts_with(invoice, 'C') AND quantity > 0 AS is_sale, starts_with(invoice, 'C') AS is_cancel,
         {AMOUNT} AS amount
  FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice IS NOT NULL),
s AS (SELECT * FROM t WHERE coalesce(is_sale, false) OR is_cancel)
"""
NET_REVENUE_BY_COUNTRY_SQL = (
    _SALE_OR_CANCEL
    + """
SELECT country,
       CAST(coalesce(sum(amount) FILTER (WHERE is_sale), 0) AS DECIMAL(38,3)) AS gross,
       CAST(coalesce(sum(amount) FILTER (WHERE is_cancel), 0) AS DECIMAL(38,3)) AS cancelled,
       CAST(coalesce(sum(amount) FILTER (WHERE is_sale), 0) + coalesce(sum(amount) FILTER (WHERE is_cancel), 0)
            AS DECIMAL(38,3)) AS net
FROM s GROUP BY country
"""
)
CANCELLATION_RATE_BY_COUNTRY_SQL = (
    _SALE_OR_CANCEL
    + """
SELECT country, count(*) FILTER (WHERE is_sale) AS sale_lines, count(*) FILTER (WHERE is_cancel) AS cancel_lines,
       CAST(count(*) FILTER (WHERE is_cancel) AS DOUBLE) / count(*) AS cancel_share
FROM s GROUP BY country
"""
)
