"""Customer, invoice and time-series analytics over the clean lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import approx as ap
from salesmart.operators import customers as cu
from salesmart.operators import invoices as iv
from salesmart.operators import learning as ml
from salesmart.operators import segments as sg
from salesmart.operators import timeseries as ts
from salesmart.operators.cleaning import clean_lines
from salesmart.plans.sql import with_clean
from salesmart.sources.tables import invoice_lines, stock_catalog


def _clean(spark: SparkSession, data_dir: str, with_time: bool = False, with_text: bool = False) -> DataFrame:
    return clean_lines(invoice_lines(spark, data_dir), with_time=with_time, with_text=with_text)


def customer_rfm(spark, data_dir):
    return cu.customer_rfm(_clean(spark, data_dir, with_text=True))


def customer_cohorts(spark, data_dir):
    return cu.customer_cohorts(_clean(spark, data_dir, with_text=True))


def monthly_active_customers(spark, data_dir):
    return cu.monthly_active_customers(_clean(spark, data_dir, with_text=True))


def new_vs_returning_revenue(spark, data_dir):
    return cu.new_vs_returning_revenue(_clean(spark, data_dir, with_text=True))


def top_customers_by_country(spark, data_dir):
    return cu.top_customers_by_country(_clean(spark, data_dir), 10)


def customer_pareto(spark, data_dir):
    return cu.customer_pareto(_clean(spark, data_dir))


def multi_country_customers(spark, data_dir):
    return cu.multi_country_customers(_clean(spark, data_dir))


def customer_country_history(spark, data_dir):
    return cu.country_history(_clean(spark, data_dir, with_text=True))


def wholesale_buyers(spark, data_dir):
    return cu.wholesale_buyers(_clean(spark, data_dir), 50)


def invoice_totals(spark, data_dir):
    return iv.invoice_totals(_clean(spark, data_dir))


def invoice_size_histogram(spark, data_dir):
    return iv.invoice_size_histogram(_clean(spark, data_dir))


def basket_value_bands(spark, data_dir):
    return iv.basket_value_bands(_clean(spark, data_dir))


def invoice_baskets(spark, data_dir):
    return iv.invoice_baskets(_clean(spark, data_dir))


def daily_revenue(spark, data_dir):
    return ts.daily_revenue(_clean(spark, data_dir, with_text=True))


def country_month_revenue(spark, data_dir):
    return ts.country_month_revenue(_clean(spark, data_dir, with_text=True))


def revenue_moving_average(spark, data_dir):
    return ts.revenue_moving_average(_clean(spark, data_dir))


def year_over_year_months(spark, data_dir):
    return ts.year_over_year_months(_clean(spark, data_dir))


def weekday_hour_profile(spark, data_dir):
    return ts.weekday_hour_profile(_clean(spark, data_dir, with_time=True))


def quarterly_seasonality(spark, data_dir):
    return ts.quarterly_seasonality(_clean(spark, data_dir))


MONEY = "CAST(sum(amount) AS DECIMAL(38,3))"

CUSTOMER_RFM_SQL = with_clean(
    f"""
SELECT customer_id, max(invoice_day) AS last_day,
       CAST(date_diff('day', max(invoice_day), (SELECT max(invoice_day) FROM clean)) AS INTEGER) AS recency_days,
       count(DISTINCT invoice) AS invoices, count(*) AS lines, {MONEY} AS revenue
FROM clean GROUP BY customer_id
"""
)
_CUSTOMER_MONTHS = """
cm AS (SELECT customer_id, year_month, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue,
              min(year_month) OVER (PARTITION BY customer_id) AS first_month
       FROM clean WHERE invoice_day IS NOT NULL GROUP BY customer_id, year_month)
"""
CUSTOMER_COHORTS_SQL = with_clean(
    f""", {_CUSTOMER_MONTHS},
c AS (SELECT first_month AS cohort,
             CAST((CAST(left(year_month, 4) AS INTEGER) * 12 + CAST(right(year_month, 2) AS INTEGER))
                - (CAST(left(first_month, 4) AS INTEGER) * 12 + CAST(right(first_month, 2) AS INTEGER)) AS INTEGER)
               AS months_since
      FROM cm),
g AS (SELECT cohort, months_since, count(*) AS active FROM c GROUP BY cohort, months_since)
SELECT cohort, months_since, active,
       max(CASE WHEN months_since = 0 THEN active END) OVER (PARTITION BY cohort) AS cohort_size
FROM g
"""
)
NEW_VS_RETURNING_REVENUE_SQL = with_clean(
    f""", {_CUSTOMER_MONTHS}
SELECT year_month,
       count(*) FILTER (WHERE year_month = first_month) AS new_customers,
       count(*) FILTER (WHERE year_month <> first_month) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE year_month = first_month), 0) AS DECIMAL(38,3)) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE year_month <> first_month), 0) AS DECIMAL(38,3)) AS returning_revenue
FROM cm GROUP BY year_month
"""
)
MONTHLY_ACTIVE_CUSTOMERS_SQL = with_clean(
    """
SELECT country, year_month, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices
FROM clean GROUP BY country, year_month
"""
)
TOP_CUSTOMERS_BY_COUNTRY_SQL = with_clean(
    f"""
SELECT country, rank, customer_id, revenue, lines FROM (
  SELECT country, customer_id, revenue, lines,
         CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank
  FROM (SELECT country, customer_id, {MONEY} AS revenue, count(*) AS lines FROM clean GROUP BY country, customer_id))
WHERE rank <= 10
"""
)
CUSTOMER_PARETO_SQL = with_clean(
    """
, per AS (SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,3)) AS revenue FROM clean GROUP BY customer_id),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, customer_id) AS pos FROM per),
p AS (SELECT unnest([1, 10, 20]) AS top_percent),
n AS (SELECT count(*) AS cnt, sum(revenue) AS total FROM per)
SELECT top_percent, CAST(ceil(cnt * top_percent / 100.0) AS BIGINT) AS customers,
       CAST(coalesce((SELECT sum(revenue) FROM r WHERE pos <= ceil(cnt * top_percent / 100.0)), 0) AS DECIMAL(38,3))
         AS revenue,
       CASE WHEN total <> 0 THEN CAST(coalesce((SELECT sum(revenue) FROM r WHERE pos <= ceil(cnt * top_percent / 100.0)), 0)
         AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM p, n
"""
)
MULTI_COUNTRY_CUSTOMERS_SQL = with_clean(
    """
SELECT customer_id, count(DISTINCT country) AS countries,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS country_list,
       count(*) AS lines
FROM clean GROUP BY customer_id HAVING count(DISTINCT country) >= 2
"""
)
WHOLESALE_BUYERS_SQL = with_clean(
    f"""
SELECT customer_id, count(*) FILTER (WHERE quantity > 50) AS bulk_lines, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, {MONEY} AS revenue
FROM clean GROUP BY customer_id HAVING count(*) FILTER (WHERE quantity > 50) > 0
"""
)
INVOICE_TOTALS_SQL = with_clean(
    f"""
SELECT invoice, customer_id, country, invoice_day, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       {MONEY} AS value
FROM clean GROUP BY invoice, customer_id, country, invoice_day
"""
)
INVOICE_SIZE_HISTOGRAM_SQL = with_clean(
    """
SELECT n AS lines_per_invoice, count(*) AS invoices
FROM (SELECT invoice, count(*) AS n FROM clean GROUP BY invoice) GROUP BY n
"""
)
BASKET_VALUE_BANDS_SQL = with_clean(
    """
, per AS (SELECT invoice, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,3)) AS v FROM clean GROUP BY invoice)
SELECT CASE WHEN v >= 1000 THEN '1000_plus' WHEN v >= 200 THEN '200_to_1000' WHEN v >= 50 THEN '50_to_200'
            WHEN v >= 10 THEN '10_to_50' ELSE 'under_10' END AS band,
       count(*) AS invoices, CAST(sum(v) AS DECIMAL(38,3)) AS value
FROM per GROUP BY band
"""
)
INVOICE_BASKETS_SQL = with_clean(
    f"""
SELECT country, count(DISTINCT invoice) AS invoices, count(*) AS lines, {MONEY} AS revenue,
       CAST({MONEY} AS DOUBLE) / count(DISTINCT invoice) AS avg_invoice_value
FROM clean GROUP BY country
"""
)
DAILY_REVENUE_SQL = with_clean(
    f"""
SELECT invoice_day, {MONEY} AS revenue, count(*) AS lines, count(DISTINCT invoice) AS invoices
FROM clean GROUP BY invoice_day
"""
)
COUNTRY_MONTH_REVENUE_SQL = with_clean(
    f"SELECT country, year_month, {MONEY} AS revenue, count(*) AS transactions FROM clean GROUP BY country, year_month"
)
_MONTHLY = f"""
, monthly AS (SELECT date_trunc('month', invoice_day) AS month, {MONEY} AS revenue
              FROM clean WHERE invoice_day IS NOT NULL GROUP BY 1)
"""
REVENUE_MOVING_AVERAGE_SQL = with_clean(
    _MONTHLY
    + """
, cal AS (SELECT unnest(generate_series((SELECT min(month) FROM monthly), (SELECT max(month) FROM monthly),
                                        INTERVAL 1 MONTH)) AS month),
filled AS (SELECT CAST(c.month AS DATE) AS month,
                  CAST(CASE WHEN m.month IS NULL THEN 0 ELSE m.revenue END AS DECIMAL(38,3)) AS revenue
           FROM cal c LEFT JOIN monthly m ON CAST(c.month AS DATE) = CAST(m.month AS DATE))
SELECT strftime(month, '%Y-%m') AS year_month, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3m
FROM filled
"""
)
YEAR_OVER_YEAR_MONTHS_SQL = with_clean(
    _MONTHLY
    + """
SELECT strftime(m.month, '%Y-%m') AS year_month, m.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0
            THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p ON p.month + INTERVAL 12 MONTH = m.month
"""
)
WEEKDAY_HOUR_PROFILE_SQL = with_clean(
    f"""
SELECT CAST(isodow(invoice_time) AS INTEGER) AS weekday, CAST(hour(invoice_time) AS INTEGER) AS hour,
       {MONEY} AS revenue, count(*) AS lines
FROM clean WHERE invoice_time IS NOT NULL GROUP BY 1, 2
"""
)
QUARTERLY_SEASONALITY_SQL = with_clean(
    f"""
, q AS (SELECT CAST(year(invoice_day) AS INTEGER) AS year, CAST(quarter(invoice_day) AS INTEGER) AS quarter,
               {MONEY} AS revenue
        FROM clean WHERE invoice_day IS NOT NULL GROUP BY 1, 2)
SELECT year, quarter, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE) END AS year_share
FROM q
"""
)


def approx_customers_by_country(spark, data_dir):
    return ap.approx_customers_by_country(_clean(spark, data_dir))


def approx_amount_quantiles(spark, data_dir):
    return ap.approx_amount_quantiles(_clean(spark, data_dir))


def approx_top_products(spark, data_dir):
    return ap.heavy_hitter_products(_clean(spark, data_dir), 0.01)


def customer_segments(spark, data_dir):
    return sg.customer_segments(_clean(spark, data_dir))


def revenue_forecast(spark, data_dir):
    return sg.revenue_forecast(_clean(spark, data_dir), 3)


def cancellation_risk(spark, data_dir):
    return ml.cancellation_risk(invoice_lines(spark, data_dir), stock_catalog(spark, data_dir))


def product_recommendations(spark, data_dir):
    return ml.product_recommendations(_clean(spark, data_dir), 10)

CUSTOMER_COUNTRY_HISTORY_SQL = with_clean(
    """
, days AS (
  SELECT customer_id, invoice_day AS day, arg_min(country, (-n, country)) AS country
  FROM (SELECT customer_id, invoice_day, country, count(*) AS n FROM clean
        WHERE invoice_day IS NOT NULL AND country IS NOT NULL GROUP BY ALL)
  GROUP BY ALL),
moves AS (
  SELECT *, country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY day) AS moved FROM days),
periods AS (
  SELECT *, count(*) FILTER (WHERE moved) OVER (PARTITION BY customer_id ORDER BY day) AS period FROM moves)
SELECT customer_id, min(day) AS valid_from,
       CAST(lead(min(day)) OVER (PARTITION BY customer_id ORDER BY period) - INTERVAL 1 DAY AS DATE) AS valid_to,
       any_value(country) AS country, count(*) AS purchase_days
FROM periods GROUP BY customer_id, period
"""
)
