"""Product and catalog queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import baskets as bk
from salesmart.operators import graph as gr
from salesmart.operators import products as pr
from salesmart.operators import returns as rt
from salesmart.operators import similarity as sim
from salesmart.operators import stock
from salesmart.operators.cleaning import clean_lines
from salesmart.operators.cube import dashboard_cube as cube
from salesmart.operators.shops import all_shops_sales as all_sales
from salesmart.plans.sql import AMOUNT, CLEAN_LINES, INVOICE_TIME, IS_CLEAN, with_clean
from salesmart.session import saved
from salesmart.sources.tables import invoice_lines, stock_catalog, web_order_lines


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(invoice_lines(spark, data_dir))


def global_top_products(spark, data_dir):
    return pr.global_top_products(_clean(spark, data_dir), 10)


def product_monthly_units(spark, data_dir):
    return pr.product_monthly_units(_clean(spark, data_dir))


def peak_season_products(spark, data_dir):
    return pr.peak_season_products(_clean(spark, data_dir), 10)


def abc_product_classes(spark, data_dir):
    return pr.abc_product_classes(_clean(spark, data_dir))


def slow_movers(spark, data_dir):
    return pr.slow_movers(_clean(spark, data_dir), stock_catalog(spark, data_dir), 90)


def price_deviations(spark, data_dir):
    return pr.price_deviations(_clean(spark, data_dir), stock_catalog(spark, data_dir))


def returned_products(spark, data_dir):
    return pr.returned_products(invoice_lines(spark, data_dir))


def returns_matched_to_sales(spark, data_dir):
    return rt.returns_matched_to_sales(invoice_lines(spark, data_dir))


def _daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = _clean(spark, data_dir).where("stock_code IS NOT NULL AND invoice_day IS NOT NULL")
    return saved(dated.groupBy("stock_code", "invoice_day").agg(F.sum("quantity").alias("units")), "daily-units")


def peak_stock_plan(spark, data_dir):
    """Plan the coming season's stock; the last season shows how good such a plan is."""
    return stock.peak_stock_plan(_daily_units(spark, data_dir))


def stockout_gaps(spark, data_dir):
    return stock.stockout_gaps(_daily_units(spark, data_dir))


def all_shops_sales(spark, data_dir):
    """Write the sale lines of both systems to one table; returns it."""
    sales = all_sales(invoice_lines(spark, data_dir), web_order_lines(spark, data_dir), stock_catalog(spark, data_dir))
    return saved(sales, "all-sales")


def dashboard_cube(spark, data_dir):
    """Write the dashboard's figures for all filters to a table; returns it."""
    clean = clean_lines(invoice_lines(spark, data_dir), with_text=True)
    return saved(cube(clean, stock_catalog(spark, data_dir)), "dashboard-cube")


def catalog_orphans(spark, data_dir):
    return pr.catalog_orphans(invoice_lines(spark, data_dir), stock_catalog(spark, data_dir))


def description_variants(spark, data_dir):
    return pr.description_variants(invoice_lines(spark, data_dir), stock_catalog(spark, data_dir))


def category_revenue(spark, data_dir):
    return pr.category_revenue(_clean(spark, data_dir), stock_catalog(spark, data_dir))


MONEY = "CAST(sum(amount) AS DECIMAL(38,3))"
GLOBAL_TOP_PRODUCTS_SQL = with_clean(
    """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY units DESC, description NULLS LAST) AS INTEGER) AS rank, description, units
  FROM (SELECT description, CAST(sum(quantity) AS BIGINT) AS units FROM clean GROUP BY description))
WHERE rank <= 10
"""
)
PRODUCT_MONTHLY_UNITS_SQL = with_clean(
    """
SELECT stock_code, year_month, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines,
       count(DISTINCT customer_id) AS customers
FROM clean GROUP BY stock_code, year_month
"""
)
PEAK_SEASON_PRODUCTS_SQL = with_clean(
    """
SELECT * FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY units DESC, description NULLS LAST) AS INTEGER) AS rank,
         description, units
  FROM (SELECT CAST(year(invoice_day) AS INTEGER) AS year, description, CAST(sum(quantity) AS BIGINT) AS units
        FROM clean WHERE month(invoice_day) IN (10, 11, 12) GROUP BY 1, 2))
WHERE rank <= 10
"""
)
ABC_PRODUCT_CLASSES_SQL = with_clean(
    """
, per AS (SELECT stock_code, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,3)) AS revenue FROM clean GROUP BY stock_code),
c AS (SELECT stock_code, revenue,
             CAST(sum(revenue) OVER (ORDER BY revenue DESC, stock_code NULLS LAST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
               / CAST((SELECT sum(revenue) FROM per) AS DOUBLE) AS cum_share
      FROM per)
SELECT stock_code, revenue, cum_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN cum_share <= 0.80 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END
         AS class
FROM c
"""
)
SLOW_MOVERS_SQL = with_clean(
    """
, sales AS (SELECT stock_code, max(invoice_day) AS last_sale_day, CAST(sum(quantity) AS BIGINT) AS units_ever
            FROM clean GROUP BY stock_code)
SELECT c.stock_code, c.description, s.last_sale_day, CAST(coalesce(s.units_ever, 0) AS BIGINT) AS units_ever
FROM stock_catalog c LEFT JOIN sales s ON c.stock_code = s.stock_code
WHERE NOT coalesce(s.last_sale_day > (SELECT max(invoice_day) FROM clean) - INTERVAL 90 DAY, false)
"""
)
PRICE_DEVIATIONS_SQL = with_clean(
    """
SELECT c.stock_code, CAST(c.list_price AS DECIMAL(18,3)) AS list_price, count(*) AS lines,
       count(*) FILTER (WHERE l.price = CAST(c.list_price AS DECIMAL(18,3))) AS at_list,
       count(*) FILTER (WHERE l.price < CAST(c.list_price AS DECIMAL(18,3))) AS below_list,
       count(*) FILTER (WHERE l.price > CAST(c.list_price AS DECIMAL(18,3))) AS above_list,
       min(l.price) AS min_price, max(l.price) AS max_price
FROM clean l JOIN stock_catalog c ON l.stock_code = c.stock_code
WHERE l.price IS NOT NULL GROUP BY c.stock_code, c.list_price
"""
)
RETURNED_PRODUCTS_SQL = f"""
SELECT stock_code, count(*) AS cancel_lines, CAST(-coalesce(sum(quantity), 0) AS BIGINT) AS units_returned,
       CAST(-coalesce(sum({AMOUNT}), 0) AS DECIMAL(38,3)) AS value_returned
FROM invoice_lines WHERE starts_with(invoice, 'C') GROUP BY stock_code
"""
CATALOG_ORPHANS_SQL = """
SELECT stock_code, count(*) AS lines, count(DISTINCT description) AS descriptions,
       CAST(sum(quantity) AS BIGINT) AS units
FROM invoice_lines l
WHERE NOT EXISTS (SELECT 1 FROM stock_catalog c WHERE c.stock_code = l.stock_code)
GROUP BY stock_code
"""
DESCRIPTION_VARIANTS_SQL = """
WITH pairs AS (SELECT stock_code, description, count(*) AS lines FROM invoice_lines
               WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2),
v AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM pairs)
SELECT v.stock_code, v.description, v.lines, c.description AS catalog_description,
       coalesce(v.description = c.description, false) AS matches_catalog
FROM v LEFT JOIN stock_catalog c ON v.stock_code = c.stock_code WHERE v.n >= 2
"""
CATEGORY_REVENUE_SQL = with_clean(
    f"""
SELECT c.category, {MONEY} AS revenue, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM clean l LEFT JOIN stock_catalog c ON l.stock_code = c.stock_code GROUP BY c.category
"""
)


def frequent_itemsets(spark, data_dir):
    return bk.frequent_itemsets(_clean(spark, data_dir))


def association_rules(spark, data_dir):
    return bk.association_rules(_clean(spark, data_dir))


def similar_descriptions(spark, data_dir):
    texts = sim.description_texts(invoice_lines(spark, data_dir), stock_catalog(spark, data_dir))
    return sim.similar_descriptions(texts)


def product_groups(spark, data_dir):
    return gr.product_groups(invoice_lines(spark, data_dir), stock_catalog(spark, data_dir))


_BASKET_COUNTS = with_clean(
    """
, b AS (SELECT DISTINCT invoice, stock_code FROM clean WHERE stock_code IS NOT NULL),
nb AS (SELECT count(DISTINCT invoice) AS n FROM clean),
mc AS (SELECT ceil(0.01 * n - 1e-9) AS mc FROM nb),
s1 AS (SELECT stock_code AS a, count(*) AS c FROM b GROUP BY 1 HAVING count(*) >= (SELECT mc FROM mc)),
fb AS (SELECT b.invoice, b.stock_code FROM b JOIN s1 ON b.stock_code = s1.a),
s2 AS (SELECT x.stock_code AS a, y.stock_code AS b2, count(*) AS c
       FROM fb x JOIN fb y ON x.invoice = y.invoice AND x.stock_code < y.stock_code
       GROUP BY 1, 2 HAVING count(*) >= (SELECT mc FROM mc))
"""
)
FREQUENT_ITEMSETS_SQL = (
    _BASKET_COUNTS
    + """
, s3 AS (SELECT x.stock_code AS a, y.stock_code AS b2, z.stock_code AS c3, count(*) AS c
         FROM fb x JOIN fb y ON x.invoice = y.invoice AND x.stock_code < y.stock_code
                   JOIN fb z ON z.invoice = x.invoice AND y.stock_code < z.stock_code
         GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT mc FROM mc))
SELECT [a] AS items, 1 AS size, c AS baskets, c / n AS support FROM s1, nb
UNION ALL SELECT [a, b2], 2, c, c / n FROM s2, nb
UNION ALL SELECT [a, b2, c3], 3, c, c / n FROM s3, nb
"""
)
ASSOCIATION_RULES_SQL = (
    _BASKET_COUNTS
    + """
, both_ways AS (SELECT a, b2 AS b, c FROM s2 UNION ALL SELECT b2 AS a, a AS b, c FROM s2)
SELECT w.a AS antecedent, w.b AS consequent, w.c AS baskets, w.c / n AS support,
       w.c / sa.c AS confidence, (w.c / sa.c) / (sb.c / n) AS lift
FROM both_ways w JOIN s1 sa ON sa.a = w.a JOIN s1 sb ON sb.a = w.b, nb
WHERE w.c / sa.c >= 0.2
"""
)

RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH credits AS (
  SELECT row_number() OVER () AS number, invoice, customer_id, stock_code, quantity, {INVOICE_TIME} AS credited_at
  FROM invoice_lines WHERE starts_with(invoice, 'C')),
sales AS (
  SELECT DISTINCT customer_id, stock_code, invoice AS sale_invoice, {INVOICE_TIME} AS sold_at
  FROM invoice_lines WHERE {IS_CLEAN} AND invoice_date IS NOT NULL)
SELECT any_value(c.invoice) AS invoice, any_value(c.customer_id) AS customer_id, any_value(c.stock_code) AS stock_code,
       any_value(quantity) AS quantity, any_value(credited_at) AS credited_at,
       arg_max(sale_invoice, (sold_at, sale_invoice)) AS sale_invoice, max(sold_at) AS sold_at
FROM credits c LEFT JOIN sales s
  ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.sold_at <= c.credited_at
GROUP BY number
"""
STOCKOUT_GAPS_SQL = with_clean(
    """
, sold AS (
  SELECT stock_code, invoice_day AS day, sum(quantity) AS units FROM clean
  WHERE stock_code IS NOT NULL AND invoice_day IS NOT NULL GROUP BY ALL),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM sold)),
gaps AS (
  SELECT stock_code, n + 1 AS a,
         coalesce(lead(n) OVER (PARTITION BY stock_code ORDER BY n) - 1, (SELECT max(n) FROM days)) AS b,
         count(*) OVER r AS sale_days, sum(units) OVER r AS recent
  FROM sold JOIN days USING (day) WINDOW r AS (PARTITION BY stock_code ORDER BY n RANGE BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT stock_code, s.day AS gap_start, e.day AS gap_end, CAST(b - a + 1 AS INTEGER) AS trading_days,
       CAST((b - a + 1) * recent AS DOUBLE) / 20 AS missed_units
FROM gaps JOIN days s ON s.n = a JOIN days e ON e.n = b
WHERE b - a + 1 >= 7 AND sale_days >= 10 AND month(s.day) >= 10
"""
)
ALL_SHOPS_SALES_SQL = f"""
SELECT 'invoice' AS shop, invoice AS order_no, customer_id, stock_code, description, quantity, invoice_time AS sold_at, price,
       amount, country FROM ({CLEAN_LINES})
UNION ALL
SELECT 'web', CAST(order_id AS VARCHAR), CAST(customer_id AS VARCHAR), w.stock_code, c.description, quantity, ordered_at,
       CAST(unit_price AS DECIMAL(18,3)), {AMOUNT.replace("price", "unit_price")}, NULL
FROM web_order_lines w LEFT JOIN stock_catalog c ON c.stock_code = w.stock_code
WHERE customer_id IS NOT NULL AND quantity > 0
"""
DASHBOARD_CUBE_SQL = with_clean(
    """
, l AS (
  SELECT clean.*, category, unnest(CASE WHEN invoice_day IS NULL THEN ['all'] ELSE [year_month, year_month[:4], 'all'] END) AS period
  FROM clean LEFT JOIN stock_catalog c ON c.stock_code = clean.stock_code),
k AS (
  SELECT l.*, a AS all_countries, b AS all_categories, CASE WHEN NOT a THEN country END AS k1, CASE WHEN NOT b THEN category END AS k2
  FROM l, (VALUES (true), (false)) x(a), (VALUES (true), (false)) y(b))
SELECT all_countries, k1 AS country, period, all_categories, k2 AS category, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue,
       count(*) AS transactions, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers
FROM k GROUP BY all_countries, k1, period, all_categories, k2
"""
)
