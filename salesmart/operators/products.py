"""Product analytics: global best sellers, demand history, seasonal peaks, ABC classes,
catalog checks and price deviations.

Catalog and market lists are dimension tables joined by exact key.  The joins
carry no hint: Spark broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
Line-side aggregation happens before a join wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month
from salesmart.schema import MONEY_SUM_TYPE, PRICE_TYPE
from salesmart.session import saved


def _product_order() -> list:
    return [F.desc("units"), F.asc_nulls_last("description")]


def global_top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling descriptions over all countries together.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top k and only those rows reach the final merge.
    """
    units = clean.groupBy("description").agg(F.sum("quantity").cast("bigint").alias("units"))
    top = units.orderBy(*_product_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*_product_order())).alias("rank"), "description", "units")


def product_monthly_units(clean: DataFrame) -> DataFrame:
    """Units, lines and distinct customers per stock code and month."""
    return clean.groupBy("stock_code", year_month("invoice_day").alias("year_month")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
    )


def peak_season_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the k descriptions with most units sold in October to December."""
    peak = clean.where(F.month("invoice_day").isin(10, 11, 12))
    units = peak.groupBy(F.year("invoice_day").alias("year"), "description").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    ranked = units.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(*_product_order())))
    return ranked.where(F.col("rank") <= F.lit(k)).select("year", "rank", "description", "units")


def abc_product_classes(clean: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """ABC classes of stock codes by cumulative revenue share (A to 80%, B to 95%, C the rest).

    The running share is a window over the per-code aggregate: one row per
    stock code, a domain bounded by the product catalog rather than by the
    number of lines, so ordering it in one task is cheap at any data size.
    """
    per = clean.groupBy("stock_code").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue")
    )
    order = Window.orderBy(F.desc("revenue"), F.asc_nulls_last("stock_code"))
    running = F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("revenue").over(Window.partitionBy())
    cum_share = F.try_divide(running.cast("double"), total.cast("double"))  # null if nothing was earned in all
    with_share = per.select("stock_code", "revenue", cum_share.alias("cum_share"))
    klass = (
        F.when(F.col("revenue") <= 0, F.lit("C"))
        .when(F.col("cum_share") <= a_share, F.lit("A"))
        .when(F.col("cum_share") <= b_share, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return with_share.withColumn("class", klass)


def slow_movers(clean: DataFrame, catalog: DataFrame, days: int = 90) -> DataFrame:
    """Catalog codes with no clean sale in the last ``days`` days before the latest invoice day."""
    sales = clean.groupBy("stock_code").agg(
        F.max("invoice_day").alias("last_sale_day"), F.sum("quantity").cast("bigint").alias("units_ever")
    )
    sales = saved(sales, "code-sales")
    as_of = sales.select(F.max("last_sale_day")).scalar()
    j = catalog.select("stock_code", "description").join(sales, "stock_code", "left")
    recent = F.col("last_sale_day") > F.date_sub(as_of, days)
    return j.where(~F.coalesce(recent, F.lit(False))).select(
        "stock_code", "description", "last_sale_day", F.coalesce("units_ever", F.lit(0)).cast("bigint").alias("units_ever")
    )


def price_deviations(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogued code: clean lines at, below and above the list price, and price extremes."""
    cat = catalog.select("stock_code", F.col("list_price").cast(PRICE_TYPE).alias("list_price"))
    priced = clean.where(F.col("price").isNotNull()).join(cat, "stock_code", "inner")
    return priced.groupBy("stock_code", "list_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("price") == F.col("list_price")).alias("at_list"),
        F.count_if(F.col("price") < F.col("list_price")).alias("below_list"),
        F.count_if(F.col("price") > F.col("list_price")).alias("above_list"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def returned_products(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Credit-note lines, units and value per stock code (with or without customer)."""
    amount = F.col("quantity") * F.col("price").cast(PRICE_TYPE)
    cancels = lines.where(F.col("invoice").startswith(prefix))
    return cancels.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("cancel_lines"),
        (-F.coalesce(F.sum("quantity"), F.lit(0))).cast("bigint").alias("units_returned"),
        (-F.coalesce(F.sum(amount), F.lit(0))).cast(MONEY_SUM_TYPE).alias("value_returned"),
    )


def catalog_orphans(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stock codes on raw lines that the catalog does not list (null code is one row)."""
    unlisted = lines.join(catalog.select("stock_code"), "stock_code", "left_anti")
    return unlisted.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("description").alias("descriptions"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def description_variants(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stock codes sold under two or more description texts, each variant against the catalog text."""
    pairs = (
        lines.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    variants = pairs.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("stock_code"))).where(
        F.col("_n") >= 2
    )
    cat = catalog.select("stock_code", F.col("description").alias("catalog_description"))
    j = variants.join(cat, "stock_code", "left")
    return j.select(
        "stock_code",
        "description",
        "lines",
        "catalog_description",
        F.coalesce(F.col("description") == F.col("catalog_description"), F.lit(False)).alias("matches_catalog"),
    )


def category_revenue(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, units and lines per catalog category; unmatched codes and null categories form one row."""
    per_code = clean.groupBy("stock_code").agg(
        F.sum("amount").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    j = per_code.join(catalog.select("stock_code", "category"), "stock_code", "left")
    return j.groupBy("category").agg(
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").alias("lines"),
    )
