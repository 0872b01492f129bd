"""Customer analytics over clean lines: RFM, cohorts, activity, concentration.

Customer-level work first aggregates lines to one row per customer (or per
customer and month) with partial aggregation, so the wholesale customer that
holds a tenth of all lines costs one row per task before any shuffle.  Windows
keyed by customer then run over those small per-customer rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_day, year_month
from salesmart.operators.ordering import global_order
from salesmart.schema import MONEY_SUM_TYPE
from salesmart.session import saved


def _money_sum(c: str = "amount") -> F.Column:
    return F.sum(c).cast(MONEY_SUM_TYPE)


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency (days before the last invoice day in the data), frequency and monetary value per customer.

    With the invoice_date text present (``clean_lines(..., with_text=True)``),
    lines are first summed per (customer, invoice, text), so each distinct text
    is parsed once instead of once per line; the per-invoice rows then give the
    distinct invoice count without a separate distinct aggregation.
    """
    if "invoice_date" in clean.columns:
        per_text = clean.groupBy("customer_id", "invoice", "invoice_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")
        )
        per_invoice = per_text.groupBy("customer_id", "invoice").agg(
            F.max(invoice_day("invoice_date")).alias("last_day"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
        per = per_invoice.groupBy("customer_id").agg(
            F.max("last_day").alias("last_day"),
            F.count(F.lit(1)).alias("invoices"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        )
    else:
        per = clean.groupBy("customer_id").agg(
            F.max("invoice_day").alias("last_day"),
            F.count_distinct("invoice").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
            _money_sum().alias("revenue"),
        )
    # The latest day overall is the latest of the customers' last days, so the lines are read only once.
    per = saved(per, "customers")
    as_of = per.select(F.max("last_day")).scalar()
    return per.select(
        "customer_id",
        "last_day",
        F.datediff(as_of, F.col("last_day")).cast("int").alias("recency_days"),
        "invoices",
        "lines",
        "revenue",
    )


def _month_index(ym: F.Column) -> F.Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def customer_months(clean: DataFrame) -> DataFrame:
    """One row per customer and month with clean lines (null days left out), with revenue and first month.

    With the invoice_date text present, lines are summed per (customer, text)
    first and each distinct text is parsed once.
    """
    if "invoice_date" in clean.columns:
        per_text = (
            clean.where(F.col("invoice_date").isNotNull())
            .groupBy("customer_id", "invoice_date")
            .agg(F.sum("amount").alias("revenue"))
        )
        per = per_text.groupBy("customer_id", year_month(invoice_day("invoice_date")).alias("year_month")).agg(
            F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue")
        )
    else:
        per = (
            clean.where(F.col("invoice_day").isNotNull())
            .groupBy("customer_id", year_month("invoice_day").alias("year_month"))
            .agg(_money_sum().alias("revenue"))
        )
    return per.withColumn("first_month", F.min("year_month").over(Window.partitionBy("customer_id")))


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Active customers per first-purchase month (cohort) and months since it."""
    cm = customer_months(clean).select(
        F.col("first_month").alias("cohort"),
        (_month_index(F.col("year_month")) - _month_index(F.col("first_month"))).alias("months_since"),
    )
    counts = cm.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    # One row per cohort and month offset: bounded by months squared.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", "active", size.alias("cohort_size"))


def new_vs_returning_revenue(clean: DataFrame) -> DataFrame:
    """Per month: customers buying for the first time vs returning, and the revenue of each."""
    cm = customer_months(clean).withColumn("is_new", F.col("year_month") == F.col("first_month"))
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    return cm.groupBy("year_month").agg(
        F.count_if(F.col("is_new")).alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), zero).cast(MONEY_SUM_TYPE).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), zero)
        .cast(MONEY_SUM_TYPE)
        .alias("returning_revenue"),
    )


def monthly_active_customers(clean: DataFrame) -> DataFrame:
    """Distinct customers and invoices per country and month.

    With the invoice_date text present, the distinct (country, text, customer,
    invoice) combinations are formed first -- about one per invoice -- and only
    those are parsed and counted.
    """
    if "invoice_date" in clean.columns:
        combos = clean.select("country", "invoice_date", "customer_id", "invoice").distinct()
        keyed = combos.select("country", year_month(invoice_day("invoice_date")).alias("year_month"), "customer_id", "invoice")
    else:
        keyed = clean.select("country", year_month("invoice_day").alias("year_month"), "customer_id", "invoice")
    return keyed.groupBy("country", "year_month").agg(
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("invoice").alias("invoices")
    )


def customer_revenue_by_country(clean: DataFrame) -> DataFrame:
    return clean.groupBy("country", "customer_id").agg(_money_sum().alias("revenue"), F.count(F.lit(1)).alias("lines"))


def top_customers_by_country(clean: DataFrame, k: int = 10) -> DataFrame:
    """Each country's k largest customers by revenue (null last, ties by customer_id).

    The rank filter becomes a ``WindowGroupLimit`` on both sides of the shuffle,
    so the home market's many customers are cut to k per task before moving.
    """
    w = Window.partitionBy("country").orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id"))
    ranked = customer_revenue_by_country(clean).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.lit(k)).select("country", "rank", "customer_id", "revenue", "lines")


def customer_pareto(clean: DataFrame, top_percents: tuple[int, ...] = (1, 10, 20)) -> DataFrame:
    """Share of revenue earned by the top p% of customers (count rounded up), for each p."""
    per = clean.groupBy("customer_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"))
    ranked = global_order(per, [F.desc("revenue"), F.asc("customer_id")], position="position")
    customers = ranked.select(F.count(F.lit(1))).scalar()
    aggs = [F.sum("revenue").alias("total")]
    for p in top_percents:
        cut = F.ceil(customers * F.lit(p) / F.lit(100))
        aggs += [cut.alias(f"n{p}"), F.sum(F.when(F.col("position") <= cut, F.col("revenue"))).alias(f"r{p}")]
    wide = ranked.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("top_percent"),
                F.col(f"n{p}").cast("bigint").alias("customers"),
                F.coalesce(F.col(f"r{p}"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
                F.when(
                    F.col("total") != 0, F.coalesce(F.col(f"r{p}"), F.lit(0)).cast("double") / F.col("total").cast("double")
                ).alias("share"),
            )
            for p in top_percents
        ]
    )
    return wide.select(F.inline(rows))


def multi_country_customers(clean: DataFrame) -> DataFrame:
    """Customers whose clean lines name two or more distinct country texts."""
    per = clean.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("country")).alias("country_list"), F.count(F.lit(1)).alias("lines")
    )
    return per.select(
        "customer_id", F.size("country_list").cast("bigint").alias("countries"), "country_list", "lines"
    ).where(F.col("countries") >= 2)


def wholesale_buyers(clean: DataFrame, threshold: int = 50) -> DataFrame:
    """Customers with at least one clean line above ``threshold`` units."""
    per = clean.groupBy("customer_id").agg(
        F.count_if(F.col("quantity") > threshold).alias("bulk_lines"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        _money_sum().alias("revenue"),
    )
    return per.where(F.col("bulk_lines") > 0)


def country_history(clean_with_text: DataFrame) -> DataFrame:
    """Dated periods of each customer's country: customer_id, valid_from, valid_to, country, purchase_days.

    The country of a day is the one on most of the customer's lines, of equals the smallest.  Every longest run of
    purchase days with one country is a period; it lasts until the day before the next one, and the last has no end.
    Lines without a date or country are left out.  Lines are counted in each task before the exchange, so the windows
    run over a customer's days, not over its lines.
    """
    dated = clean_with_text.where("invoice_date IS NOT NULL AND country IS NOT NULL")
    per_text = dated.groupBy("customer_id", "invoice_date", "country").agg(F.count(F.lit(1)).alias("lines"))
    per_day = per_text.groupBy("customer_id", invoice_day("invoice_date").alias("day"), "country").agg(F.sum("lines").alias("lines"))
    days = per_day.groupBy("customer_id", "day").agg(F.min(F.struct(-F.col("lines"), "country"))["country"].alias("country"))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    moved = F.coalesce(F.lag("country").over(in_order) != F.col("country"), F.lit(True))
    numbered = days.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(in_order))
    periods = numbered.groupBy("customer_id", "period").agg(
        F.min("day").alias("valid_from"), F.first("country").alias("country"), F.count(F.lit(1)).alias("purchase_days")
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("period"))
    return periods.select("customer_id", "valid_from", F.date_sub(next_start, 1).alias("valid_to"), "country", "purchase_days")
