"""The physical plans have the shape the design relies on."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

from salesmart.plans import products, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_per_country_limits_before_the_shuffle(spark, sf001):
    text = plan_text(reports.top_products(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(products.global_top_products(spark, sf001))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(reports.country_stats(spark, sf001))
    pushed = text[text.index("PushedFilters"):].splitlines()[0]
    for f in ("IsNotNull(customer_id)", "Not(StringStartsWith(invoice,C))", "GreaterThan(quantity,0)"):
        assert f in pushed
    scan = text[text.index("ReadSchema"):].splitlines()[0]
    assert "description" not in scan and "ingested_at" not in scan


def test_core_reports_stay_in_the_jvm(spark, sf001):
    for plan in (reports.country_stats, reports.top_products, reports.sales_trend):
        text = plan_text(plan(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text


def test_no_cross_or_nested_loop_joins(spark, sf001):
    from salesmart.plans import analytics, geography, markets, quality

    for plan in (
        markets.market_kpis,
        markets.market_products,
        markets.market_default,
        analytics.customer_rfm,
        analytics.customer_cohorts,
        analytics.year_over_year_months,
        geography.revenue_by_region,
        geography.market_share,
        products.category_revenue,
        products.price_deviations,
        products.slow_movers,
        quality.unknown_countries,
    ):
        text = plan_text(plan(spark, sf001))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, plan.__name__


def test_duplicate_detection_combines_before_each_shuffle(spark, sf001):
    from salesmart.plans import quality

    text = plan_text(quality.duplicate_lines(spark, sf001))
    tree = text[: text.index("\n\n")]
    lines = [ln.strip(" +-:") for ln in tree.splitlines()]
    exchanges = [i for i, ln in enumerate(lines) if ln.startswith("Exchange")]
    assert len(exchanges) == 2
    for i in exchanges:
        assert lines[i + 1].startswith("HashAggregate")


def test_market_answers_read_lines_once(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from salesmart.operators.asof import market_answers

    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        read.add(1)
        return True

    at = lambda minute, second=0: dt.datetime(2022, 1, 3, 9, minute, second)
    lines = [("France", at(1), 1), (None, at(2), 2), ("", at(2, 10), 4), ("France", at(2, 20), 8), ("France", at(2, 20), 8), ("France", at(2, 40), None)]
    clean = spark.createDataFrame(lines, "country string, ingested_at timestamp_ntz, amount int").withColumn("amount", F.col("amount").cast("decimal(29,3)"))
    picks = [(1, "All", at(2, 20)), (2, "France", at(2, 20)), (3, "", at(3)), (4, None, at(3)), (5, "France", at(0)), (6, "France", at(3)), (7, "All", at(2, 5))]
    picks = spark.createDataFrame(picks, "pick_id long, market string, picked_at timestamp_ntz")
    answers = market_answers(picks, clean.where(seen.asNondeterministic()("country"))).collect()
    found = {r.pick_id: (r.is_global, int(r.revenue), r.transactions) for r in answers}
    assert found == {1: (True, 23, 5), 2: (False, 17, 3), 3: (False, 4, 1), 4: (False, 0, 0), 5: (False, 0, 0), 6: (False, 17, 4), 7: (True, 3, 2)}
    assert read.value == len(lines)
