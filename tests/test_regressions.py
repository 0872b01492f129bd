"""Cases that once gave wrong results: clock changes, missing countries, no revenue, long chains, mixed headers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from salesmart.operators.asof import market_answers
from salesmart.operators.graph import connected_components, product_groups
from salesmart.operators.learning import product_recommendations
from salesmart.operators.products import abc_product_classes
from salesmart.operators.quality import landing_volume, late_lines
from salesmart.operators.segments import revenue_forecast
from salesmart.plans import markets
from salesmart.sources.csv import scan_lines_csv


def test_a_chain_of_500_codes_is_one_group(spark):
    pairs = [(f"C{k:03}", f"text {k + d}") for k in range(500) for d in (0, 1)]
    catalog = spark.createDataFrame(pairs, "stock_code string, description string")
    rows = product_groups(catalog.limit(0), catalog).collect()
    assert len(rows) == 500 and {(r.group_code, r.group_size) for r in rows} == {("C000", 500)}


def test_components_ignore_loops_and_nulls(spark):
    edges = spark.createDataFrame([(5, 5), (None, 1), (4, 3), (3, 4), (9, 4), (7, 8)], "x long, y long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(3, 3), (4, 3), (9, 3), (7, 7), (8, 7)}


def test_files_with_other_column_order_bind_by_name(spark, scratch):
    headers = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    values = ["1", "A", "MUG", "2", "1/2/2023 8:00", "1.5", "77", "France"]
    for k, order in enumerate((range(8), range(7, -1, -1))):
        with open(os.path.join(scratch, f"{k}.csv"), "w") as f:
            f.write("\n".join(",".join(row[i] for i in order) for row in (headers, values)))
    rows = scan_lines_csv(spark, f"{scratch}/*.csv").select("description", "country", "quantity").collect()
    assert [tuple(r) for r in rows] == [("MUG", "France", 2)] * 2


def test_delay_over_a_change_of_the_clocks(spark):
    landed = dt.datetime(2022, 3, 14, 12)
    lines = spark.createDataFrame([("1", "3/11/2022 12:00", landed)], "invoice string, invoice_date string, ingested_at timestamp_ntz")
    assert late_lines(lines).first().max_delay_hours == 72


def test_answers_in_the_hour_that_clocks_skip(spark):
    lines = spark.createDataFrame([("France", dt.datetime(2022, 3, 13, 3, 10), 5)], "country string, ingested_at timestamp_ntz, amount int")
    picks = [(1, "France", dt.datetime(2022, 3, 13, 2, 30)), (2, "France", dt.datetime(2022, 3, 13, 3, 10))]
    answers = market_answers(
        spark.createDataFrame(picks, "pick_id long, market string, picked_at timestamp_ntz"),
        lines.withColumn("amount", F.col("amount").cast("decimal(29,3)")),
    )
    assert {(r.pick_id, r.transactions) for r in answers.collect()} == {(1, 0), (2, 1)}


def test_classes_without_any_revenue(spark):
    clean = spark.createDataFrame([("A", 0), ("B", 0)], "stock_code string, amount int").withColumn("amount", F.col("amount").cast("decimal(29,3)"))
    assert {r["class"] for r in abc_product_classes(clean).collect()} == {"C"}


def test_lines_without_country_have_a_forecast(spark):
    days = [(None, dt.date(2023, m, 28 if m == 2 else 30), 10) for m in range(1, 12)] + [(None, dt.date(2023, 12, 31), 10)]
    clean = spark.createDataFrame(days, "country string, invoice_day date, amount int").withColumn("amount", F.col("amount").cast("decimal(29,3)"))
    assert {r.forecast_revenue for r in revenue_forecast(clean).collect()} == {10.0}


def test_a_country_first_sold_to_in_the_unfinished_month_has_a_forecast(spark):
    days = [("France", dt.date(2023, m, 20), 10) for m in range(1, 6)] + [("Malta", dt.date(2023, 5, 20), 7)]
    clean = spark.createDataFrame(days, "country string, invoice_day date, amount int").withColumn("amount", F.col("amount").cast("decimal(29,3)"))
    got = {(r.country, r.year_month): r.forecast_revenue for r in revenue_forecast(clean, 1).collect()}
    assert got == {("France", "2023-05"): 10.0, ("Malta", "2023-05"): 7.0}


def test_an_unreadable_date_does_not_stop_the_feed_monitor(spark):
    lines = spark.createDataFrame(
        [("1", 1, "7", "yesterday", dt.datetime(2023, 1, 1, 5))],
        "invoice string, quantity int, customer_id string, invoice_date string, ingested_at timestamp_ntz",
    )
    assert [(r.rows, r.clean_rows, r.late_rows) for r in landing_volume(lines).collect()] == [(1, 1, 0)]


def test_charts_are_in_rising_order(spark, sf001):
    lowest_first = [r.position for r in markets.top_markets_ascending(spark, sf001).collect()]
    assert lowest_first == list(range(10, 0, -1))
    assert [r["rank"] for r in markets.products_ascending(spark, sf001).collect()] == [5, 4, 3, 2, 1]
    names = [r.country for r in markets.markets_sorted(spark, sf001).collect()]
    assert len(names) > 10 and names == sorted(names)


def test_customers_who_bought_nearly_everything_get_all_k(spark):
    bought = [("big", f"P{n:02}") for n in range(35)] + [(f"c{c}", f"P{n:02}") for c in range(8) for n in range(c, 40, 3)]
    clean = spark.createDataFrame(bought, "customer_id string, stock_code string")
    got = product_recommendations(clean, 5)
    assert {tuple(r) for r in got.groupBy("customer_id").count().collect()} == {("big", 5)} | {(f"c{c}", 5) for c in range(8)}
    assert got.join(clean, ["customer_id", "stock_code"]).count() == 0
