"""Returns matched to sales, country histories, conformed spellings, visits and the stock plan."""

from __future__ import annotations

import datetime as dt
import os

from salesmart.operators.cleaning import clean_lines
from salesmart.operators.conform import conform_lines
from salesmart.operators.customers import country_history
from salesmart.operators.returns import returns_matched_to_sales
from salesmart.plans import products
from salesmart.schema import RAW_LINE_SCHEMA
from salesmart.streaming.jobs import run
from salesmart.streaming.visits import dashboard_visits_stream, landed_views, read_visits
from tests.conftest import data_dir


def line(invoice, date, code="A", quantity=1, customer="7", country="France"):
    return (invoice, code, "red", quantity, date, 1.0, customer, country, dt.datetime(2024, 1, 1))


def test_returns_take_the_latest_earlier_sale(spark):
    rows = [
        line("10", "1/5/2024 9:00"), line("11", "2024-01-05 09:00:00"), line("12", "1/7/2024 9:00"),
        line("C1", "1/5/2024 9:00", quantity=-1), line("C2", "1/6/2024 0:00", quantity=-5), line("C2", "1/6/2024 0:00", quantity=-5),
        line("C3", "1/4/2024 9:00"), line("C4", "1/8/2024 9:00", customer=None), line("C5", None), line("C6", "1/8/2024 9:00", code=None),
        line("C7", "1/8/2024 9:00", code="B"), line("c8", "1/6/2024 9:00", code="B", quantity=2),
    ]
    matched = lambda lines: sorted((r.invoice, r.sale_invoice) for r in returns_matched_to_sales(spark.createDataFrame(lines, RAW_LINE_SCHEMA)).collect())
    expected = [("C1", "11"), ("C2", "11"), ("C2", "11"), ("C3", None), ("C4", None), ("C5", None), ("C6", None), ("C7", "c8")]
    assert matched(rows) == sorted(expected, key=str)
    assert matched(rows + rows[:3] * 3) == matched(rows)


def test_moving_away_and_back_makes_three_periods(spark):
    rows = [
        line("1", "1/1/2024 9:00"), line("2", "1/3/2024 9:00"),
        line("3", "1/5/2024 9:00", country="Spain"), line("3", "1/5/2024 9:00", country="Spain"), line("4", "1/5/2024 10:00"),
        line("5", "1/9/2024 9:00", country="Spain"), line("6", "1/9/2024 9:00"), line("7", "1/10/2024 9:00"),
        line("8", None, country="Italy"), line("9", "1/4/2024 9:00", country=None),
    ]
    clean = clean_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA), with_text=True)
    day = lambda d: dt.date(2024, 1, d)
    periods = sorted((r.valid_from, r.valid_to, r.country, r.purchase_days) for r in country_history(clean).collect())
    assert periods == [(day(1), day(4), "France", 2), (day(5), day(8), "Spain", 1), (day(9), None, "France", 2)]


def test_spellings_are_conformed(spark):
    markets = spark.createDataFrame([("Côte d'Ivoire",), ("United Kingdom",), ("united kingdom",)], "country string")
    catalog = [("A1", "Red  Bowl"), ("a2", "Twin"), ("A3", "twin "), ("B1", "Code  text"), ("b1", "other")]
    lines = [
        ("Côte d'Ivoire ", "A1", None), ("UNITED KINGDOM", " a1 ", None), ("united kingdom", "X", " red bowl"),
        ("United  Kingdom", "X", "TWIN"), ("Atlantis", None, "Other"), (None, "b1", None), ("", "B1 ", None),
    ]
    found = conform_lines(
        spark.createDataFrame(lines, "country string, stock_code string, description string"),
        markets, spark.createDataFrame(catalog, "stock_code string, description string"),
    ).collect()
    by_line = {(r.country, r.stock_code): (r.market, r.catalog_code, r.matched_by) for r in found}
    assert [by_line[country, code] for country, code, _ in lines] == [
        ("Côte d'Ivoire", "A1", "code"), ("United Kingdom", "A1", "code"), ("united kingdom", "A1", "description"),
        ("United Kingdom", None, None), (None, "b1", "description"), (None, "b1", "code"), (None, "B1", "code"),
    ]


def test_visits_go_on_over_a_restart_and_a_gap_of_exactly_30_minutes(spark, scratch):
    at = lambda minutes, seconds=0: dt.datetime(2024, 3, 10, 1, 0) + dt.timedelta(minutes=minutes, seconds=seconds)
    waves = [
        [(1, 7, at(0), "All"), (2, 7, at(30), "France"), (3, 8, at(30), None), (4, None, at(31), "Spain")],
        [(5, 7, at(60), "France"), (6, 7, at(90, 1), ""), (7, 8, at(95), "All"), (8, 8, at(95), "all")],
        [(9, 9, at(600), "All")],
        [(10, 9, at(620), "All")],
    ]
    landing, table, checkpoint = (os.path.join(scratch, name) for name in ("landing", "table", "checkpoint"))
    for wave in waves:
        frame = spark.createDataFrame(wave, "view_id bigint, viewer_id bigint, viewed_at timestamp_ntz, market string")
        frame.coalesce(1).write.mode("append").parquet(landing)
        run(dashboard_visits_stream(landed_views(spark, landing), table, checkpoint))
    visits = lambda with_open: sorted(tuple(r) for r in read_visits(spark, table, with_open).collect())
    ended = [
        (7, at(0), at(60), 3, 2), (7, at(90, 1), at(90, 1), 1, 1), (8, at(30), at(30), 1, 0), (8, at(95), at(95), 2, 2),
    ]
    assert visits(False) == ended
    assert visits(True) == [*ended, (9, at(600), at(620), 2, 1)]


def test_no_open_visit_comes_back(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, name) for name in ("landing", "table", "checkpoint"))
    for minute, viewer in ((0, 7), (50, None), (55, 8)):
        row = [(1, viewer, dt.datetime(2024, 1, 1, 0, minute), "All")]
        spark.createDataFrame(row, "view_id bigint, viewer_id bigint, viewed_at timestamp_ntz, market string").write.mode("append").parquet(landing)
        run(dashboard_visits_stream(landed_views(spark, landing), table, checkpoint))
    assert sorted(r.viewer_id for r in read_visits(spark, table, with_open=True).collect()) == [7, 8]


def test_stock_plan_is_close_for_the_last_season(spark):
    plan = products.peak_stock_plan(spark, data_dir("sf0.1")).toPandas()
    assert plan.planned_units.min() >= 0 and plan.planned_units.notna().all()
    assert sorted(plan.year.unique()) == [2023, 2024] and not plan.duplicated(["stock_code", "year"]).any()
    last = plan[plan.year == 2023]
    assert (last.planned_units - last.units).abs().sum() <= 0.3 * last.units.sum()
    assert plan[plan.year == 2024].units.isna().all()
