"""Incremental stores: day batches merged by key equal a rebuild, and re-applying changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators import reports as rp
from salesmart.operators.cleaning import clean_lines
from salesmart.plans.incremental import ProfileStore, ReportStore, landing_day
from salesmart.sources.tables import invoice_lines


def rows(df):
    return sorted(map(repr, df.collect()))


def assert_reports(store, lines, day=None):
    m = rp.measures(clean_lines(lines))
    assert rows(store.country_stats(day)) == rows(rp.country_totals(m))
    assert rows(store.top_products(day).select("country", "description", "units", "rank")) == rows(rp.top_products(m, 5))
    assert rows(store.sales_trend(day)) == rows(rp.sales_trend(m))


def test_report_store_day_by_day(spark, tmp_path):
    lines = invoice_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    days = sorted(r[0] for r in lines.select(landing_day()).distinct().collect())
    store = ReportStore(spark, str(tmp_path / "store"))
    for n, d in enumerate(days[:3], 1):
        store.apply(lines, [d])
        assert_reports(store, lines.where(landing_day().isin(days[:n])))
    assert store.apply(lines, days[:3]) == 3  # re-applying applied days changes nothing
    ReportStore(spark, str(tmp_path / "store")).apply(lines)  # a new process goes on at the first day left
    assert_reports(store, lines)
    for n in (0, 2, 3, len(days) // 2, len(days) - 1):  # every landing day's reports can still be read
        assert_reports(store, lines.where(landing_day() <= days[n]), days[n])
    assert store.country_stats(dt.date(1999, 1, 1)).count() == 0


def test_a_stop_before_the_log_entry_applies_nothing(spark, tmp_path, monkeypatch):
    lines = invoice_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    days = sorted(r[0] for r in lines.select(landing_day()).distinct().collect())
    store = ReportStore(spark, str(tmp_path / "store"))
    store.apply(lines, days[:1])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, "log", stop)
        with pytest.raises(KeyboardInterrupt):
            store.apply(lines, days[1:2])
    assert_reports(store, lines.where(landing_day() == days[0]))
    store.apply(lines, days[1:2])
    assert_reports(store, lines.where(landing_day().isin(days[:2])))


def test_profile_store_resumes(spark, tmp_path):
    lines = invoice_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    days = sorted(r[0] for r in lines.select(landing_day()).distinct().collect())
    half = len(days) // 2
    ProfileStore(spark, str(tmp_path / "p")).apply(lines, days[:half])
    resumed = ProfileStore(spark, str(tmp_path / "p"))  # a new process picks up the log
    resumed.apply(lines, days)
    assert rows(resumed.profiles()) == rows(profiles(lines))
    for n in (0, half - 1, half, half + 5):
        assert rows(resumed.profiles(days[n])) == rows(profiles(lines.where(landing_day() <= days[n])))


def profiles(lines):
    return clean_lines(lines).groupBy("customer_id").agg(
        F.min("invoice_day").alias("first_day"),
        F.max("invoice_day").alias("last_day"),
        F.count_distinct("invoice").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(38,3)").alias("revenue"),
    )
