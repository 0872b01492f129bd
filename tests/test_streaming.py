"""Streaming jobs over a landing folder equal the batch answers, across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators import reports as rp
from salesmart.operators.asof import market_answers
from salesmart.operators.cleaning import clean_lines
from salesmart.sources.tables import invoice_lines
from salesmart.streaming import jobs


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The sf0.001 lines landed as weekly files in two waves (the second written after the first run)."""
    folder = str(tmp_path_factory.mktemp("landing"))
    lines = invoice_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    weeks = lines.withColumn("w", F.date_format(F.date_trunc("week", "ingested_at"), "yyyy-MM-dd"))
    cut = weeks.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    return folder, lines, weeks.where(F.col("ingested_at") < cut), weeks.where(F.col("ingested_at") >= cut)


def replay(spark, landing, start, tmp):
    folder, _, first, second = landing
    where = os.path.join(tmp, "in")
    for wave in (first, second):
        wave.repartition("w").write.mode("append").partitionBy("w").parquet(where)
        jobs.run(start(jobs.landed_lines(spark, where + "/*", 5)))


def rows(df):
    return sorted(map(repr, df.collect()))


def test_clean_lines_append_once(spark, landing, tmp_path):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    replay(spark, landing, lambda s: jobs.clean_lines_stream(s, table, ckpt), str(tmp_path))
    assert rows(spark.read.parquet(table)) == rows(clean_lines(landing[1]))


def test_country_board_and_top_products(spark, landing, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")

    def start(s):
        q = jobs.country_stats_stream(s, a, str(tmp_path / "ca"))
        jobs.run(q)
        return jobs.top_products_stream(s, b, str(tmp_path / "cb"))

    replay(spark, landing, start, str(tmp_path))
    m = rp.measures(clean_lines(landing[1]))
    assert rows(jobs.read_board(spark, a).select("country", "revenue", "transactions")) == rows(rp.country_totals(m))
    got = jobs.read_board(spark, b).select("country", "description", "units", "rank")
    assert rows(got) == rows(rp.top_products(m, 5))


def test_dedup_passes_each_line_once(spark, landing, tmp_path):
    table = str(tmp_path / "d")
    replay(spark, landing, lambda s: jobs.dedup_lines_stream(s, table, str(tmp_path / "c")), str(tmp_path))
    got = jobs.read_dedup_lines(spark, table)
    lines = landing[1]
    want = lines.groupBy(*[c for c in lines.columns if c != "ingested_at"]).agg(
        F.min("ingested_at").alias("first_ingested_at"))
    assert rows(got) == rows(want.select(*got.columns))


def test_daily_revenue_and_late_lines(spark, landing, tmp_path):
    daily, late = str(tmp_path / "daily"), str(tmp_path / "late")

    def start(s):
        jobs.run(jobs.late_lines_stream(s, late, str(tmp_path / "cl")))
        return jobs.daily_revenue_stream(s, daily, str(tmp_path / "cd"))

    replay(spark, landing, start, str(tmp_path))
    timed = clean_lines(landing[1], with_time=True).where(F.col("invoice_time").isNotNull())
    is_late = F.col("ingested_at") > F.col("invoice_time") + F.expr("INTERVAL 48 HOURS")
    want = timed.groupBy("invoice_day").agg(
        F.coalesce(F.sum(F.when(~is_late, F.col("amount"))), F.lit(0)).cast("decimal(38,3)").alias("revenue"),
        F.count_if(~is_late).alias("lines"),
        F.count_if(is_late).alias("late_lines"),
    )
    assert rows(jobs.read_board(spark, daily)) == rows(want)
    assert spark.read.parquet(late).count() == timed.where(is_late).count()


def test_landing_volume(spark, landing, tmp_path):
    from salesmart.operators.quality import landing_volume

    table = str(tmp_path / "v")
    replay(spark, landing, lambda s: jobs.landing_volume_stream(s, table, str(tmp_path / "c")), str(tmp_path))
    assert rows(jobs.read_board(spark, table)) == rows(landing_volume(landing[1]))


def test_as_of_answers_match_brute_force(spark):
    lines = invoice_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    clean = clean_lines(lines)
    picks = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "market_picks.parquet"))
    got = market_answers(picks, clean)
    is_global = F.coalesce(F.col("p.market") == "All", F.lit(False))
    pairs = picks.alias("p").join(
        clean.alias("c"),
        (F.col("c.ingested_at") <= F.col("p.picked_at")) & (is_global | (F.col("c.country") == F.col("p.market"))),
        "left",
    )
    want = pairs.groupBy(F.col("p.pick_id").alias("pick_id"), F.col("p.market").alias("market")).agg(
        F.first(is_global).alias("is_global"),
        F.coalesce(F.sum("c.amount"), F.lit(0)).cast("decimal(38,3)").alias("revenue"),
        F.count("c.ingested_at").alias("transactions"),
    )
    assert rows(got.select(*want.columns)) == rows(want)


def test_answers_of_a_stream_sum_past_days_once(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clean = clean_lines(invoice_lines(spark, data))
    picks = spark.read.parquet(os.path.join(data, "market_picks.parquet"))
    table, landing, out = (str(tmp_path / name) for name in ("clean", "picks", "out"))
    clean.write.parquet(table)
    cuts = picks.agg(F.percentile_approx("picked_at", [0.3, 0.7])).first()[0]
    early, late = F.col("picked_at") < cuts[0], F.col("picked_at") >= cuts[1]
    for wave in (~early & ~late, late, early):  # the earliest picks arrive last
        picks.where(wave).coalesce(1).write.mode("append").parquet(landing)
        jobs.run(jobs.market_answers_stream(jobs.landed_picks(spark, landing), table, out, str(tmp_path / "c")))
    got = spark.read.parquet(out).drop("batch")
    assert rows(got) == rows(market_answers(picks, clean).select(*got.columns))
    totals = spark.read.parquet(out + "/_daily_totals")
    assert totals.count() == totals.select("country", "day").distinct().count() > 0
