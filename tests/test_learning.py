"""Learned and rule-based outputs: held-out quality and structural checks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from salesmart.operators import learning, segments
from salesmart.operators.cleaning import clean_lines
from salesmart.session import saved
from salesmart.sources.tables import invoice_lines, stock_catalog


def test_recommendations_hit_later_purchases(spark, sf001):
    clean = clean_lines(invoice_lines(spark, sf001))
    last = clean.select(F.max("invoice_day")).first()[0]
    cutoff = last - dt.timedelta(days=90)
    train = clean.where(F.col("invoice_day") <= cutoff)
    bought = train.select("customer_id", "stock_code").distinct()
    later = (
        clean.where(F.col("invoice_day") > cutoff).select("customer_id", "stock_code").distinct()
        .join(bought, ["customer_id", "stock_code"], "left_anti")
    )
    recs = learning.product_recommendations(train, 10)
    per_customer = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("stock_code").alias("d"))
    assert per_customer.where((F.col("n") > 10) | (F.col("n") != F.col("d"))).count() == 0
    assert recs.join(bought, ["customer_id", "stock_code"]).count() == 0  # nothing already bought
    hits = recs.join(later, ["customer_id", "stock_code"]).count()
    # A random pick of 10 unseen products would hit about (later purchases) x 10 / (catalog size).
    products = train.select("stock_code").distinct().count()
    random_hits = later.join(recs.select("customer_id").distinct(), "customer_id").count() * 10 / products
    assert hits > 3 * random_hits


def test_cancellation_risk_ranks_held_out_pairs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # smaller tables hold too few later cancellations
    risk = saved(learning.cancellation_risk(invoice_lines(spark, folder), stock_catalog(spark, folder)), "risk")
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
    assert risk.count() == risk.select("customer_id", "stock_code").distinct().count()
    later = risk.where(~F.col("in_training")).select("risk", F.col("cancelled").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(later)
    assert auc > 0.52


def test_segments_cover_every_customer_once(spark, odd):
    clean = clean_lines(invoice_lines(spark, odd))
    seg = segments.customer_segments(clean)
    assert seg.count() == clean.select("customer_id").distinct().count()
    bad = seg.where(~F.col("r_score").between(1, 5) | ~F.col("f_score").between(1, 5) | ~F.col("m_score").between(1, 5))
    assert bad.count() == 0
    assert seg.where(F.col("customer_id") == "16001").first().segment == "wholesale"


def test_forecast_backtest_error(spark, sf001):
    clean = clean_lines(invoice_lines(spark, sf001))
    end = clean.select(F.max("invoice_day")).first()[0].replace(day=1)
    start = end
    for _ in range(3):
        start = (start - dt.timedelta(days=1)).replace(day=1)
    forecast = segments.revenue_forecast(clean.where(F.col("invoice_day") < start), 3)
    assert forecast.groupBy("country").count().where("count != 3").count() == 0
    actual = (
        clean.where((F.col("invoice_day") >= start) & (F.col("invoice_day") < end))
        .groupBy("country", F.date_format("invoice_day", "yyyy-MM").alias("year_month"))
        .agg(F.sum("amount").cast("double").alias("actual"))
    )
    err = forecast.join(actual, ["country", "year_month"]).agg(
        F.sum(F.abs(F.col("forecast_revenue") - F.col("actual"))) / F.sum("actual")
    ).first()[0]
    assert err < 0.35


def test_products_are_scored_block_by_block(spark, monkeypatch):
    bought = [(f"c{c}", f"P{n:02}") for c in range(12) for n in range(c % 5, 30, 4)] + [("c0", None)]
    clean = spark.createDataFrame(bought, "customer_id string, stock_code string")
    # Candidates may not be exchanged one by one: what customers bought is left out where they are scored.
    monkeypatch.setattr("pyspark.ml.recommendation.ALSModel.recommendForUserSubset", None)
    found = lambda: {(r.customer_id, r["rank"]): (r.stock_code, round(r.score, 4)) for r in learning.product_recommendations(clean, 7).collect()}
    whole = found()
    assert len(whole) == 12 * 7 and not {(c, code) for (c, _), (code, _) in whole.items()} & set(bought)
    for name, size in (("CUSTOMER_BLOCK", 5), ("PRODUCT_BLOCK", 11), ("SCORES_AT_ONCE", 20)):
        monkeypatch.setattr(learning, name, size)
    assert {key: score for key, (_, score) in found().items()} == {key: score for key, (_, score) in whole.items()}
