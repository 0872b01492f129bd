"""Laws that tie the reports together, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators import reports as rp
from salesmart.operators.cleaning import clean_lines, cleaning_audit, split_quarantine
from salesmart.sources.tables import invoice_lines


def _clean(spark, folder):
    return clean_lines(invoice_lines(spark, folder))


def test_report_totals_agree(spark, odd):
    m = rp.measures(_clean(spark, odd))
    stats = rp.country_totals(m).agg(F.sum("revenue"), F.sum("transactions")).first()
    trend = rp.sales_trend(m).agg(F.sum("revenue")).first()[0]
    assert stats[0] == trend
    assert stats[1] == _clean(spark, odd).count()


def test_ranks_run_without_gaps(spark, odd):
    ranked = rp.product_rank(rp.units_by_product(rp.measures(_clean(spark, odd))))
    per = ranked.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"),
                                        F.count_distinct("rank").alias("d"))
    assert per.where((F.col("n") != F.col("top")) | (F.col("n") != F.col("d"))).count() == 0


def test_repartitioning_changes_nothing(spark, odd):
    lines = invoice_lines(spark, odd)
    a = rp.top_products(rp.measures(clean_lines(lines)), 5)
    b = rp.top_products(rp.measures(clean_lines(lines.repartition(13, "invoice"))), 5)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    c = rp.country_stats(rp.measures(clean_lines(lines.repartition(7))))
    d = rp.country_stats(rp.measures(clean_lines(lines)))
    assert sorted(map(tuple, c.collect()), key=repr) == sorted(map(tuple, d.collect()), key=repr)


def test_quarantine_splits_every_row_once(spark, odd):
    lines = invoice_lines(spark, odd)
    valid, bad = split_quarantine(lines)
    assert valid.count() + bad.count() == lines.count()
    assert valid.unionByName(bad.drop("reason")).exceptAll(lines).count() == 0


def test_audit_counts_add_up(spark, odd):
    rows = {r.rule: (r.failing, r.only_this) for r in cleaning_audit(invoice_lines(spark, odd)).collect()}
    assert rows["raw"][0] == invoice_lines(spark, odd).count()
    assert rows["clean"][0] == _clean(spark, odd).count()
