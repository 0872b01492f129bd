"""A small hand-written export with exact expected reports, KPIs and trend."""

from __future__ import annotations

import csv
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import Row

from salesmart.operators import markets as mk
from salesmart.operators import reports as rp
from salesmart.operators.cleaning import clean_lines
from salesmart.sources.csv import scan_lines_csv

# Made-up invoice lines for the test: a duplicate, a trailing space, quoting, ties, a year boundary,
# sub-penny and zero prices, a null description and price, lower-case c, and one row per cleaning rule.
EXPORT = """Invoice,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,MUG,10,12/1/2009 7:45,2.50,1,United Kingdom
1001,MUG,10,12/1/2009 7:45,2.50,1,United Kingdom
1001,MUG ,4,12/1/2009 7:45,2.50,1,United Kingdom
1002,"PEN, RED",6,12/31/2009 23:59,1.00,2,United Kingdom
1002,"7"" FRAME",6,12/31/2009 23:59,3.00,2,United Kingdom
1003,CARD,3,1/1/2010 0:00,0.001,2,United Kingdom
1003,BAG,3,1/1/2010 0:00,0,2,United Kingdom
1004,LAMP,50,3/5/2010 9:05,1.20,3,France
1004,,2,3/5/2010 9:05,5.00,3,France
1005,LAMP,1,3/6/2010 10:00,,4,Unspecified
c1006,MUG,1,3/7/2010 11:00,2.50,3,France
C1007,MUG,5,3/7/2010 11:00,2.50,1,United Kingdom
1008,MUG,0,3/7/2010 11:00,2.50,1,United Kingdom
1009,MUG,-2,3/7/2010 11:00,2.50,1,United Kingdom
1010,MUG,9,3/7/2010 11:00,2.50,,United Kingdom
,MUG,9,3/7/2010 11:00,2.50,1,United Kingdom
"""


def write(folder: str, text: str, name: str = "lines.csv") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def lines(spark, scratch):
    return scan_lines_csv(spark, write(scratch, EXPORT))


def test_clean_lines_keep_eleven(lines):
    assert clean_lines(lines).count() == 11


def test_country_stats(lines):
    got = [tuple(r) for r in rp.country_stats(rp.measures(clean_lines(lines))).orderBy("position").collect()]
    assert got == [
        ("United Kingdom", Decimal("84.003"), 7, 1),
        ("France", Decimal("72.500"), 3, 2),
        ("Unspecified", None, 1, 3),
    ]


def test_top_products_ties_and_nulls(lines):
    top = rp.top_products(rp.measures(clean_lines(lines)), 5).orderBy("country", "rank").collect()
    by_country = {}
    for r in top:
        by_country.setdefault(r.country, []).append((r.description, r.units))
    assert by_country["France"] == [("LAMP", 50), (None, 2), ("MUG", 1)]
    assert by_country["United Kingdom"] == [("MUG", 20), ('7" FRAME', 6), ("PEN, RED", 6), ("MUG ", 4), ("BAG", 3)]
    assert by_country["Unspecified"] == [("LAMP", 1)]


def test_sales_trend_is_sparse(lines):
    got = {r.year_month: r.revenue for r in rp.sales_trend(rp.measures(clean_lines(lines))).collect()}
    assert got == {"2009-12": Decimal("84.000"), "2010-01": Decimal("0.003"), "2010-03": Decimal("72.500")}


def test_market_kpis_labels(spark, lines):
    stats = rp.country_totals(rp.measures(clean_lines(lines)))
    picks = spark.createDataFrame(
        [(1, "All"), (2, "United Kingdom"), (3, "France"), (4, "Unspecified"), (5, "Atlantis"), (6, None)],
        "pick_id bigint, market string",
    )
    got = {r.pick_id: r for r in mk.market_kpis(picks, stats).collect()}
    assert (got[1].is_global, got[1].revenue, got[1].transactions, got[1].basket_label) == (
        True, Decimal("156.503"), 11, "£ 14.23")
    assert (got[2].revenue_label, got[2].lines_label, got[2].basket_label) == ("£ 84.00", "7", "£ 12.00")
    assert got[3].basket_label == "£ 24.17"
    assert (got[4].revenue, got[4].avg_basket, got[4].revenue_label, got[4].basket_label) == (None, None, None, None)
    assert (got[5].revenue, got[5].transactions, got[5].basket_label) == (Decimal("0.000"), 0, "£ 0.00")
    assert (got[6].is_global, got[6].transactions) == (False, 0)


def test_global_view_shows_home_market_products(spark, lines):
    top = rp.top_products(rp.measures(clean_lines(lines)), 5)
    picks = spark.createDataFrame([(1, "All"), (2, "Atlantis")], "pick_id bigint, market string")
    got = mk.market_products(picks, top).collect()
    assert {r.pick_id for r in got} == {1}
    assert {r.country for r in got} == {"United Kingdom"}


def test_empty_input_gives_zero_totals(spark, scratch):
    header_only = EXPORT.splitlines()[0] + "\n"
    lines = scan_lines_csv(spark, write(scratch, header_only))
    stats = rp.country_totals(rp.measures(clean_lines(lines)))
    assert [tuple(r) for r in mk.global_totals(stats).collect()] == [(Decimal("0.000"), 0)]


def test_reordered_and_extra_columns(spark, scratch):
    rows = EXPORT.splitlines()
    header = rows[0].split(",")
    order = [6, 0, 3, 1, 5, 2, 4]
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(["extra"] + [header[i] for i in order])
    for rec in csv.reader(io.StringIO("\n".join(rows[1:]))):
        w.writerow(["x"] + [rec[i] for i in order])
    a = scan_lines_csv(spark, write(scratch, EXPORT, "a.csv"))
    b = scan_lines_csv(spark, write(scratch, out.getvalue(), "b.csv"))
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_country_named_all_is_ordinary(spark):
    stats = spark.createDataFrame([Row(country="All", revenue=Decimal("5.000"), transactions=2)],
                                  "country string, revenue decimal(38,3), transactions bigint")
    opts = mk.market_options(stats).orderBy("position").collect()
    assert [(r.position, r.is_global, r.country) for r in opts] == [(0, True, None), (1, False, "All")]
