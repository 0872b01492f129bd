"""Invoice time parsing: both layouts, no zone shift, strict and lenient failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_day, invoice_time, year_month

TEXTS = [
    ("1/3/2022 0:05", dt.datetime(2022, 1, 3, 0, 5)),
    ("12/31/2023 23:59", dt.datetime(2023, 12, 31, 23, 59)),
    ("03/05/2022 09:05", dt.datetime(2022, 3, 5, 9, 5)),
    ("2022-03-13 02:30:00", dt.datetime(2022, 3, 13, 2, 30)),  # inside a daylight-saving gap in many zones
    ("3/13/2022 2:30", dt.datetime(2022, 3, 13, 2, 30)),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_parse_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TEXTS], "d string")
        got = df.select(invoice_time("d").alias("t"), invoice_day("d").alias("day"),
                        year_month(invoice_day("d")).alias("ym")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.t for r in got] == [want for _, want in TEXTS]
    assert [r.day for r in got] == [want.date() if want else None for _, want in TEXTS]
    assert [r.ym for r in got] == [want.strftime("%Y-%m") if want else None for _, want in TEXTS]


@pytest.mark.parametrize("bad", ["2/30/2010 9:05", "3/5/10 9:05", "2010-03-05 09:05", "3/5/2010 24:00", "soon"])
def test_unreadable_text_fails_naming_value(spark, bad):
    df = spark.createDataFrame([(bad,)], "d string")
    with pytest.raises(Exception) as err:
        df.select(invoice_day("d")).collect()
    assert bad in str(err.value)


def test_lenient_parse_gives_null(spark):
    df = spark.createDataFrame([("2/30/2010 9:05",), ("1/3/2022 0:05",)], "d string")
    got = [r[0] for r in df.select(invoice_day("d", strict=False)).collect()]
    assert got == [None, dt.date(2022, 1, 3)]


def test_year_month_of_timestamp_ntz_at_midnight(spark):
    df = spark.sql("SELECT timestamp_ntz'2010-03-01 00:00:00' AS t")
    assert df.select(year_month(F.col("t"))).first()[0] == "2010-03"
