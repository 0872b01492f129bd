"""Jobs exchange, sort and hold no more than they need."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrameWriter

from salesmart.schema import RAW_LINE_SCHEMA

LINE = ("1", "p", "Mug", 1, "1/3/2022 9:00", 2.5, "c", "France")


def _lines(spark, *days, line=LINE):
    import datetime as dt

    return spark.createDataFrame([(*line, dt.datetime(2022, 1, day)) for day in days], RAW_LINE_SCHEMA)


def test_dedup_stream_keeps_no_state(spark, scratch):
    from salesmart.streaming import jobs

    landing, table, ckpt = (os.path.join(scratch, name) for name in ("in", "table", "ckpt"))
    for day in (4, 5):
        _lines(spark, day, day).write.mode("append").parquet(landing)
        jobs.run(jobs.dedup_lines_stream(jobs.landed_lines(spark, landing), table, ckpt))
    assert [row.first_ingested_at.day for row in jobs.read_dedup_lines(spark, table).collect()] == [4]
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_dedup_stream_compares_lines_only_with_batches_that_hold_their_hash(spark, scratch, monkeypatch):
    from salesmart.streaming import jobs

    plans, write = [], DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    landing, table, ckpt = (os.path.join(scratch, name) for name in ("in", "table", "ckpt"))
    no_code, no_text = ("1", None, "Mug", *LINE[3:]), ("1", "Mug", None, *LINE[3:])  # nulls in other places, but one hash
    zero, minus_zero = ("2", *LINE[1:5], 0.0, "c", None), ("2", *LINE[1:5], -0.0, "c", None)
    empty = (None,) * 8
    for day, lines in enumerate(([no_code, empty, empty], [LINE, zero], [no_text, no_code, LINE[:7] + ("Spain",)], [minus_zero, empty]), 4):
        batch = spark.createDataFrame([], RAW_LINE_SCHEMA)
        for line in lines:
            batch = batch.unionByName(_lines(spark, day, line=line))
        batch.coalesce(1).write.mode("append").parquet(landing)
        jobs.run(jobs.dedup_lines_stream(jobs.landed_lines(spark, landing), table, ckpt))
    found = [(tuple(row)[:8], row.first_ingested_at.day) for row in jobs.read_dedup_lines(spark, table).collect()]
    expected = [(no_code, 4), (empty, 4), (LINE, 5), (zero, 5), (no_text, 6), (LINE[:7] + ("Spain",), 6)]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    third = next(plan for path, plan in plans if path == f"{table}/batch=2")
    assert re.search(r"PartitionFilters: \[[^]]*\(batch#\d+L = 0\)", third)


def test_cube_exchanges_no_copies_of_numbers_for_each_mix(spark):
    from salesmart.operators.cleaning import clean_lines
    from salesmart.operators.cube import dashboard_cube

    catalog = spark.createDataFrame([("p", "Mugs")], "stock_code string, category string")
    cube = dashboard_cube(clean_lines(_lines(spark, 4, 5), with_text=True), catalog)
    assert {(row.transactions, row.invoices, row.customers) for row in cube.collect()} == {(2, 1, 1)} and cube.count() == 12
    assert "Expand" not in cube._jdf.queryExecution().toString()


def test_only_lines_with_a_repeated_hash_are_compared(spark):
    from salesmart.operators.quality import duplicate_lines

    found = duplicate_lines(_lines(spark, 4, 5).union(_lines(spark, 4, line=("2", *LINE[1:]))))
    assert [(row.invoice, row.copies, row.landings) for row in found.collect()] == [("1", 2, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().toString()


def test_quarantine_does_not_sort_all_lines_by_outcome(spark, monkeypatch):
    from salesmart.operators.cleaning import split_quarantine

    monkeypatch.setattr(DataFrameWriter, "partitionBy", None)
    valid, bad = split_quarantine(_lines(spark, 4).union(_lines(spark, 5, line=(None, *LINE[1:]))))
    assert valid.count() == 1 and [row.reason for row in bad.collect()] == ["missing_invoice"]


def test_divided_files_can_be_read_by_several_tasks(spark, scratch):
    import glob

    from pyarrow.parquet import ParquetFile
    from pyspark.sql import functions as F

    from salesmart.session import write_divided

    lines = spark.range(0, 800_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(1).alias("month"))
    write_divided(lines, "month", f"{scratch}/lines", 1)
    (file,) = glob.glob(f"{scratch}/lines/month=1/*.parquet")
    assert ParquetFile(file).metadata.num_row_groups >= 5
