"""Loading CSV exports, the monthly line store and the comparison of report sets."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salesmart.operators.cleaning import clean_lines
from salesmart.plans.exports import ExportTable
from salesmart.plans.line_store import MonthlyLineStore
from salesmart.schema import RAW_LINE_SCHEMA
from salesmart.sources.csv import scan_lines_csv

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
OTHER_ORDER = "Country,Price,Note,Invoice,Quantity,Customer ID,Description,InvoiceDate,StockCode\n"


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_blank_first_lines_lose_nothing(spark, scratch):
    write(scratch, "a.csv", "\n  \n" + HEADER + "1,A,red,2,1/2/2024 9:00,1.5,7,France\n")
    write(scratch, "b.csv", OTHER_ORDER + "Spain,2.5,x,2,3,8,blue,1/3/2024 9:00,B\n")
    write(scratch, "c.csv", "﻿" + HEADER + "3,C,green,4,1/4/2024 9:00,3.5,9,Italy\n")
    write(scratch, "empty.csv", "")
    for multiline in (False, True):
        found = {(r.invoice, r.stock_code, r.country, r.quantity) for r in scan_lines_csv(spark, scratch, multiline).collect()}
        assert found == {("1", "A", "France", 2), ("2", "B", "Spain", 3), ("3", "C", "Italy", 4)}


def test_exports_are_loaded_once(spark, scratch):
    folder, table = os.path.join(scratch, "in"), ExportTable(spark, os.path.join(scratch, "table"))
    write(folder, "lines-2024-01.csv", HEADER + '1,A,"two\nlines, ""quoted"" ",2,1/2/2024 9:00,1.5,7,France\n' * 2)
    write(folder, "2024-02/part-1.csv", OTHER_ORDER + "Spain,2.5,x,2,3,8, blue ,2/3/2024 9:00,B\n")
    write(folder, "2024-02/part-2.csv", HEADER + "3,,,4,,,,\n")
    write(folder, "2024-03.csv", "Invoice,Quantity\n9,9\n")
    assert table.lines().count() == 0
    first = table.load(folder)
    assert first.loaded == ["2024-02", "lines-2024-01.csv"]
    assert list(first.refused) == ["2024-03.csv"] and "Price" in first.refused["2024-03.csv"]
    expected = [
        ("2024-01", "1", 'two\nlines, "quoted" ', 2, "France"), ("2024-01", "1", 'two\nlines, "quoted" ', 2, "France"),
        ("2024-02", "2", " blue ", 3, "Spain"), ("2024-02", "3", None, 4, None),
    ]
    rows = lambda: sorted((r.source_month, r.invoice, r.description, r.quantity, r.country) for r in table.lines().collect())
    assert rows() == expected
    again = table.load(folder)
    assert again.loaded == [] and list(again.refused) == ["2024-03.csv"]
    assert rows() == expected
    write(folder, "2024-03.csv", HEADER + "4,D,new,1,3/1/2024 9:00,1,7,France\n")
    assert table.load(folder).loaded == ["2024-03.csv"]
    assert len(rows()) == 5


def test_files_without_breaks_in_fields_are_divided_among_tasks(spark, scratch, monkeypatch):
    plain = HEADER + "".join(f'{n},A,"red, ""new"" ",2,1/2/2024 9:00,1.5,"",France\n' for n in range(2000))
    write(scratch, "plain.csv", plain)
    write(scratch, "windows.csv", plain.replace("\n", "\r\n"))
    write(scratch, "broken.csv", HEADER + '1,B,"two\nlines",2,1/2/2024 9:00,1.5,7,France\n')
    write(scratch, "odd quotes.csv", HEADER + '1,C,5" nail,2,1/2/2024 9:00,1.5,"7\n8",France\n')
    write(scratch, "return.csv", HEADER + "1,D,a\rb,2,1/2/2024 9:00,1.5,7,France\n")
    former = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = scan_lines_csv(spark, scratch, multiline=True)
        found = {(r.stock_code, r.description, r.customer_id): r.n for r in rows.groupBy("stock_code", "description", "customer_id").agg(F.count("*").alias("n")).collect()}
        tasks = rows.where("stock_code = 'A'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", former)
    assert found == {("A", 'red, "new" ', None): 4000, ("B", "two\nlines", "7"): 1, ("C", '5" nail', "7\n8"): 1, ("D", "a\rb", "7"): 1}
    assert tasks > 5


def line(invoice, date, landed, quantity=1, price=1.0, country="France", customer="7"):
    return (invoice, "A", "red", quantity, date, price, customer, country, dt.datetime.fromisoformat(landed))


def files_of(folders):
    return {month: {name: os.stat(os.path.join(folder, name)).st_mtime_ns for name in os.listdir(folder)} for month, folder in folders.items()}


def test_a_batch_rewrites_only_its_months(spark, scratch):
    store = MonthlyLineStore(spark, scratch)
    batch = lambda *rows: clean_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    assert store.lines().count() == 0
    january = batch(line("1", "1/5/2024 9:00", "2024-01-05"), line("2", None, "2024-01-06"), line("3", "12/30/2023 9:00", "2024-01-01"))
    assert store.apply("2024-01", january)
    before = files_of(store.folders())
    february = batch(line("4", "2/5/2024 9:00", "2024-02-05"), line("5", "1/31/2024 9:00", "2024-02-01", price=None))
    assert store.apply("2024-02", february)
    after = files_of(store.folders())
    assert {month for month in after if after[month] != before.get(month)} == {"2024-01", "2024-02"}
    assert not store.apply("2024-02", february)
    assert store.apply("2024-03", february.limit(0)) and not store.apply("2024-03", february)
    assert files_of(store.folders()) == after
    summary = {r.year_month: (r.lines, r.revenue and float(r.revenue), r.batches) for r in store.summary().collect()}
    assert summary == {"2023-12": (1, 1.0, 1), "2024-01": (2, 1.0, 2), "2024-02": (1, 1.0, 1), None: (1, 1.0, 1)}
    assert [r.invoice for r in store.lines(["2024-02"]).collect()] == ["4"]


def test_a_batch_is_stored_without_exchange_or_sort(spark, scratch, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        write(writer, path, *args, **kwargs)
        plans.append((writer._df._jdf.queryExecution().executedPlan().toString(), spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    store, former = MonthlyLineStore(spark, scratch), spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = [line("1", "1/5/2024 9:00", "2024-01-05"), line("2", "2/5/2024 9:00", "2024-02-05"), line("3", None, "2024-02-05")]
    for batch in ("a", "b"):
        store.apply(batch, clean_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA)))
    assert len(plans) == 2 and not any("Exchange" in plan for plan, _ in plans)
    assert [int(writers) for _, writers in plans] == [3, 3]  # a file for each month at once, so none has to be sorted for
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == former and store.lines().count() == 6


def test_a_batch_that_stopped_is_applied_again(spark, scratch, monkeypatch):
    store = MonthlyLineStore(spark, scratch)
    rows = clean_lines(spark.createDataFrame([line("1", "1/5/2024 9:00", "2024-01-05")], RAW_LINE_SCHEMA))

    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.apply("2024-01", rows)
    assert store.log() == []
    assert store.apply("2024-01", rows)
    assert store.lines().count() == 1


def holds_text(root, text):
    return any(text in open(os.path.join(folder, name), "rb").read() for folder, _, names in os.walk(root) for name in names)


def test_forgotten_customers_leave_no_number(spark, scratch, monkeypatch):
    root = lambda name: os.path.join(scratch, name)
    store = MonthlyLineStore(spark, root("store"))
    assert store.forget_inactive(root("nothing")).lines().count() == 0
    rows = [
        line("1", "1/5/2023 9:00", "2024-01-05", customer="number-gone"),
        line("1", "1/5/2023 9:00", "2024-01-05", customer="number-gone"),
        line("2", None, "2024-01-05", customer="number-gone"),
        line("3", "1/6/2023 9:00", "2024-01-05", customer="a year ago"),
        line("4", None, "2024-01-05", customer="undated"),
        line("5", "1/6/2024 23:59", "2024-01-06", customer="latest"),
    ]
    store.apply("2024-01", clean_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA), with_text=True))

    with monkeypatch.context() as broken:
        broken.setattr(MonthlyLineStore, "_record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.forget_inactive(root("stopped"))
    assert MonthlyLineStore(spark, root("stopped")).lines().count() == 0 and store.lines().count() == len(rows)

    copy = store.forget_inactive(root("copy"))
    found = lambda of: sorted((r.invoice, r.customer_id, r.invoice_date) for r in of.lines().collect())
    assert found(copy) == [
        ("1", "forgotten", "1/5/2023 9:00"), ("1", "forgotten", "1/5/2023 9:00"), ("2", "forgotten", None),
        ("3", "a year ago", "1/6/2023 9:00"), ("4", "undated", None), ("5", "latest", "1/6/2024 23:59"),
    ]
    assert holds_text(root("store"), b"number-gone") and not holds_text(root("copy"), b"number-gone")
    assert copy.summary().collect() and sorted(map(repr, copy.summary().collect())) == sorted(map(repr, store.summary().collect()))
    assert found(copy.forget_inactive(root("again"))) == found(copy)
    assert not copy.apply("2024-01", store.lines().drop("year_month"))
