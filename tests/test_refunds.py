"""Verdicts on returns equal a plain pass over the lines in order, across restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.sources.tables import web_order_lines
from salesmart.streaming.jobs import run
from salesmart.streaming.refunds import landed_web_lines, read_refund_checks, refund_checks_stream
from tests.conftest import data_dir


def in_turn(lines):
    sales, used, out = {}, {}, {}
    for r in sorted(lines, key=lambda r: (r.ordered_at, r.line_id)):
        if r.quantity is None or r.quantity == 0:
            continue
        if r.quantity > 0:
            sales[r.line_id] = r
            continue
        sale, verdict, refund = sales.get(r.reverses_line_id), "ok", Decimal(0)
        if sale is None:
            verdict = "no_sale"
        elif r.ordered_at - sale.ordered_at > dt.timedelta(days=30):
            verdict = "too_late"
        elif used.get(sale.line_id, 0) - r.quantity > sale.quantity:
            verdict = "too_many"
        else:
            used[sale.line_id] = used.get(sale.line_id, 0) - r.quantity
            refund = None if sale.unit_price is None else -r.quantity * Decimal(str(round(sale.unit_price, 3)))
        out[r.line_id] = (verdict, refund)
    return out


def test_verdicts_across_restarts(spark, scratch):
    lines = web_order_lines(spark, data_dir("sf0.001"))
    # Made up for the test: returns that come twice, at once, too late, and for a line that is no sale.
    at = lambda day, hour=0: dt.datetime(2030, 1, 1, hour) + dt.timedelta(days=day)
    row = lambda line, quantity, day, of=None, price=1.5, hour=0: (line, line, 1, "A", quantity, price, at(day, hour), of)
    base = 10**9
    made = [
        row(base, 5, 0), row(base + 1, -3, 1, base), row(base + 2, -3, 1, base), row(base + 3, -2, 30, base), row(base + 4, -1, 30, base, hour=1),
        row(base + 5, 2, 40, price=None), row(base + 6, -2, 40, base + 5), row(base + 7, -1, 40, base + 6), row(base + 8, -1, 41, base + 9), row(base + 9, 1, 42),
        row(base + 10, None, 42, base), row(base + 11, -1, 43),
    ]
    lines = lines.unionByName(spark.createDataFrame(made, lines.schema))
    found = {}
    landing, table, checkpoint = (os.path.join(scratch, name) for name in ("landing", "table", "checkpoint"))
    cuts = [dt.datetime(1970, 1, 1), dt.datetime(2023, 1, 1), at(1, 5), at(35), at(999)]
    for a, b in zip(cuts, cuts[1:]):
        part = lines.where((F.col("ordered_at") >= F.lit(a).cast("timestamp_ntz")) & (F.col("ordered_at") < F.lit(b).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("append").parquet(landing)
        run(refund_checks_stream(landed_web_lines(spark, landing), table, checkpoint))
    rows = read_refund_checks(spark, table).collect()
    found = {r.line_id: (r.verdict, r.refund) for r in rows}
    assert len(rows) == len(found) and found == in_turn(lines.collect())
    assert {verdict for verdict, _ in found.values()} == {"ok", "no_sale", "too_late", "too_many"}
