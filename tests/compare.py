"""Row-multiset comparison of a Spark DataFrame with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, con, sql, columns=None):
    """Assert the DataFrame holds exactly the rows of ``sql`` (order ignored, repeats counted)."""
    cols = columns or df.columns
    got = normalized(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
    rel = con.sql(sql)
    names = rel.columns
    assert [c for c in cols if c not in names] == [], f"columns missing from SQL: {cols} vs {names}"
    want = normalized(tuple(row[names.index(c)] for c in cols) for row in rel.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
