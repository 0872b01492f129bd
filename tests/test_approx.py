"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from salesmart.plans import analytics
from salesmart.plans.sql import with_clean

EXACT_CUSTOMERS = with_clean("SELECT country, count(*) AS lines, count(DISTINCT customer_id) AS c FROM clean GROUP BY 1")
AMOUNTS = with_clean("SELECT country, CAST(amount AS DOUBLE) AS a FROM clean WHERE amount IS NOT NULL")
UNITS = with_clean("SELECT description, sum(quantity) AS u FROM clean GROUP BY 1")


def _key(c):
    return ("\x00null",) if c is None else (c,)


def test_distinct_customers_within_five_percent(spark, odd, duck_odd):
    got = {_key(r.country): (r.lines, r.customers_estimate) for r in analytics.approx_customers_by_country(spark, odd).collect()}
    want = {_key(c): (n, d) for c, n, d in duck_odd.sql(EXACT_CUSTOMERS).fetchall()}
    assert got.keys() == want.keys()
    for k, (n, d) in want.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.05 * d
        if d == 1:
            assert got[k][1] == 1


def test_quantiles_within_five_percent(spark, sf001, duck_sf001):
    got = {_key(r.country): r for r in analytics.approx_amount_quantiles(spark, sf001).collect()}
    values = {}
    for c, a in duck_sf001.sql(AMOUNTS).fetchall():
        values.setdefault(_key(c), []).append(a)
    assert got.keys() == values.keys()
    for k, vs in values.items():
        vs.sort()
        assert got[k].lines == len(vs)
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90)):
            exact = vs[max(math.ceil(q * len(vs)), 1) - 1]
            assert (est == 0) if exact == 0 else abs(est - exact) <= 0.05 * abs(exact)


def test_heavy_hitters_cover_one_percent(spark, sf001, duck_sf001):
    got = {_key(r.description): r.units_estimate for r in analytics.approx_top_products(spark, sf001).collect()}
    units = {_key(d): u for d, u in duck_sf001.sql(UNITS).fetchall()}
    total = sum(units.values())
    for k, u in units.items():
        if u >= 0.01 * total:
            assert k in got and abs(got[k] - u) <= 0.01 * u
        if u < 0.005 * total:
            assert k not in got
