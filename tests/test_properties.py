"""Property checks on generated lines: cleaning and country totals equal a plain-Python statement of the rules."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators import reports as rp
from salesmart.operators.cleaning import clean_lines

# Generated lines are made up for the test; they mix the odd values real feeds carry.
invoices = st.one_of(st.none(), st.sampled_from(["500001", "C500002", "c500003", "A500004", " C5", "C", ""]))
customers = st.one_of(st.none(), st.sampled_from(["16001", "12345", "", " "]))
countries = st.one_of(st.none(), st.sampled_from(["United Kingdom", "united kingdom", "France ", "Åland Islands", "All"]))
quantities = st.one_of(st.none(), st.integers(min_value=-50, max_value=10_000))
prices = st.one_of(st.none(), st.sampled_from([0.0, -1.5, 0.001, 1.25, 2.5, 9.999, 1234.567]))
dates = st.sampled_from(["1/3/2022 0:05", "12/31/2023 23:59", "2023-11-05 10:00:00", None])
line = st.tuples(invoices, st.just("SKU1"), st.sampled_from(["MUG", "MUG ", None]), quantities, dates, prices,
                 customers, countries)

SCHEMA = ("invoice string, stock_code string, description string, quantity int, invoice_date string, "
          "price double, customer_id string, country string")


def keep(row) -> bool:
    invoice, _, _, quantity, _, _, customer, _ = row
    return customer is not None and invoice is not None and not invoice.startswith("C") and (quantity or 0) > 0


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(line, max_size=30))
def test_cleaning_and_country_totals(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    clean = clean_lines(df)
    kept = [r for r in rows if keep(r)]
    assert clean.count() == len(kept)
    want = {}
    for r in kept:
        revenue, n = want.get(r[7], (None, 0))
        if r[5] is not None:
            amount = Decimal(r[3]) * Decimal(str(r[5])).quantize(Decimal("0.001"))
            revenue = amount if revenue is None else revenue + amount
        want[r[7]] = (revenue, n + 1)
    got = {r.country: (r.revenue, r.transactions) for r in rp.country_totals(rp.measures(clean)).collect()}
    assert got == want
