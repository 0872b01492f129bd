"""Product sets are counted up to the size asked for, however many codes baskets share."""

from __future__ import annotations

from math import comb

from salesmart.operators import baskets as bk

CODES = 40  # found together in every basket: some 10^12 sets of all sizes


def _shared_baskets(spark):
    return spark.createDataFrame([(f"i{i}", f"p{c:02}") for i in range(3) for c in range(CODES)], "invoice string, stock_code string")


def test_sets_end_at_the_largest_size(spark):
    sets = bk.frequent_itemsets(_shared_baskets(spark)).groupBy("size", "baskets").count().collect()
    assert sorted(map(tuple, sets)) == [(size, 3, comb(CODES, size)) for size in (1, 2, 3)]


def test_rules_need_no_larger_sets(spark):
    rules = bk.association_rules(_shared_baskets(spark)).groupBy("confidence", "lift").count().collect()
    assert list(map(tuple, rules)) == [(1.0, 1.0, CODES * (CODES - 1))]


def test_only_lines_of_frequent_codes_are_gathered(spark, monkeypatch):
    gathered, save = [], bk.saved

    def watched(df, purpose):
        if purpose == "baskets":
            gathered.extend(len(row[-1]) for row in df.collect())
        return save(df, purpose)

    monkeypatch.setattr(bk, "saved", watched)
    lines = [(f"i{i}", code) for i in range(200) for code in ("a", "b", f"rare {i}", None)]
    rules = bk.association_rules(spark.createDataFrame(lines, "invoice string, stock_code string")).collect()
    assert sorted((r.antecedent, r.consequent, r.baskets) for r in rules) == [("a", "b", 200), ("b", "a", 200)]
    assert gathered == [2] * 200
