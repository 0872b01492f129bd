"""Market-basket analysis: frequent product sets and pair rules over clean invoices.

Baskets are the distinct stock codes of each clean invoice.  A code found in
enough baskets is on at least as many lines, and lines are counted without
exchanging them.  So only lines of such codes are gathered into baskets, once,
and with numbers in place of the codes.  Sets are then counted size by size:
only a set whose first codes are frequent together is extended by a further
frequent code.  So the work ends at the largest size asked for.  Support
thresholds are applied exactly with integer counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import saved

MIN_SUPPORT = 0.01
MAX_SIZE = 3
MIN_CONFIDENCE = 0.2


def frequent_itemsets(clean: DataFrame, min_support: float = MIN_SUPPORT, max_size: int = MAX_SIZE) -> DataFrame:
    """Sets of 1 to ``max_size`` codes found in at least ``min_support`` x (number of baskets) baskets.

    Columns: items (sorted by code point), size, baskets, support.
    """
    return _mine(clean, min_support, max_size)[0]


def _mine(clean: DataFrame, min_support: float, max_size: int) -> tuple[DataFrame, int]:
    """The frequent sets, and the number of all baskets."""
    n = clean.select("invoice").distinct().count()
    if n == 0:
        return clean.sparkSession.createDataFrame([], "items array<string>, size int, baskets bigint, support double"), 0
    min_count = math.ceil(min_support * n - 1e-9)

    def frequent(found: DataFrame, codes: list[str]) -> DataFrame:
        counted = found.groupBy(*codes).agg(F.count(F.lit(1)).alias("baskets"))
        return saved(counted.where(F.col("baskets") >= min_count), "frequent-sets")

    on_lines = clean.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
    names = on_lines.where(F.col("lines") >= min_count).select("stock_code", F.monotonically_increasing_id().alias("number"))
    names = saved(names, "stock-codes")
    # Gathered first by invoice, so that lines are sorted into baskets once and not before their exchange as well.
    lines = clean.join(F.broadcast(names), "stock_code").select("invoice", "number").repartition("invoice")
    kept = saved(lines.groupBy("invoice").agg(F.array_sort(F.collect_set("number")).alias("later")), "baskets")
    singles = frequent(kept.select(F.explode("later").alias("code_1")), ["code_1"])
    # One row for each basket and frequent set in it, with the basket's codes that sort after the set's.
    found, codes, levels = _extended(kept, "code_1"), ["code_1"], [singles]
    while len(codes) < max_size and not levels[-1].isEmpty():
        if len(codes) > 1:
            found = found.join(levels[-1].select(*codes), codes)
        codes = [*codes, f"code_{len(codes) + 1}"]
        found = _extended(found, codes[-1])
        levels.append(frequent(found, codes))

    def named(level: DataFrame, codes: list[str]) -> DataFrame:
        for code in codes:
            level = level.join(names.select(F.col("number").alias(code), F.col("stock_code").alias(f"name_of_{code}")), code)
        return level

    sets = [
        named(level, codes[:size]).select(
            F.array_sort(F.array(*(f"name_of_{code}" for code in codes[:size]))).alias("items"),
            F.lit(size).alias("size"),
            "baskets",
            (F.col("baskets") / F.lit(n)).alias("support"),
        )
        for size, level in enumerate(levels, 1)
    ]
    return reduce(DataFrame.unionByName, sets), n


def _extended(found: DataFrame, code: str) -> DataFrame:
    """A row for each of the ``later`` codes, named ``code``, with those that come after it."""
    others = [c for c in found.columns if c not in ("invoice", "later")]
    each = found.select(*others, "later", F.posexplode("later").alias("place", code))
    return each.select(*others, code, F.slice("later", F.col("place") + 2, F.size("later")).alias("later"))


def association_rules(
    clean: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules a -> b between single codes with pair support and confidence above the thresholds.

    Built from the frequent singles and pairs: every code of a frequent pair is
    itself frequent, so the singles give n(a) and n(b) exactly.
    """
    sets, n = _mine(clean, min_support, 2)
    singles = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("code"), F.col("baskets").alias("n1"))
    pairs = sets.where(F.col("size") == 2).select(
        F.col("items")[0].alias("x"), F.col("items")[1].alias("y"), F.col("baskets").alias("n_ab")
    )
    both = pairs.select(F.col("x").alias("a"), F.col("y").alias("b"), "n_ab").unionByName(
        pairs.select(F.col("y").alias("a"), F.col("x").alias("b"), "n_ab")
    )
    na = singles.select(F.col("code").alias("a"), F.col("n1").alias("n_a"))
    nb = singles.select(F.col("code").alias("b"), F.col("n1").alias("n_b"))
    rules = both.join(na, "a").join(nb, "b")
    confidence = F.col("n_ab") / F.col("n_a")
    return rules.where(confidence >= min_confidence).select(
        F.col("a").alias("antecedent"),
        F.col("b").alias("consequent"),
        F.col("n_ab").alias("baskets"),
        (F.col("n_ab") / F.lit(n)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / F.lit(n))).alias("lift"),
    )
