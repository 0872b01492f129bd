"""Money arithmetic and display labels.

Prices carry at most three decimals, so they are held as ``decimal(18,3)`` and
line amounts as ``decimal(29,3)``: sums are exact and do not depend on how the
data is partitioned, unlike floating-point sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import CURRENCY_SYMBOL, PRICE_TYPE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_3dp(c: str | Column = "price") -> Column:
    """Unit price as ``decimal(18,3)``."""
    return _col(c).cast(PRICE_TYPE)


def line_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """quantity x price, exact: int x decimal(18,3) is decimal(29,3); null if either is null."""
    return _col(quantity) * price_3dp(price)


def avg_basket(revenue: str | Column = "revenue", transactions: str | Column = "transactions") -> Column:
    """Revenue per line as double: 0 when there are no lines, null when revenue is null."""
    n = _col(transactions)
    return F.when(n > 0, _col(revenue).cast("double") / n).otherwise(F.lit(0.0))


def money_label(c: str | Column, symbol: str = CURRENCY_SYMBOL) -> Column:
    """'£ 1,234.50': comma thousands, two decimals, half-even on the double value."""
    v = _col(c).cast("double")
    return F.when(v.isNull(), F.lit(None)).otherwise(F.concat(F.lit(symbol + " "), F.format_number(v, 2)))


def count_label(c: str | Column) -> Column:
    """'1,234': a count with comma thousands."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(None)).otherwise(F.format_number(v, 0))
