"""The three cleaning rules as predicates.

A sales line is kept for reporting when it names a customer, is not a credit
note (invoice starting with upper-case ``C``; the test is case-sensitive and a
null invoice fails it) and has a quantity above zero (null fails).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import CANCEL_PREFIX


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def is_cancellation(prefix: str = CANCEL_PREFIX) -> Column:
    """Credit-note line: invoice starts with the prefix (null invoice gives null)."""
    return F.col("invoice").startswith(prefix)


def not_cancelled(prefix: str = CANCEL_PREFIX) -> Column:
    return F.col("invoice").isNotNull() & ~F.col("invoice").startswith(prefix)


def positive_quantity() -> Column:
    return F.col("quantity").isNotNull() & (F.col("quantity") > 0)


def is_clean(prefix: str = CANCEL_PREFIX) -> Column:
    return has_customer() & not_cancelled(prefix) & positive_quantity()
