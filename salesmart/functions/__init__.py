"""Column expressions: date parsing, money arithmetic, cleaning predicates, labels."""

from salesmart.functions.dates import invoice_day, invoice_time, year_month
from salesmart.functions.money import avg_basket, count_label, line_amount, money_label, price_3dp
from salesmart.functions.rules import has_customer, is_cancellation, is_clean, not_cancelled, positive_quantity

__all__ = [
    "avg_basket",
    "count_label",
    "has_customer",
    "invoice_day",
    "invoice_time",
    "is_cancellation",
    "is_clean",
    "line_amount",
    "money_label",
    "not_cancelled",
    "positive_quantity",
    "price_3dp",
    "year_month",
]
