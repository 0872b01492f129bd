"""Cleaning: the three line filters, enrichment, and data-quality checks.

The filters are plain predicates, so Catalyst merges them into one ``Filter``
and pushes the null and comparison tests into the Parquet scan.  Nothing here
shuffles except the audit's single global aggregate (partial aggregation per
task, one small final merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_day as parse_invoice_day
from salesmart.functions.dates import invoice_time, readable_time, year_month
from salesmart.functions.money import line_amount as amount_expr
from salesmart.functions.money import price_3dp
from salesmart.functions.rules import has_customer, not_cancelled, positive_quantity
from salesmart.schema import CANCEL_PREFIX, CLEAN_COLUMNS, RAW_COLUMNS
from salesmart.session import fresh_dir


def require_customer(lines: DataFrame) -> DataFrame:
    """Keep lines whose customer_id is not null (empty text is kept)."""
    return lines.where(has_customer())


def exclude_cancellations(lines: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Drop credit notes: invoices starting with ``prefix`` (case-sensitive) and null invoices."""
    return lines.where(not_cancelled(prefix))


def keep_positive_quantity(lines: DataFrame) -> DataFrame:
    """Keep lines whose quantity is above zero; zero, negative and null are dropped."""
    return lines.where(positive_quantity())


def with_line_amount(lines: DataFrame) -> DataFrame:
    """invoice, stock_code, quantity, price (3 dp) and the exact amount of every line."""
    return lines.select(
        "invoice", "stock_code", "quantity", price_3dp("price").alias("price"), amount_expr().alias("amount")
    )


def clean_lines(
    lines: DataFrame,
    prefix: str = CANCEL_PREFIX,
    strict_dates: bool = True,
    with_time: bool = False,
    with_text: bool = False,
) -> DataFrame:
    """Sales lines fit for reporting, with line amount and invoice day.

    Applies the three rules (customer present, not a credit note, quantity above
    zero), keeps repeated rows, casts price to 3 decimals and adds ``amount``
    (exact) and ``invoice_day`` (date of the invoice time, no zone shift).  With
    ``strict_dates`` an unreadable invoice_date fails the job, naming the value.
    ``with_time`` adds the full ``invoice_time`` (``timestamp_ntz``) and
    ``with_text`` the raw ``invoice_date`` text, for aggregates that group by
    the text and parse each distinct value once.  Lines
    without an ``ingested_at`` column (a CSV export) get a null landing time.
    """
    extra = [invoice_time("invoice_date", strict_dates).alias("invoice_time")] if with_time else []
    if with_text:
        extra.append("invoice_date")
    if "ingested_at" not in lines.columns:
        lines = lines.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    return (
        require_customer(lines)
        .transform(lambda d: exclude_cancellations(d, prefix))
        .transform(keep_positive_quantity)
        .select(
            "invoice",
            "stock_code",
            "description",
            "quantity",
            price_3dp("price").alias("price"),
            amount_expr().alias("amount"),
            parse_invoice_day("invoice_date", strict_dates).alias("invoice_day"),
            "customer_id",
            "country",
            "ingested_at",
            *extra,
        )
    )


def with_year_month(clean: DataFrame) -> DataFrame:
    return clean.withColumn("year_month", year_month("invoice_day"))


def invoice_days(lines: DataFrame) -> DataFrame:
    """One row per distinct invoice_date text with its date and ``yyyy-MM`` key."""
    texts = lines.where(F.col("invoice_date").isNotNull()).select("invoice_date").distinct()
    day = parse_invoice_day("invoice_date")
    return texts.select("invoice_date", day.alias("invoice_day"), year_month(day).alias("year_month"))


def cleaning_audit(lines: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """How many raw lines each rule removes, alone and in total, in one pass.

    Rows: missing_customer, cancellation, non_positive_quantity (failing and
    failing only that rule), then raw (all rows) and clean (rows passing all).
    """
    miss = ~has_customer()
    canc = ~not_cancelled(prefix)
    nonpos = ~positive_quantity()

    def n(cond):
        return F.count_if(cond)

    totals = lines.agg(
        n(miss).alias("missing_customer"),
        n(miss & ~canc & ~nonpos).alias("missing_customer_only"),
        n(canc).alias("cancellation"),
        n(canc & ~miss & ~nonpos).alias("cancellation_only"),
        n(nonpos).alias("non_positive_quantity"),
        n(nonpos & ~miss & ~canc).alias("non_positive_quantity_only"),
        F.count(F.lit(1)).alias("raw"),
        n(~miss & ~canc & ~nonpos).alias("clean"),
    )
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failing"), F.col(only).alias("only_this"))
                    for rule, only in [
                        ("missing_customer", "missing_customer_only"),
                        ("cancellation", "cancellation_only"),
                        ("non_positive_quantity", "non_positive_quantity_only"),
                        ("raw", "raw"),
                        ("clean", "clean"),
                    ]
                ]
            )
        )
    )


def quarantine_reason() -> F.Column:
    """First failing validity check of a raw line, or null when it is usable."""
    return (
        F.when(F.col("invoice").isNull(), "missing_invoice")
        .when(F.col("quantity").isNull(), "missing_quantity")
        .when(F.col("price").isNull(), "missing_price")
        .when(~readable_time("invoice_date"), "bad_invoice_date")
        .when(F.col("country").isNull(), "missing_country")
    )


def split_quarantine(lines: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write usable and unusable lines to two tables; returns (valid lines unchanged, quarantined lines with ``reason``).

    Cancellations, anonymous sales and non-positive quantities are valid here;
    only lines unusable for any report are set aside.  The tables are
    ``outcome=valid`` and ``outcome=quarantined`` below ``folder`` (by default a
    new folder below the shared checkpoint folder).  Each is written by a pass of
    its own: writing both in one pass would sort all lines by outcome first.
    """
    folder = folder or fresh_dir(lines.sparkSession, "checked-lines")
    reason = quarantine_reason()
    valid = lines.where(reason.isNull()).select(*RAW_COLUMNS)
    quarantined = lines.where(reason.isNotNull()).select(*RAW_COLUMNS, reason.alias("reason"))

    def stored(table: DataFrame, outcome: str) -> DataFrame:
        table.write.parquet(f"{folder}/outcome={outcome}")
        return lines.sparkSession.read.schema(table.schema).parquet(f"{folder}/outcome={outcome}")

    return stored(valid, "valid"), stored(quarantined, "quarantined")


__all__ = [
    "CLEAN_COLUMNS",
    "clean_lines",
    "cleaning_audit",
    "exclude_cancellations",
    "invoice_days",
    "keep_positive_quantity",
    "require_customer",
    "split_quarantine",
    "with_line_amount",
    "with_year_month",
]
