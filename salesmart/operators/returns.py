"""Credit notes matched to the sales they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_time
from salesmart.functions.rules import is_cancellation, is_clean


def returns_matched_to_sales(lines: DataFrame) -> DataFrame:
    """Each credit-note line with the customer's latest sale of that product at or before its time.

    Sales and credit notes of a customer and product are put in one order by time, and each credit note takes the last
    sale before it: one pass, without pairing all sales with all credit notes.  Sales at the same time count as one, the
    one with the greatest invoice, and are reduced to it before the exchange.  A credit note without a customer, product
    or time matches nothing and takes no part in the exchange.  Repeated credit notes are all returned.
    """
    credits = lines.where(is_cancellation()).select(
        "invoice", "customer_id", "stock_code", "quantity", invoice_time("invoice_date").alias("credited_at")
    )
    known = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("credited_at").isNotNull()
    sales = (
        lines.where(is_clean() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "stock_code", "invoice_date")
        .agg(F.max("invoice").alias("sale_invoice"))
        .select("customer_id", "stock_code", invoice_time("invoice_date").alias("at"), "sale_invoice")
    )
    events = credits.where(known).withColumn("at", F.col("credited_at")).unionByName(sales, allowMissingColumns=True)
    so_far = (
        Window.partitionBy("customer_id", "stock_code")
        .orderBy("at", F.asc_nulls_last("sale_invoice"))  # credit notes come after the sales of their time
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sale = F.last(F.when(F.col("sale_invoice").isNotNull(), F.struct("sale_invoice", F.col("at").alias("sold_at"))), ignorenulls=True)
    matched = events.withColumn("sale", sale.over(so_far)).where("credited_at IS NOT NULL")
    columns = ["invoice", "customer_id", "stock_code", "quantity", "credited_at"]
    return matched.select(*columns, "sale.sale_invoice", "sale.sold_at").unionByName(
        credits.where(~known).select(*columns), allowMissingColumns=True
    )
