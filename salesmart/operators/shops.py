"""Sale lines of the invoice systems and of the web shop in one form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_time
from salesmart.functions.money import line_amount, price_3dp
from salesmart.functions.rules import has_customer, is_clean, positive_quantity


def all_shops_sales(lines: DataFrame, web_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every sale line of both systems; ``shop`` tells them apart, and so their customers, who are numbered apart.

    Web lines have no country, and take their description from the catalog.
    """
    invoiced = lines.where(is_clean()).select(
        F.lit("invoice").alias("shop"), F.col("invoice").alias("order_no"), "customer_id", "stock_code", "description", "quantity",
        invoice_time("invoice_date").alias("sold_at"), price_3dp().alias("price"), line_amount().alias("amount"), "country",
    )
    texts = catalog.select("stock_code", "description")
    web = web_lines.where(has_customer() & positive_quantity()).join(texts, "stock_code", "left").select(
        F.lit("web").alias("shop"), F.col("order_id").cast("string").alias("order_no"), F.col("customer_id").cast("string").alias("customer_id"),
        "stock_code", "description", "quantity", F.col("ordered_at").alias("sold_at"), price_3dp("unit_price").alias("price"),
        line_amount("quantity", "unit_price").alias("amount"), F.lit(None).cast("string").alias("country"),
    )
    return invoiced.unionByName(web)
