"""Parquet tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Readers
select the columns they need by name and cast them to fixed types, so extra or
reordered columns in the files do not matter and Catalyst prunes what a query
does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import RAW_LINE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform_lines(df: DataFrame) -> DataFrame:
    """Raw invoice lines by column name with the fixed raw types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_LINE_SCHEMA.fields])


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_lines(read_table(spark, data_dir, "invoice_lines"))


def market_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_picks").select(
        F.col("pick_id").cast("bigint"), F.col("picked_at").cast("timestamp_ntz"), F.col("market").cast("string")
    )


def viewer_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewer_picks").select(
        F.col("view_id").cast("bigint"), F.col("viewer_id").cast("bigint"), F.col("viewed_at").cast("timestamp_ntz"), F.col("market").cast("string")
    )


def web_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    kinds = {"quantity": "int", "unit_price": "double", "stock_code": "string", "ordered_at": "timestamp_ntz"}
    names = ["line_id", "order_id", "customer_id", "stock_code", "quantity", "unit_price", "ordered_at", "reverses_line_id"]
    return read_table(spark, data_dir, "web_order_lines").select([F.col(c).cast(kinds.get(c, "bigint")) for c in names])


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets").select(
        F.col("country").cast("string"), F.col("region").cast("string"), F.col("currency").cast("string")
    )


def stock_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_catalog").select(
        F.col("stock_code").cast("string"),
        F.col("description").cast("string"),
        F.col("category").cast("string"),
        F.col("list_price").cast("double"),
        F.col("introduced_on").cast("date"),
    )
