"""salesmart: sales-transaction reporting as composable PySpark DataFrame transforms.

Raw invoice lines go in; clean lines, country/product/month reports, dashboard
market answers, customer and product analytics, data-quality checks and
streaming feeds come out.  Every transform takes and returns a DataFrame and
uses built-in Spark expressions, so the same code runs on a laptop or a
cluster; the caller owns the SparkSession and decides when to act.
"""

__version__ = "0.1.0"
