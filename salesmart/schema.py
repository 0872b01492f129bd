"""Column names, types and defaults shared by every module."""

from pyspark.sql import types as T

# Defaults of the reporting job and dashboard.
CANCEL_PREFIX = "C"  # credit notes: invoice numbers starting with upper-case C
HOME_MARKET = "United Kingdom"  # home market, shown for the global selection
GLOBAL_SENTINEL = "All"  # market value that selects the global view
CURRENCY_SYMBOL = "£"
TOP_PRODUCTS_K = 5
TOP_MARKETS_N = 10
LATE_AFTER_HOURS = 48

PRICE_TYPE = T.DecimalType(18, 3)
AMOUNT_TYPE = T.DecimalType(29, 3)
MONEY_SUM_TYPE = T.DecimalType(38, 3)

# Raw invoice lines as landed, in the order the tables store them.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_LINE_SCHEMA.fields]
# The columns that identify a line; ingested_at only records when it landed.
LINE_IDENTITY = [c for c in RAW_COLUMNS if c != "ingested_at"]

CLEAN_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "price",
    "amount",
    "invoice_day",
    "customer_id",
    "country",
    "ingested_at",
]

COUNTRY_STATS_SCHEMA = "country string, revenue decimal(38,3), transactions bigint"
TOP_PRODUCTS_SCHEMA = "country string, description string, units bigint, rank int"
SALES_TREND_SCHEMA = "year_month string, revenue decimal(38,3)"
