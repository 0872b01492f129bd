"""SQL building blocks shared by the SQL statements kept beside the plans (DuckDB dialect)."""

# Invoice time read as M/d/yyyy H:mm or yyyy-MM-dd HH:mm:ss, no zone shift.
INVOICE_TIME = (
    "COALESCE(try_strptime(invoice_date, '%m/%d/%Y %H:%M'), try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'))"
)
PRICE = "CAST(price AS DECIMAL(18,3))"
AMOUNT = "CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,3)) AS DECIMAL(29,3))"
IS_CLEAN = "customer_id IS NOT NULL AND invoice IS NOT NULL AND NOT starts_with(invoice, 'C') AND quantity > 0"

CLEAN_LINES = f"""
SELECT invoice, stock_code, description, quantity, {PRICE} AS price, {AMOUNT} AS amount,
       CAST({INVOICE_TIME} AS DATE) AS invoice_day, customer_id, country, ingested_at,
       {INVOICE_TIME} AS invoice_time, strftime(CAST({INVOICE_TIME} AS DATE), '%Y-%m') AS year_month
FROM invoice_lines
WHERE {IS_CLEAN}
"""


def with_clean(body: str) -> str:
    """Prefix a statement with the ``clean`` common table expression."""
    return f"WITH clean AS ({CLEAN_LINES})\n{body}"
