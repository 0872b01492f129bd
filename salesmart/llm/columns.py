"""Names for columns that operators add while they work."""

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores before it as it takes to differ from all columns of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
