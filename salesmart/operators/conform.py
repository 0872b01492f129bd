"""Spellings on raw lines mapped to the reference lists of markets and products."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A reference list with no more keys than this is sent to all tasks.  Beyond it Spark picks the join by size.
BROADCAST_KEYS = 200_000


@pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode NFC, for which Spark has no function.  Batches of ASCII text pass through."""
    return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


def spelling_key(text: Column) -> Column:
    """Equal for texts that differ only in Unicode form, case, outer spaces or the length of runs of spaces."""
    return F.trim(F.regexp_replace(F.lower(composed(text)), " {2,}", " "))


def _lookup(reference: DataFrame, text: str, value: str, key: str) -> DataFrame:
    """For each spelling key, the reference rows it may stand for: their texts and values, in order of the value."""
    keyed = reference.where(F.col(text).isNotNull()).select(spelling_key(F.col(text)).alias(key), F.struct(F.col(value).alias("value"), F.col(text).alias("text")).alias("row"))
    found = keyed.groupBy(key).agg(F.array_sort(F.collect_list("row")).alias(f"{key}_rows"))
    return F.broadcast(found) if reference.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS else found


def _best(rows: Column, text: Column) -> Column:
    """The value whose text is exactly equal, or else the smallest."""
    equal = F.filter(rows, lambda r: r["text"] == text)
    return F.when(F.size(equal) > 0, equal[0]["value"]).otherwise(rows[0]["value"])


def conform_lines(lines: DataFrame, markets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``market``, ``catalog_code`` and ``matched_by`` to each line, from its country, stock code and description.

    Texts match by :func:`spelling_key`.  If several markets or codes match, an exactly equal text wins, then the smallest.
    A line whose stock code matches none takes the code of the catalog row with its description, unless several rows
    share that.  A null text matches nothing.
    """
    keyed = lines.withColumns(
        {"_country": spelling_key(F.col("country")), "_code": spelling_key(F.col("stock_code")), "_text": spelling_key(F.col("description"))}
    )
    joined = (
        keyed.join(_lookup(markets, "country", "country", "_country"), "_country", "left")
        .join(_lookup(catalog, "stock_code", "stock_code", "_code"), "_code", "left")
        .join(_lookup(catalog, "description", "stock_code", "_text"), "_text", "left")
    )
    by_code = _best(F.col("_code_rows"), F.col("stock_code"))
    by_text = F.when(F.size("_text_rows") == 1, F.col("_text_rows")[0]["value"])
    market = _best(F.col("_country_rows"), F.col("country"))
    found = joined.select(*lines.columns, market.alias("market"), by_code.alias("_by_code"), by_text.alias("_by_text"))
    return found.select(
        *lines.columns,
        "market",
        F.coalesce("_by_code", "_by_text").alias("catalog_code"),
        F.when(F.col("_by_code").isNotNull(), "code").when(F.col("_by_text").isNotNull(), "description").alias("matched_by"),
    )
