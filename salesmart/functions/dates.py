"""Invoice time parsing.

Shop systems write the invoice time as ``M/d/yyyy H:mm`` (no zero padding,
24-hour clock) or, for some invoices, ``yyyy-MM-dd HH:mm:ss``.  The text is a
local wall-clock time with no zone, so it is parsed straight into
``timestamp_ntz``: the result never depends on the session time zone, and a
time that falls in a daylight-saving gap is kept as written instead of being
shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts as datetime patterns.
US_PATTERN = "M/d/yyyy H:mm"  # month, day and hour with or without a leading zero, 24-hour clock
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def invoice_time(c: str | Column = "invoice_date", strict: bool = True) -> Column:
    """Invoice time text -> ``timestamp_ntz``.

    The layout is chosen by the presence of a slash, then the text is parsed
    as a wall-clock time with no zone.  Null text gives null.  Text readable in
    neither layout, or naming an impossible time (February 30, hour 24),
    raises an error quoting the text when ``strict``; otherwise it gives null.
    """
    text = _col(c)
    us = F.to_timestamp_ntz(text, F.lit(US_PATTERN))
    iso = F.to_timestamp_ntz(text, F.lit(ISO_PATTERN))
    slash = text.contains("/")
    if strict:
        return F.when(slash, us).otherwise(iso)
    # try_to_timestamp only tests readability (its zone-dependent value is not used).
    readable_us = F.try_to_timestamp(text, F.lit(US_PATTERN)).isNotNull()
    readable_iso = F.try_to_timestamp(text, F.lit(ISO_PATTERN)).isNotNull()
    return F.when(slash & readable_us, us).when(~slash & readable_iso, iso)


def readable_time(c: str | Column = "invoice_date") -> Column:
    """Whether a text is an invoice time in one of the two layouts; false for null."""
    text = _col(c)
    readable = lambda pattern: F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(text.contains("/"), readable(US_PATTERN)).otherwise(readable(ISO_PATTERN))


def invoice_day(c: str | Column = "invoice_date", strict: bool = True) -> Column:
    """Calendar date of the invoice time (time of day dropped, no zone shift)."""
    return invoice_time(c, strict).cast("date")


def year_month(day: str | Column = "invoice_day") -> Column:
    """``yyyy-MM`` key of a date or ``timestamp_ntz``; null stays null."""
    d = _col(day).cast("date")
    return F.concat(
        F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0")
    )
