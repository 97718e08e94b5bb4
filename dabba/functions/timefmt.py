"""Time text and time arithmetic.

Jobs run with the session time zone set to UTC (see ``dabba.session``), so
``date_format`` renders UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds and ``+00:00``; the fraction is left
    out when it is zero. Null stays null."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(text, r"\.000000$", ""), F.lit("+00:00"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def minutes_between_cols(later: str, earlier: str) -> Column:
    """``later - earlier`` in minutes, for two timestamp columns."""
    return seconds_between(F.col(later), F.col(earlier)) / F.lit(60.0)
