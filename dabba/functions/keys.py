"""Normalised grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def city_key(city: Column) -> Column:
    """City as a grouping key: lower-cased and trimmed; null or empty is null."""
    return F.nullif(F.lower(F.trim(city)), F.lit(""))


def is_blank(text: Column) -> Column:
    """True when the text is null, empty or only white space."""
    return text.isNull() | text.rlike(r"^\s*$")


def upper_trim(text: Column) -> Column:
    """Upper-cased trimmed text; null stays null."""
    return F.upper(F.trim(text))
