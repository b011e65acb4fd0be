"""Column expressions for cleaning raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim spaces; an empty result becomes null."""
    trimmed = F.trim(col(c))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def typed(c, dtype: str) -> Column:
    """Trimmed text cast to ``dtype``; empty or malformed values become null."""
    return blank_to_null(c).try_cast(dtype)


def money_text(c, dtype: str = "decimal(12,2)") -> Column:
    """Broker price text such as ``'1,234.50'`` as a decimal; empty text is null."""
    return typed(F.regexp_replace(col(c), ",", ""), dtype)


def iso_seconds(c) -> Column:
    """The first 19 characters of an ISO date-time text as a zoneless timestamp.

    Drops milliseconds and any ``+05:30`` offset, as the broker's order times carry either.
    """
    return F.substring(col(c), 1, 19).try_cast("timestamp_ntz")


def strip_units(c) -> Column:
    """Report cell without ``' %'``, ``'%'``, ``'₹'`` or ``' Days'``; empty or ``NA`` becomes null."""
    v = F.regexp_replace(col(c), "( %|%|₹| Days)", "")
    v = F.trim(v)
    return F.when((v == "") | (v == "NA"), F.lit(None)).otherwise(v)
