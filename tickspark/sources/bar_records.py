"""Bars stored as one packed text ``(name,datetime,open,high,low,close,volume,oi)``.

Some loads kept a whole bar in one text column. The repair strips the outer
parentheses, splits on commas and types the eight fields; empty fields are
null, and a text with a field count other than eight keeps only its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.text import typed

PACKED_FIELDS = [
    ("name", "string"),
    ("datetime", "timestamp_ntz"),
    ("open", "decimal(12,2)"),
    ("high", "decimal(12,2)"),
    ("low", "decimal(12,2)"),
    ("close", "decimal(12,2)"),
    ("volume", "bigint"),
    ("oi", "bigint"),
]


def bar_record_repair(packed: DataFrame, column: str = "packed") -> DataFrame:
    """One typed bar per packed text (repeats stay)."""
    body = F.regexp_replace(F.regexp_replace(F.col(column), r"^\(", ""), r"\)$", "")
    parts = F.split(body, ",", -1)
    whole = F.size(parts) == len(PACKED_FIELDS)
    cols = []
    for i, (name, dtype) in enumerate(PACKED_FIELDS):
        value = typed(F.get(parts, i), dtype)
        cols.append((value if i == 0 else F.when(whole, value)).alias(name))
    return packed.select(*cols)
