"""Column expressions that read contract fields out of trading symbols.

Symbols look like ``NIFTY24JAN21700CE`` (monthly), ``NIFTY2411821700CE`` (weekly:
yy, month code, day), ``BANKNIFTY24FEBFUT`` (future) or ``<STOCK>24FEB1250PE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickspark.functions.text import col

# Index underlyings, longest first so BANKNIFTY and FINNIFTY win over NIFTY.
INDEX_UNDERLYINGS = ["BANKNIFTY", "FINNIFTY", "NIFTY"]

# Strike step of each traded index (points between listed strikes).
INDEX_STRIKE_STEP = {"NIFTY": 50, "BANKNIFTY": 100}

# Option type codes of the instrument master.
OPTION_TYPE_CODES = {3: "CE", 4: "PE"}

# Instrument type codes of the instrument master.
FUTURE, OPTION, EQUITY = 1, 2, 8


def bar_underlying(name) -> Column:
    """NIFTY or BANKNIFTY by prefix (NIFTY tried first), else null; as the option loader does."""
    n = col(name)
    return (
        F.when(n.startswith("NIFTY"), F.lit("NIFTY"))
        .when(n.startswith("BANKNIFTY"), F.lit("BANKNIFTY"))
    )


def bar_option_type(name) -> Column:
    """'CE' when the symbol contains CE anywhere, else 'PE' when it contains PE, else null."""
    n = col(name)
    return F.when(n.contains("CE"), F.lit("CE")).when(n.contains("PE"), F.lit("PE"))


def bar_strike(name) -> Column:
    """First five of the last seven characters, letters removed, as a number.

    This is the loader's positional rule; it misreads six-digit strikes and some
    four-digit ones, and is kept as is so stored history stays comparable.
    """
    piece = F.left(F.right(col(name), F.lit(7)), F.lit(5))
    return F.regexp_replace(piece, r"\p{Alpha}", "").try_cast("bigint")


def instrument_type_of(name) -> Column:
    """1 for futures (…FUT), 2 for options (…CE / …PE), else 8 (equity)."""
    n = col(name)
    return (
        F.when(n.endswith("FUT"), F.lit(FUTURE))
        .when(n.endswith("CE") | n.endswith("PE"), F.lit(OPTION))
        .otherwise(F.lit(EQUITY))
    )


def symbol_underlying(name) -> Column:
    """Index name by longest matching prefix, else the leading letters, '&' and '-' of the symbol."""
    n = col(name)
    expr = F.regexp_extract(n, r"^([A-Za-z&\-]+)", 1)
    for index in reversed(INDEX_UNDERLYINGS):
        expr = F.when(n.startswith(index), F.lit(index)).otherwise(expr)
    return expr


def option_type_label(code) -> Column:
    """Master option-type code 3 / 4 as CE / PE, anything else null."""
    c = col(code)
    return F.when(c == 3, F.lit("CE")).when(c == 4, F.lit("PE"))


def option_type_code(label) -> Column:
    """CE / PE as the master's 3 / 4."""
    c = col(label)
    return F.when(c == "CE", F.lit(3)).when(c == "PE", F.lit(4))
