"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: str | Column) -> Column:
    """Accept a column name or a Column; names are backtick-quoted so dots stay literal."""
    if isinstance(col, Column):
        return col
    return F.col(quote(col))


def quote(name: str) -> str:
    """Backtick-quote a column name such as ``CODE.x`` so it is not read as a struct field."""
    return "`" + name.replace("`", "``") + "`"


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")


def days(n: int) -> Column:
    """A day-time interval of exactly ``n`` × 24 hours."""
    return F.make_dt_interval(F.lit(n))


def contains_any(col: str | Column, tokens: Iterable[str]) -> Column:
    """True when the lower-cased text contains any token as a literal substring.

    Tokens are lower-cased literals, never patterns, so ``%`` or ``_`` in a token
    match only themselves.
    """
    c = F.lower(as_col(col))
    cond = F.lit(False)
    for tok in tokens:
        cond = cond | c.contains(F.lit(tok.lower()))
    return cond
