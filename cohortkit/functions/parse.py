"""Column expressions that turn exported text into typed values.

Every raw column arrives as text. These helpers stay inside Spark's built-in
expression set (regex guards plus ``try_cast``), so they run in whole-stage
codegen and never raise on dirty input: anything that is not a valid value of
the documented layout becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col

# The literal the export writes for a missing value.
SENTINEL = "NA"

# Strict layouts accepted for calendar dates and wall-clock times.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
MINUTE_ZULU_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})Z\z"
SECOND_ZULU_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z\z"
SPACED_SECOND_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def na_to_null(col: str | Column) -> Column:
    """Null when the text is exactly the sentinel ``NA``; every other text is kept verbatim."""
    c = as_col(col)
    return F.when(c == F.lit(SENTINEL), F.lit(None).cast("string")).otherwise(c)


def parse_date(col: str | Column) -> Column:
    """A valid calendar date written exactly ``yyyy-MM-dd``, else null."""
    c = as_col(col)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_timestamp(col: str | Column, allow_bare_date: bool = True) -> Column:
    """Wall-clock time from ``yyyy-MM-ddTHH:mmZ``, ``yyyy-MM-ddTHH:mm:ssZ`` or ``yyyy-MM-dd HH:mm:ss``.

    With ``allow_bare_date`` a valid ``yyyy-MM-dd`` reads as midnight. The trailing
    ``Z`` marks UTC and is dropped without a zone shift, so the result is a
    ``timestamp_ntz``. Impossible dates or times and any other text become null.
    """
    c = as_col(col)
    canonical = (
        F.when(c.rlike(MINUTE_ZULU_PATTERN), F.regexp_replace(c, MINUTE_ZULU_PATTERN, "$1 $2:00"))
        .when(c.rlike(SECOND_ZULU_PATTERN), F.regexp_replace(c, SECOND_ZULU_PATTERN, "$1 $2"))
        .when(c.rlike(SPACED_SECOND_PATTERN), c)
    )
    if allow_bare_date:
        canonical = canonical.when(c.rlike(DATE_PATTERN), F.concat(c, F.lit(" 00:00:00")))
    return canonical.try_cast("timestamp_ntz")


def date_prefix(col: str | Column) -> Column:
    """The date in the first ten characters when they form a valid ``yyyy-MM-dd``, else null."""
    return parse_date(F.substring(as_col(col), 1, 10))


def is_sentinel_variant(col: str | Column) -> Column:
    """True when the value as text, ASCII-space trimmed and lower-cased, reads ``na``."""
    return F.lower(F.trim(as_col(col).cast("string"))) == F.lit("na")


def fold_text(col: str | Column) -> Column:
    """Unicode-whitespace trim, collapse inner whitespace runs to one space, lower-case."""
    c = F.regexp_replace(as_col(col), r"\p{IsWhite_Space}+", " ")
    c = F.regexp_replace(c, r"^ | $", "")
    return F.lower(c)
