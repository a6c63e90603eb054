"""Date arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col


def age_in_years(at: str | Column, birth: str | Column) -> Column:
    """Birthday-accurate age in whole years at ``at`` (time of day ignored), as a long.

    Year difference, minus one when the (month, day) of ``at`` precedes the
    (month, day) of the birth date. A 29 February birthday is therefore reached
    on 1 March in common years. A null input gives null.
    """
    a, b = as_col(at), as_col(birth)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - before_birthday.cast("int")).cast("long")


def epoch_seconds(col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a ``timestamp_ntz``, with no zone applied."""
    c = as_col(col)
    return (
        F.unix_date(F.to_date(c)).cast("long") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    )


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later − earlier) in hours as a fraction, for ``timestamp_ntz`` columns."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(3600.0)


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """(later − earlier) in minutes as a double, for ``timestamp_ntz`` columns."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(60.0)
