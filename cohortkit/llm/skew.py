"""Column expressions that spread the rows of very frequent keys over many tasks.

Rows carry a small salt. A group's aggregate remembers which salts occur in it
(one bit each), and is then repeated once per salt that occurs, so joining the
result back to the rows by (key, salt) splits a hot key into ``SALTS`` parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 60


def salt_of(*cols) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(SALTS)).cast("int")


def salt_bit(salt) -> Column:
    """For ``bit_or``: the set of salts that occur in a group."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(salt) if isinstance(salt, str) else salt)


def repeat_by_salt(groups: DataFrame, salts: str, salt: str) -> DataFrame:
    """One row per group and salt in its set ``salts``, named ``salt``."""
    held = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda i: F.col(salts).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i)) != 0)
    return groups.withColumn(salt, F.explode(held)).drop(salts)
