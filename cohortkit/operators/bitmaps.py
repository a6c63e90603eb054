"""A small set of bits that rules out most rows without a partner before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col

#: 64-bit words in a set: 2 MB are broadcast, whatever the number of members.
WORDS = 2**18


def with_bits(rows: DataFrame, members: DataFrame, name: str = "bits") -> DataFrame:
    """``rows`` with the set of the 64-bit hashes in the single column of ``members``, for :func:`may_hold`.

    The set is one row of fixed size, so joining it to all rows multiplies nothing.
    """
    slot = F.pmod(F.col(members.columns[0]), F.lit(64 * WORDS))
    some = members.select(F.floor(slot / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")).alias("bits"))
    none = rows.sparkSession.range(WORDS).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = some.union(none).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = words.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda w: w.bits).alias(name))
    return rows.crossJoin(F.broadcast(table))


def may_hold(name: str, key: Column | str) -> Column:
    """Whether the set ``name`` may hold the hash ``key``. False is certain; true must be checked by a join.

    Up to a few million members most other hashes are ruled out. A far larger
    set rules out nothing: results stay the same and only the saving is lost.
    """
    slot = F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(64 * WORDS))
    word = F.get(F.col(name), F.floor(slot / 64).cast("int"))
    return F.call_function("shiftrightunsigned", word, (slot % 64).cast("int")).bitwiseAND(F.lit(1)) == 1


def rows_of(rows: DataFrame, members: DataFrame, on: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``on`` columns equal those of some row of ``members``, as a semi join gives.

    For members that are few among all: most other rows are dropped where they
    are read, so the join shuffles little more than it returns.
    """
    members = members.select(*on).distinct()
    some = with_bits(rows, members.select(F.xxhash64(*on)), "__bits").where(may_hold("__bits", F.xxhash64(*on)))
    # A semi join would be moved before the filter and shuffle all rows.
    return some.drop("__bits").join(members, list(on)).select(*map(as_col, rows.columns))
