"""Point-in-interval operators: which open-ended intervals are active on a given day.

An interval ``[start, stop]`` of dates is *active* on day ``d`` when
``start < d`` and ``stop`` is null (still running) or ``stop >= d``. A
medication starting on ``d`` is not active that day; one stopping on ``d`` is.

Two forms are provided:

* :func:`active_pairs` lists every (point, interval) pair. Its output is
  inherently the size of the pairing, so it is used only where the pairs are
  the result, or where the calendar bounds them. Keys with many pairs to compare
  are found first, and the join splits each into as many parts as these need;
  all others are joined whole.
* :func:`active_counts` returns, per (key, day), the number of active
  intervals for several measures **without forming pairs**. Each interval
  becomes a +1 event on ``start + 1`` and a −1 event on ``stop + 1``; the count
  on day ``d`` is the prefix sum of events up to ``d``. Events are first summed
  per (key, day), then prefix-summed with two windows whose partitions are
  bounded by the calendar, not the data: (key) over years and (key, year) over
  days. A hot key therefore costs the same as any other key with the same span.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import stored_table

_DAY = "__day"
_YEAR = "__year"
_KIND = "__kind"
_POINT_DAY, _PARTS, _PART = "__point_day", "__parts", "__part"

#: Pairs of one key that one task compares.
PART_PAIRS = 50_000_000


def active_condition(day: Column, start: Column, stop: Column) -> Column:
    """``start < day`` and (``stop`` null or ``stop >= day``); null start never matches."""
    return start.isNotNull() & (start < day) & (stop.isNull() | (stop >= day))


def active_pairs(
    points: DataFrame, intervals: DataFrame, key: str, point_day: Column, start: str, stop: str, part_pairs: int = PART_PAIRS
) -> DataFrame:
    """Every pair of a point row and an interval row of the same key active on the point's day.

    ``points`` keeps all its columns (repeated point rows repeat their pairs);
    interval columns are appended. Column names of the two sides must not
    clash apart from ``key``. A key with more than ``part_pairs`` pairs to compare
    is dealt over so many parts, by a hash of the interval row, and only its
    points are repeated, once per part.
    """
    live = intervals.where(F.col(start).isNotNull())
    sizes = [rows.groupBy(key).agg(F.count(F.lit(1)).alias(n)) for rows, n in ((live, "__intervals"), (points, "__points"))]
    parts = F.ceil(F.col("__intervals") * F.col("__points") / part_pairs).cast("int")
    # Few rows, of known size once stored, so Spark broadcasts them.
    heavy = stored_table(sizes[0].join(sizes[1], key).select(key, parts.alias(_PARTS)).where(F.col(_PARTS) > 1))
    total = heavy.agg(F.sum(_PARTS)).first()[0]
    parts = F.coalesce(_PARTS, F.lit(1))
    iv = live.join(heavy, key, "left").withColumn(_PART, F.pmod(F.xxhash64(*[F.col(c) for c in intervals.columns]), parts).cast("int"))
    pt = points.withColumn(_POINT_DAY, point_day).join(heavy, key, "left")
    pt = pt.withColumn(_PART, F.explode(F.sequence(F.lit(0), parts - 1)))
    if total:
        # The parts are small in bytes and large in work. Without a fixed number of partitions, many would be merged into one task.
        tasks = total + int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pt, iv = pt.repartition(tasks, key, _PART), iv.repartition(tasks, key, _PART)
    on = (pt[key] == iv[key]) & (pt[_PART] == iv[_PART]) & active_condition(pt[_POINT_DAY], iv[start], iv[stop])
    return pt.join(iv, on).select(*[pt[c] for c in points.columns], *[iv[c] for c in intervals.columns if c != key])


def longest_intervals(intervals: DataFrame, by: Sequence[str], stop: str) -> DataFrame:
    """Per group of ``by``, the latest stop; null, which is never over, comes last of all."""
    return intervals.groupBy(*by).agg(F.when(F.count(stop) == F.count(F.lit(1)), F.max(stop)).alias(stop))


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def interval_events(intervals: DataFrame, key: str | Sequence[str], start: str, stop: str, weights: Mapping[str, Column]) -> DataFrame:
    """(key, day, one column per weight) events: +w on start + 1, −w on stop + 1, summed per (key, day).

    Intervals with a null start, or a stop on or before the start, are never
    active and produce no events.
    """
    keys = _keys(key)
    live = intervals.where(
        F.col(start).isNotNull() & (F.col(stop).isNull() | (F.col(stop) > F.col(start)))
    ).select(*keys, start, stop, *[w.cast("long").alias(n) for n, w in weights.items()])
    names = list(weights)
    opens = live.select(*keys, F.date_add(start, 1).alias(_DAY), *[F.col(n) for n in names])
    closes = live.where(F.col(stop).isNotNull()).select(
        *keys, F.date_add(stop, 1).alias(_DAY), *[(-F.col(n)).alias(n) for n in names]
    )
    return opens.unionByName(closes).groupBy(*keys, _DAY).agg(*[F.sum(n).alias(n) for n in names])


def prefix_at_days(events: DataFrame, points: DataFrame, key: str | Sequence[str], point_day: str, names: Sequence[str]) -> DataFrame:
    """Distinct (key, point_day) of ``points`` with the sum of event columns on days ``<= point_day``.

    ``events`` is (key, ``__day``, names...) with at most one row per (key, day).
    """
    names = list(names)
    keys = _keys(key)
    pts = points.select(*keys, F.col(point_day).alias(_DAY)).where(F.col(_DAY).isNotNull()).distinct()
    pts = pts.withColumn(_YEAR, F.year(_DAY))
    ev = events.withColumn(_YEAR, F.year(_DAY))
    zeros = [F.lit(0).cast("long").alias(n) for n in names]

    # Years before the point's year: one row per (key, year) on each side.
    year_ev = ev.groupBy(*keys, _YEAR).agg(*[F.sum(n).alias(n) for n in names]).withColumn(_KIND, F.lit(1))
    year_pt = pts.select(*keys, _YEAR).distinct().select(*keys, _YEAR, *zeros, F.lit(0).alias(_KIND))
    w_year = Window.partitionBy(*keys).orderBy(_YEAR, _KIND).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_year = (
        year_pt.unionByName(year_ev)
        .select(*keys, _YEAR, _KIND, *[F.sum(n).over(w_year).alias(n) for n in names])
        .where(F.col(_KIND) == 0)
        .select(*keys, _YEAR, *[F.col(n).alias("__y_" + n) for n in names])
    )

    # Days of the point's year up to and including the point's day.
    day_ev = ev.select(*keys, _YEAR, _DAY, *names, F.lit(0).alias(_KIND))
    day_pt = pts.select(*keys, _YEAR, _DAY, *zeros, F.lit(1).alias(_KIND))
    w_day = Window.partitionBy(*keys, _YEAR).orderBy(_DAY, _KIND).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_year = (
        day_ev.unionByName(day_pt)
        .select(*keys, _YEAR, _DAY, _KIND, *[F.sum(n).over(w_day).alias(n) for n in names])
        .where(F.col(_KIND) == 1)
        .select(*keys, _YEAR, _DAY, *[F.col(n).alias("__d_" + n) for n in names])
    )
    out = in_year.join(before_year, [*keys, _YEAR], "left")
    return out.select(
        *keys,
        F.col(_DAY).alias(point_day),
        *[(F.coalesce(F.col("__y_" + n), F.lit(0)) + F.col("__d_" + n)).cast("long").alias(n) for n in names],
    )


def active_counts(
    points: DataFrame,
    point_day: str,
    key: str | Sequence[str],
    sources: Sequence[tuple[DataFrame, str, str, Mapping[str, Column]]],
) -> DataFrame:
    """Distinct (key, point_day) of ``points`` with one active-interval count per measure.

    ``sources`` lists ``(intervals, start, stop, {measure: weight})``; measures
    sharing an interval table are computed from one pass over it, and each
    table may be prepared differently (for example reduced to distinct codes).
    Counts are exact and no point × interval pairs are formed.
    """
    names = [n for _, _, _, weights in sources for n in weights]
    keys = _keys(key)
    events = None
    for iv, start, stop, weights in sources:
        ev = interval_events(iv, key, start, stop, weights)
        ev = ev.select(*keys, _DAY, *[(F.col(n) if n in weights else F.lit(0).cast("long")).alias(n) for n in names])
        events = ev if events is None else events.unionByName(ev)
    if len(sources) > 1:
        events = events.groupBy(*keys, _DAY).agg(*[F.sum(n).alias(n) for n in names])
    return prefix_at_days(events, points, key, point_day, names)
