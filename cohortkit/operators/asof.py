"""As-of lookup: for each probe time, the nearest event of the same key before or after it.

Spark has no as-of join, and the obvious band join (``key`` equi-join plus a
time range) compares every pair of rows within a key, which is quadratic for a
key that holds a large share of the data. This operator instead runs two
window passes whose partitions are bounded by the *time span*, not by the data:

1. within each (key, calendar day), probes and events are sorted together and
   each probe picks the nearest event of that day;
2. each day's first (or last) event is carried to probes on other days with a
   window over (key) whose rows are one per *distinct day*, so its size is at
   most the number of days in the span, however many rows the key has.

Both windows use growing frames (``unboundedPreceding`` to ``-1``), which Spark
evaluates in one pass per partition. Events must be unique per (key, time);
callers aggregate ties first (for example to the smallest id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_T = "__asof_t"
_DAY = "__asof_day"
_KIND = "__asof_kind"
_HIT = "__asof_hit"


def asof_lookup(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    probe_time: str,
    event_time: str,
    payload: Sequence[str],
    direction: str = "next",
    inclusive: bool = False,
    out: str = "match",
) -> DataFrame:
    """Distinct (key, probe_time) of ``probes`` with struct column ``out`` = the nearest event.

    ``direction="next"`` finds the earliest event at a time after the probe
    (``>`` or, with ``inclusive``, ``>=``); ``"prev"`` the latest event before it
    (``<`` or ``<=``). The struct holds ``event_time`` and the ``payload``
    columns; it is null when no event qualifies. Null probe times and null event
    times never match.
    """
    key = list(key)
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    nxt = direction == "next"

    p = (
        probes.where(F.col(probe_time).isNotNull())
        .select(*key, F.col(probe_time).alias(_T))
        .distinct()
        .withColumn(_DAY, F.to_date(_T))
    )
    e = events.where(F.col(event_time).isNotNull()).select(
        *key,
        F.col(event_time).alias(_T),
        F.struct(F.col(event_time).alias(event_time), *[F.col(c) for c in payload]).alias(_HIT),
    ).withColumn(_DAY, F.to_date(_T))

    # Ordering of a probe relative to an event at the same instant decides strictness.
    # In scan order an event placed before the probe can be seen by it.
    event_first = inclusive if not nxt else not inclusive
    probe_kind, event_kind = (1, 0) if event_first else (0, 1)

    null_hit = F.lit(None).cast(e.schema[_HIT].dataType)
    same_day_rows = p.select(*key, _DAY, _T, F.lit(probe_kind).alias(_KIND), null_hit.alias(_HIT)).unionByName(
        e.select(*key, _DAY, _T, F.lit(event_kind).alias(_KIND), _HIT)
    )
    order = [F.col(_T), F.col(_KIND)]
    if nxt:
        # Scan backwards so that "the first event after" becomes "the last event seen".
        order = [F.col(_T).desc(), F.col(_KIND).desc()]
    w_day = Window.partitionBy(*key, _DAY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    kind_for_probe = probe_kind
    same_day = (
        same_day_rows.withColumn("__same", F.last(_HIT, ignorenulls=True).over(w_day))
        .where(F.col(_KIND) == kind_for_probe)
        .select(*key, _T, _DAY, "__same")
    )

    # Other days: one row per (key, day) carrying that day's first or last event.
    pick = F.min(_HIT) if nxt else F.max(_HIT)
    day_events = e.groupBy(*key, _DAY).agg(pick.alias(_HIT))
    probe_days = p.select(*key, _DAY).distinct()
    # A probe never takes an event from its own day here, so same-day events sort on the far side.
    d_probe_kind, d_event_kind = (1, 0) if nxt else (0, 1)
    day_rows = probe_days.select(*key, _DAY, F.lit(d_probe_kind).alias(_KIND), null_hit.alias(_HIT)).unionByName(
        day_events.select(*key, _DAY, F.lit(d_event_kind).alias(_KIND), _HIT)
    )
    d_order = [F.col(_DAY), F.col(_KIND)]
    if nxt:
        d_order = [F.col(_DAY).desc(), F.col(_KIND).desc()]
    w_key = Window.partitionBy(*key).orderBy(*d_order).rowsBetween(Window.unboundedPreceding, -1)
    other_day = (
        day_rows.withColumn("__other", F.last(_HIT, ignorenulls=True).over(w_key))
        .where(F.col(_KIND) == d_probe_kind)
        .select(*key, _DAY, "__other")
    )

    res = same_day.join(other_day, [*key, _DAY], "left")
    return res.select(*key, F.col(_T).alias(probe_time), F.coalesce("__same", "__other").alias(out))


def within(match: Column, field: str, lower: Column | None = None, upper: Column | None = None) -> Column:
    """True when the matched struct's ``field`` lies in the given closed bounds (null match → false)."""
    v = match.getField(field)
    cond = v.isNotNull()
    if lower is not None:
        cond = cond & (v >= lower)
    if upper is not None:
        cond = cond & (v <= upper)
    return cond
