"""The as-of lookup and the interval counter against brute force on seeded random rows.

Keys are skewed on purpose: one key holds about a third of all rows, and times
collide so that ties, same-day neighbours and equal-time probes all occur.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.asof import asof_lookup
from cohortkit.operators.intervals import active_counts
from cohortkit.operators.reports import descriptions_by_year, top_descriptions

BASE = dt.datetime(2015, 1, 1)


def _key(rng):
    return "hot" if rng.random() < 0.33 else f"k{rng.randrange(20)}"


def _time(rng):
    # Coarse grid so that equal instants and equal days are common.
    return BASE + dt.timedelta(days=rng.randrange(60), hours=rng.choice([0, 6, 12]))


@pytest.mark.parametrize("direction,inclusive", [("next", False), ("next", True), ("prev", False), ("prev", True)])
def test_asof_matches_brute_force(spark, direction, inclusive):
    rng = random.Random(7)
    events = {}
    for _ in range(400):
        k, t = _key(rng), _time(rng)
        events.setdefault((k, t), f"id{rng.randrange(1000):04d}")
    probes = sorted({(_key(rng), _time(rng)) for _ in range(300)})
    ev = spark.createDataFrame([(k, t, i) for (k, t), i in events.items()], "k string, t timestamp_ntz, id string")
    pr = spark.createDataFrame(probes, "k string, p timestamp_ntz")
    got = {
        (r["k"], r["p"]): (None if r["match"] is None else (r["match"]["t"], r["match"]["id"]))
        for r in asof_lookup(pr, ev, ["k"], "p", "t", ["id"], direction=direction, inclusive=inclusive).collect()
    }
    for k, p in probes:
        if direction == "next":
            cands = [(t, i) for (kk, t), i in events.items() if kk == k and (t >= p if inclusive else t > p)]
            want = min(cands) if cands else None
        else:
            cands = [(t, i) for (kk, t), i in events.items() if kk == k and (t <= p if inclusive else t < p)]
            want = max(cands) if cands else None
        assert got[(k, p)] == want, (k, p)


def test_active_counts_match_brute_force(spark):
    rng = random.Random(11)
    day0 = dt.date(2010, 1, 1)
    intervals = []
    for _ in range(600):
        k = _key(rng)
        start = day0 + dt.timedelta(days=rng.randrange(900))
        stop = None if rng.random() < 0.4 else start + dt.timedelta(days=rng.randrange(-20, 400))
        if rng.random() < 0.05:
            start = None
        intervals.append((k, start, stop, rng.random() < 0.3))
    points = sorted({(_key(rng), day0 + dt.timedelta(days=rng.randrange(-30, 1000))) for _ in range(400)})
    iv = spark.createDataFrame(intervals, "k string, s date, e date, flag boolean")
    pts = spark.createDataFrame(points, "k string, d date")
    res = active_counts(pts, "d", "k", [(iv, "s", "e", {"n": F.lit(1), "flagged": F.col("flag").cast("int")})])
    got = {(r["k"], r["d"]): (r["n"], r["flagged"]) for r in res.collect()}
    for k, d in points:
        act = [f for kk, s, e, f in intervals if kk == k and s is not None and s < d and (e is None or e >= d)]
        assert got[(k, d)] == (len(act), sum(act)), (k, d)


def test_medication_use_matches_brute_force(spark):
    """Encounters are counted once per description and year, also those recorded under several days or without an id."""
    rng = random.Random(13)
    day0 = dt.datetime(2014, 6, 1)
    stays = [(_key(rng), rng.choice([None, *(f"e{n}" for n in range(150))]), day0 + dt.timedelta(days=rng.randrange(900))) for _ in range(400)]
    meds = []
    for _ in range(300):
        start = (day0 + dt.timedelta(days=rng.randrange(-200, 900))).date()
        stop = rng.choice([None, start + dt.timedelta(days=rng.randrange(-5, 500))])
        meds.append((_key(rng), rng.choice([None, "a", "b", "c", "d"]), start, stop))
    cohort = spark.createDataFrame(stays, "patient_id string, encounter_id string, encounter_start_timestamp timestamp_ntz")
    medications = spark.createDataFrame(
        meds, "patient_id string, medication_description string, medication_start_date date, medication_stop_date date"
    )
    used = {
        (name, p, e, t.year)
        for p, e, t in stays
        for q, name, start, stop in meds
        if p == q and name and start < t.date() and (stop is None or stop >= t.date())
    }

    def counts(rows):
        return len({(p, e) for _, p, e, _ in rows if e}), len({p for _, p, _, _ in rows})

    total = {name: counts([u for u in used if u[0] == name]) for name in "abcd"}
    found = top_descriptions(cohort, medications).collect()
    assert {r.medication_description: (r.encounter_count, r.patient_count) for r in found} == total
    yearly = {(y, name): counts([u for u in used if u[0] == name and u[3] == y]) for name, _, _, y in used}
    found = descriptions_by_year(cohort, medications).collect()
    assert {(r.year, r.medication_description): (r.encounter_count, r.patient_count) for r in found} == yearly
