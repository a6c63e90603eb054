"""Days paired with medications: equal to brute force, spread over many tasks, and no more pairs than the result needs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.cohort import opioid_matches
from cohortkit.operators.delivery import medications_by_day_pairs
from cohortkit.operators.intervals import active_pairs
from cohortkit.operators.quality import keyword_hits
from cohortkit.spec import OVERDOSE_STUDY
from tests.conftest import assert_same_rows, spark_rows

MEDICATIONS = "patient_id string, medication_code string, medication_description string, medication_start_date date, medication_stop_date date"


def _day(n):
    return None if n is None else dt.date(2020, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def histories(spark):
    """Index rows, some keys with several days, and medications, some repeated, endless or inverted."""
    rng = random.Random(11)
    index = [(rng.choice("pq"), f"e{rng.randrange(12)}", dt.datetime(2020, 1, 1 + rng.randrange(25), 9)) for _ in range(40)]
    drugs = ["Fentanyl patch", "HYDROMORPHONE", "Aspirin"]
    meds = [(rng.choice("pqr"), rng.choice([None, "1", "2"]), rng.choice(drugs), _day(rng.choice([None, *range(25)])), _day(rng.choice([None, *range(25)]))) for _ in range(150)]
    frames = spark.createDataFrame(index, "patient_id string, encounter_id string, encounter_start_timestamp timestamp_ntz"), spark.createDataFrame(meds, MEDICATIONS)
    active = {(i[:2], m) for i in index for m in meds if i[0] == m[0] and m[3] and m[3] < i[2].date() and (m[4] is None or m[4] >= i[2].date())}
    return *frames, active


def test_recounted_medications_equal_brute_force(spark, histories):
    index, meds, active = histories
    pairs = {(key, m[1], m[3]) for key, m in active if m[1]}
    want = [(*k, sum(p[0] == k for p in pairs)) for k in {p[0] for p in pairs}]
    assert_same_rows([r for r in spark_rows(medications_by_day_pairs(index, meds)) if r[2]], want)


def test_recount_is_bounded_by_the_calendar(spark):
    """4,000 visits on 100 days and 400,000 medications of one patient would make over a billion pairs."""
    index = spark.range(4000).selectExpr("'p' patient_id", "string(id) encounter_id", "cast(date_add(date'2021-01-01', int(id % 100)) as timestamp_ntz) encounter_start_timestamp")
    meds = spark.range(400_000).selectExpr("'p' patient_id", "string(id) medication_code", "'Fentanyl' medication_description", "date_add(date'2020-01-01', int(id % 300)) medication_start_date", "cast(null as date) medication_stop_date")
    assert medications_by_day_pairs(index, meds).agg(F.min("n_meds"), F.max("n_meds"), F.count("*")).first()[:] == (400_000, 400_000, 4000)
    assert keyword_hits(index, meds, OVERDOSE_STUDY).count() == 4000


def test_matches_equal_brute_force_without_comparing_pairs(spark, histories):
    index, meds, active = histories
    want = {(*key, m[1], *(m[2:])) for key, m in active if m[2] != "Aspirin"}
    assert_same_rows(spark_rows(opioid_matches(index, meds, OVERDOSE_STUDY)), list(want))
    plan = opioid_matches(index, meds, OVERDOSE_STUDY)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join Inner")]


def test_pairs_of_one_patient_are_spread_over_tasks(spark):
    points = spark.range(100).selectExpr("'p' patient_id", "date_add(date'2021-01-01', int(id)) day")
    intervals = spark.range(1000).selectExpr("'p' patient_id", "id", "date'2020-01-01' start", "cast(null as date) stop")
    pairs = active_pairs(points, intervals, "patient_id", F.col("day"), "start", "stop", 5000)
    per_task = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in per_task) == 100_000
    assert len(per_task) >= 8
