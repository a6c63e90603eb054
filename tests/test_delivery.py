"""The audit of a delivered cohort finds each planted fault and nothing else; held-out metrics equal their definition."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.delivery import value_differences
from cohortkit.operators.model import auc_by, held_out_scores
from cohortkit.plans.cohort import build_overdose_cohort, study
from cohortkit.plans.reports import readmission_risk_model_metrics
from cohortkit.plans.validate import audit_delivered_cohort
from cohortkit.session import stored_table
from tests.conftest import assert_same_rows, spark_rows


def test_planted_faults_in_a_delivery(spark, sf0001):
    cohort = stored_table(build_overdose_cohort(spark, sf0001))
    assert audit_delivered_cohort(spark, sf0001, cohort.union(cohort)).count() == 0
    keys = [(r.patient_id, r.encounter_id, r.count_current_meds) for r in cohort.orderBy("encounter_id").limit(2).collect()]
    (_, gone, _), (patient, wrong, n) = keys
    bad = cohort.where(F.col("encounter_id") != gone).withColumn(
        "count_current_meds", F.when(F.col("encounter_id") == wrong, n + 7).otherwise(F.col("count_current_meds"))
    )
    found = sorted(map(tuple, audit_delivered_cohort(spark, sf0001, bad).collect()))
    assert found == sorted([(keys[0][0], gone, "missing", None, None), (patient, wrong, "count_current_meds", str(n + 7), str(n))])


def test_differences_equal_brute_force_with_repeated_and_null_keys(spark):
    rng = random.Random(3)
    times = [None, dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2021, 1, 1)]

    def rows(n):
        return [(rng.choice([None, "a", "b", "c"]), rng.choice([None, "x", "y", "z"]), rng.choice([None, 1, 2, 10]), rng.choice(times)) for _ in range(n)]

    def text(v):
        return v if v is None else str(v)

    for sizes in ((12, 12), (0, 9), (9, 0)):
        delivered, expected = rows(sizes[0]), rows(sizes[1])
        frames = [spark.createDataFrame(r, "p string, e string, n long, t timestamp_ntz") for r in (delivered, expected)]
        want = {(*k, "missing", None, None) for k in {r[:2] for r in expected} - {r[:2] for r in delivered}}
        for r in delivered:
            for i, name in ((2, "n"), (3, "t")):
                known = [text(x[i]) for x in expected if x[:2] == r[:2]]
                if text(r[i]) not in known:
                    want.add((*r[:2], name, text(r[i]), min((v for v in known if v is not None), default=None)))
        assert_same_rows(spark_rows(value_differences(*frames, ["p", "e"], ["n", "t"])), list(want))


def _auc(rows):
    ones, zeros = ([s for s, y in rows if y == k] for k in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros)) if ones and zeros else None


def test_auc_equals_all_pairs(spark):
    rng = random.Random(2)
    rows = [(2000 + rng.randrange(3), rng.choice([0.0, 0.5, 1.0, round(rng.random(), 2), rng.random()]), int(rng.random() < 0.3)) for _ in range(900)]
    rows += [(2010, 0.3, 0), (2011, 0.3, 1)]
    got = {r.year: r.auc for r in auc_by(spark.createDataFrame(rows, "year int, score double, label int"), "year", stretches=8).collect()}
    for year in {r[0] for r in rows}:
        assert got[year] == pytest.approx(_auc([r[1:] for r in rows if r[0] == year]))


def test_held_out_metrics_follow_from_the_written_scores(spark, sf001, tmp_path):
    metrics = readmission_risk_model_metrics(spark, sf001, str(tmp_path / "scores")).collect()
    scores = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert len(scores) == build_overdose_cohort(spark, sf001).count() == sum(m.encounters for m in metrics)
    assert all(0 <= r.score <= 1 for r in scores)
    for m in metrics:
        rows = [(r.score, r.label) for r in scores if r.year == m.year]
        rate, mean = sum(y for _, y in rows) / len(rows), sum(s for s, _ in rows) / len(rows)
        assert (m.readmissions, m.encounters) == (sum(y for _, y in rows), len(rows))
        assert (m.observed_rate, m.mean_score, m.calibration_gap) == pytest.approx((rate, mean, mean - rate))
        assert m.auc == (None if _auc(rows) is None else pytest.approx(_auc(rows)))


def test_a_patient_does_not_shape_its_own_score(spark, sf0001):
    """Turning one patient's outcomes round leaves that patient's scores as they are."""
    cohort = stored_table(build_overdose_cohort(spark, sf0001))
    patient = cohort.groupBy("patient_id").count().orderBy(F.desc("count"), "patient_id").first().patient_id
    mine = F.col("patient_id") == patient
    turned = cohort.withColumn("readmission_90_day_ind", F.when(mine, 1 - F.col("readmission_90_day_ind")).otherwise(F.col("readmission_90_day_ind")))
    before, after = (sorted((r.encounter_id, round(r.score, 9)) for r in held_out_scores(c).where(mine).collect()) for c in (cohort, turned))
    assert before == after and before
