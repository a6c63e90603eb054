"""Physical plans stay on the JVM, avoid all-pairs joins and read only the columns they need."""

from __future__ import annotations

import pytest

from cohortkit.plans import cohort, reports

BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        cohort.build_overdose_cohort,
        cohort.first_readmission,
        cohort.count_active_medications,
        reports.active_medications_all_encounters,
        reports.top_active_medications,
    ],
)
def test_no_python_or_all_pairs_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [b for b in BAD if b in plan]


def test_medication_scan_prunes_unused_columns(spark, sf0001):
    plan = _plan(reports.active_medications_all_encounters(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "DESCRIPTION" in line and "ENCOUNTER" in line]
    assert scans
    for line in scans:
        for unused in ("PAYER", "BASE_COST", "TOTALCOST", "DISPENSES"):
            assert unused not in line
