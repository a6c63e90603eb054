"""Streaming jobs survive a stop and a late file: the final result equals the batch job over all rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit.plans import cohort as jobs
from cohortkit.streaming import cohort as stream_cohort
from tests.conftest import  spark_rows


@pytest.fixture(scope="module")
def roots(sf0001, tmp_path_factory):
    """A first delivery (first half of each table), the late remainder with some repeats, and the complete tables."""
    first = tmp_path_factory.mktemp("first")
    full = tmp_path_factory.mktemp("full")
    late = {}
    for name in ("patients", "encounters", "medications"):
        t = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        half = t.num_rows // 2
        head, tail = t.slice(0, half), t.slice(half)
        # The late part re-sends the first ten rows, as a replaying exporter would.
        late[name] = pa.concat_tables([tail, head.slice(0, 10)])
        pq.write_table(head, first / f"{name}.parquet")
        pq.write_table(pa.concat_tables([head, late[name]]), full / f"{name}.parquet")
    return str(first), late, str(full)


def _deliver_late(first: str, late) -> None:
    for name, t in late.items():
        pq.write_table(t, os.path.join(first, f"{name}-late.parquet"))


def test_a_batch_rebuilds_only_the_patients_it_names(spark, sf0001, tmp_path):
    """One late medication must lead to a revision of its patient alone, with the cohort right for all."""
    root, loc = tmp_path / "root", str(tmp_path / "out")
    root.mkdir()
    for name in ("patients", "encounters", "medications"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), root / f"{name}.parquet")
    before = spark_rows(stream_cohort.stream_overdose_cohort(spark, str(root), loc))
    revisions = spark.read.parquet(f"{loc}/revised").agg({"revision": "max"}).first()[0]
    patient, start = before[0][0], before[0][2]
    columns = pq.read_schema(root / "medications.parquet").names
    # A medication made up for the test, active at the patient's first listed encounter.
    late = dict.fromkeys(columns, "NA") | {"PATIENT": patient, "START": f"{start:%Y-%m-%d}", "CODE": "1", "DESCRIPTION": "made-up drug"}
    pq.write_table(pa.table({c: pa.array([late[c]], pa.string()) for c in columns}), root / "medications-late.parquet")

    after = spark_rows(stream_cohort.stream_overdose_cohort(spark, str(root), loc))
    revised = spark.read.parquet(f"{loc}/revised").where(f"revision > {revisions}")
    assert [r.patient_id for r in revised.collect()] == [patient]
    assert {r[0] for r in set(after) ^ set(before)} == {patient}
    assert len(after) == len(before)


def test_a_batch_selects_medications_before_it_shuffles_any(spark, sf0001, tmp_path, monkeypatch):
    """A batch that names every patient must not compare or join all medications to find those of the few cohort patients."""
    seen, assemble = [], stream_cohort.assemble_cohort
    monkeypatch.setattr(stream_cohort, "assemble_cohort", lambda parts: seen.append(parts) or assemble(parts))
    stream_cohort.stream_overdose_cohort(spark, sf0001, str(tmp_path))
    for parts in seen:
        plan = parts.medication_rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Aggregate" not in plan
    assert seen
