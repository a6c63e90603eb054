"""Jobs without a SQL statement, checked against direct Python computations on the same tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.quality import MissingColumnsError, require_columns
from cohortkit.plans import audit, cohort, job, profile, reports, validate
from tests.conftest import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def raw(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _valid_date(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def _valid_time(s):
    for pat, fmt in [
        (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z", "%Y-%m-%dT%H:%MZ"),
        (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    ]:
        if re.fullmatch(pat, s):
            try:
                dt.datetime.strptime(s, fmt)
                return True
            except ValueError:
                return False
    return False


def _infer(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "VARCHAR"
    tests = [
        ("BOOLEAN", lambda v: v.lower() in ("true", "false")),
        ("BIGINT", lambda v: re.fullmatch(r"-?\d{1,18}", v) is not None),
        ("DOUBLE", lambda v: re.fullmatch(r"-?\d{1,18}", v) is not None or re.fullmatch(r"-?\d+\.\d+", v) is not None),
        ("DATE", _valid_date),
        ("TIMESTAMP", _valid_time),
    ]
    for name, ok in tests:
        if all(ok(v) for v in vals):
            return name
    return "VARCHAR"


def test_schema_report(spark, root):
    expected = []
    for t in ["patients", "encounters", "medications", "allergies", "procedures"]:
        df = raw(root, t)
        for i, c in enumerate(df.columns):
            vals = [None if pd.isna(v) else v for v in df[c].tolist()]
            expected.append((t, i, c, _infer(vals)))
    assert_same_rows(spark_rows(profile.schema_report(spark, root)), expected)


def test_summarize_columns(spark, root):
    got = {(r["table_name"], r["column_name"]): r for r in profile.summarize_columns(spark, root).collect()}
    for t in ["patients", "encounters", "medications", "allergies", "procedures"]:
        df = raw(root, t)
        for c in df.columns:
            r = got[(t, c)]
            s = df[c].dropna()
            assert r["count"] == len(df)
            assert r["min"] == (min(s) if len(s) else None)
            assert r["max"] == (max(s) if len(s) else None)
            assert r["null_percentage"] == round(100.0 * df[c].isna().sum() / len(df), 2)
            exact = s.nunique()
            assert abs(r["approx_unique"] - exact) <= 0.05 * exact


def _conflicts(df, key):
    rows = df.drop_duplicates()
    rows = rows[rows[key].notna() & (rows[key] != "NA")]
    out = {}
    for k, g in rows.groupby(key, dropna=False):
        if len(g) < 2:
            continue
        differing = sorted(c for c in df.columns if c != key and g[c].astype(object).where(g[c].notna(), "\0null").nunique() > 1)
        out[k] = (len(g), differing)
    return out


def test_encounter_key_conflicts(spark, root):
    expected = _conflicts(raw(root, "encounters"), "Id")
    got = {r["encounter_id"]: (r["distinct_rows"], list(r["differing_columns"])) for r in audit.encounter_key_conflicts(spark, root).collect()}
    assert got == expected


def test_patient_key_conflicts(spark, root):
    df = raw(root, "patients")
    expected = _conflicts(df, "Id")
    got = {}
    for r in audit.patient_key_conflicts(spark, root).collect():
        got[r["patient_id"]] = (r["distinct_rows"], list(r["differing_columns"]))
        assert list(r["birthdates"]) == sorted(df.loc[df["Id"] == r["patient_id"], "BIRTHDATE"].dropna().unique())
    assert got == expected


def test_patient_identity_clusters(spark, root):
    df = raw(root, "patients")
    ids = sorted({i for i in df["Id"].dropna() if i != "NA"})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ["SSN", "DRIVERS", "PASSPORT"]:
        first = {}
        for pid, v in zip(df["Id"], df[col]):
            if pid is None or pid == "NA" or v is None or v == "NA":
                continue
            if v in first:
                a, b = find(first[v]), find(pid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[v] = pid
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    expected = [(i, min(members[find(i)]), len(members[find(i)])) for i in ids]
    assert_same_rows(spark_rows(audit.patient_identity_clusters(spark, root)), expected)


def test_overdose_episodes(spark, root):
    pool = cohort.followup_pool(spark, root).toPandas()
    rows = []
    for (pid, eid), g in pool.groupby(["patient_id", "encounter_id"]):
        s = g["encounter_start_timestamp"].min()
        t = g["encounter_stop_timestamp"].fillna(g["encounter_start_timestamp"]).max()
        rows.append((pid, eid, s, t))
    by_patient = defaultdict(list)
    for pid, eid, s, t in rows:
        by_patient[pid].append((s, eid, t))
    expected = []
    gap = pd.Timedelta(days=90)
    for pid, encs in by_patient.items():
        encs.sort()
        cur = None
        for s, eid, t in encs:
            if cur is None or s > cur["end"] + gap:
                if cur:
                    expected.append((pid, cur["start"], cur["end"], cur["n"], cur["first"]))
                cur = {"start": s, "end": t, "n": 1, "first": eid}
            else:
                cur["end"] = max(cur["end"], t)
                cur["n"] += 1
        expected.append((pid, cur["start"], cur["end"], cur["n"], cur["first"]))
    expected = [(p, a.to_pydatetime(), b.to_pydatetime(), n, f) for p, a, b, n, f in expected]
    assert_same_rows(spark_rows(audit.overdose_episodes(spark, root)), expected)


def test_approx_distinct_patients_by_reason(spark, root):
    df = raw(root, "encounters")
    exact = df.groupby(df["REASONDESCRIPTION"].fillna("\0null"))["PATIENT"].nunique()
    got = {(r["reason"] if r["reason"] is not None else "\0null"): r["approx_patients"] for r in reports.approx_distinct_patients_by_reason(spark, root).collect()}
    assert set(got) == set(exact.index)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_stay_length_quantiles(spark, root):
    stays = reports.approx_stay_length_quantiles(spark, root).collect()
    raw_rows = spark.read.parquet(os.path.join(root, "encounters.parquet")).distinct()
    from cohortkit.functions.parse import na_to_null, parse_timestamp
    from cohortkit.functions.temporal import minutes_between

    m = raw_rows.select(
        "ENCOUNTERCLASS",
        minutes_between(parse_timestamp(na_to_null("STOP")), parse_timestamp(na_to_null("START"))).alias("m"),
    ).where(F.col("m") >= 0).toPandas()
    for r in stays:
        vals = sorted(m.loc[m["ENCOUNTERCLASS"] == r["encounter_class"], "m"])
        assert r["stays"] == len(vals)
        for q, v in [(0.5, r["p50_minutes"]), (0.9, r["p90_minutes"]), (0.99, r["p99_minutes"])]:
            target = q * len(vals)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * len(vals))


def test_validation_report_stacks_checks(spark, root):
    report = validate.validation_report(spark, root)
    counts = {r["check_name"]: r["count"] for r in report.groupBy("check_name").count().collect()}
    for name in validate.ROW_CHECKS:
        assert counts.get(name, 0) == getattr(validate, name)(spark, root).count()
    ordered = [(r["check_name"], r["patient_id"] or "￿", r["encounter_id"] or "￿") for r in report.collect()]
    assert ordered == sorted(ordered)


def test_validate_writes_verdicts(spark, root, tmp_path):
    verdicts = {r["check_name"]: (r["status"], r["violation_count"]) for r in validate.validate_overdose_cohort(spark, root, str(tmp_path)).collect()}
    assert len(verdicts) == 17
    assert verdicts["duplicate_key_rows"][1] == validate.duplicate_key_rows(spark, root).count()
    assert spark.read.parquet(str(tmp_path / "violations")).count() == validate.validation_report(spark, root).count()


def test_export_round_trip(spark, root, tmp_path):
    path = str(tmp_path / "export")
    back = job.export_overdose_cohort(spark, root, path)
    built = cohort.build_overdose_cohort(spark, root)
    assert_same_rows(
        spark_rows(back),
        spark_rows(built.select("patient_id", "encounter_id", "encounter_start_timestamp", "age_at_visit", "death_at_visit_ind",
                                "count_current_meds", "current_opioid_ind", "readmission_90_day_ind", "readmission_30_day_ind",
                                "first_readmission_timestamp")),
    )
    keys = [(r[2], r[0], r[1]) for r in back.collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0], k[1] or "", k[2] or ""))
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.splitlines()[0].startswith("PATIENT_ID,ENCOUNTER_ID,HOSPITAL_ENCOUNTER_DATE")
    assert re.search(r",\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},", text)


def test_job_returns_cohort_and_writes_outputs(spark, root, tmp_path):
    rows = job.overdose_cohort_job(spark, root, str(tmp_path))
    assert_same_rows(spark_rows(rows), spark_rows(cohort.build_overdose_cohort(spark, root)))
    assert spark.read.parquet(str(tmp_path / "validation" / "verdicts")).count() == 17
    assert os.path.exists(tmp_path / "overdose_cohort_csv" / "_SUCCESS")


def test_missing_column_raises(spark, root):
    with pytest.raises(MissingColumnsError, match="age_at_visit"):
        require_columns(cohort.build_overdose_cohort(spark, root).drop("age_at_visit"))


def test_profile_writes_every_report(spark, root, tmp_path):
    shapes = profile.profile_raw_sources(spark, root, str(tmp_path))
    assert shapes.count() == 5
    for name in profile.REPORTS:
        assert os.path.exists(tmp_path / name / "_SUCCESS")


def test_risk_model_scores_every_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = reports.readmission_risk_model(spark, root)
    n = cohort.build_overdose_cohort(spark, root).count()
    assert scored.count() == n
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert {r["split"] for r in scored.select("split").distinct().collect()} == {"train", "test"}
