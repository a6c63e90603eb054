"""Boundary cases of the cohort rules on small tables built here.

Every case is a separate patient whose rows differ from one base case: a
living patient born 1990-06-15 with no medications and one overdose encounter
from 2015-03-10 08:00 to 2015-03-12 10:00. The base gives one cohort row with
age 24, every flag and count 0 and no readmission time. All ids, names and
dates are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.plans import cohort as jobs
from cohortkit.plans import validate

OD = "Drug overdose"
ENC_COLS = ["Id", "START", "STOP", "PATIENT", "PROVIDER", "ENCOUNTERCLASS", "CODE", "DESCRIPTION", "COST", "REASONCODE", "REASONDESCRIPTION"]
PAT_COLS = ["Id", "BIRTHDATE", "DEATHDATE", "SSN", "DRIVERS", "PASSPORT", "FIRST", "LAST", "GENDER", "ZIP"]
MED_COLS = ["START", "STOP", "PATIENT", "PAYER", "ENCOUNTER", "CODE", "DESCRIPTION", "BASE_COST", "PAYER_COVERAGE", "DISPENSES", "TOTALCOST", "REASONCODE", "REASONDESCRIPTION"]


def enc(pid, eid, start="2015-03-10T08:00Z", stop="2015-03-12T10:00Z", reason=OD):
    return {"Id": eid, "START": start, "STOP": stop, "PATIENT": pid, "PROVIDER": "NA", "ENCOUNTERCLASS": "emergency",
            "CODE": "1", "DESCRIPTION": "Emergency Encounter", "COST": "1.00", "REASONCODE": "55680006", "REASONDESCRIPTION": reason}


def pat(pid, birth="1990-06-15", death="NA", ssn=None):
    return {"Id": pid, "BIRTHDATE": birth, "DEATHDATE": death, "SSN": ssn or f"ssn-{pid}", "DRIVERS": "NA",
            "PASSPORT": "NA", "FIRST": "Ana", "LAST": "Roe", "GENDER": "F", "ZIP": "NA"}


def med(pid, start, stop="NA", code="111", desc="ibuprofen 200 MG Oral Tablet"):
    return {"START": start, "STOP": stop, "PATIENT": pid, "PAYER": "NA", "ENCOUNTER": "NA", "CODE": code, "DESCRIPTION": desc,
            "BASE_COST": "1.0", "PAYER_COVERAGE": "NA", "DISPENSES": "1", "TOTALCOST": "1.0", "REASONCODE": "NA", "REASONDESCRIPTION": "NA"}


def case(name, patients=None, encounters=None, meds=()):
    """One patient per case: defaults to the base patient and encounter."""
    pid = f"p-{name}"
    return (
        patients if patients is not None else [pat(pid)],
        encounters if encounters is not None else [enc(pid, f"e-{name}")],
        list(meds),
    )


def _cases():
    c = {}
    c["base"] = case("base")
    c["lower_reason"] = case("lower_reason", encounters=[enc("p-lower_reason", "e-lower_reason", reason="drug overdose")])
    c["null_reason"] = case("null_reason", encounters=[enc("p-null_reason", "e-null_reason", reason=None)])
    c["before_cutoff"] = case("before_cutoff", patients=[pat("p-before_cutoff", "1975-01-01")],
                              encounters=[enc("p-before_cutoff", "e-before_cutoff", "1999-07-15 23:59:59", "1999-07-16 02:00:00")])
    c["at_cutoff"] = case("at_cutoff", patients=[pat("p-at_cutoff", "1975-01-01")],
                          encounters=[enc("p-at_cutoff", "e-at_cutoff", "1999-07-16T00:00Z", "1999-07-16T02:00Z")])
    c["age18"] = case("age18", patients=[pat("p-age18", "1997-03-10")])
    c["age17"] = case("age17", patients=[pat("p-age17", "1997-03-11")])
    c["age35"] = case("age35", patients=[pat("p-age35", "1979-03-11")])
    c["age36"] = case("age36", patients=[pat("p-age36", "1979-03-10")])
    c["leap_feb28"] = case("leap_feb28", patients=[pat("p-leap_feb28", "1996-02-29")],
                           encounters=[enc("p-leap_feb28", "e-leap_feb28", "2014-02-28T08:00Z", "2014-02-28T10:00Z")])
    c["leap_mar01"] = case("leap_mar01", patients=[pat("p-leap_mar01", "1996-02-29")],
                           encounters=[enc("p-leap_mar01", "e-leap_mar01", "2014-03-01T08:00Z", "2014-03-01T10:00Z")])
    c["unknown_patient"] = ([], [enc("p-nobody", "e-unknown_patient")], [])
    c["null_birth"] = case("null_birth", patients=[pat("p-null_birth", "NA")])
    c["bad_birth"] = case("bad_birth", patients=[pat("p-bad_birth", "1990/06/15")])
    c["null_id"] = case("null_id", encounters=[enc("p-null_id", "NA")])
    c["repeats"] = case("repeats", patients=[pat("p-repeats")] * 2, encounters=[enc("p-repeats", "e-repeats")] * 2)
    c["conflict"] = case("conflict", patients=[pat("p-conflict"), pat("p-conflict", "1989-06-15")])
    c["med_prior_day"] = case("med_prior_day", meds=[med("p-med_prior_day", "2015-03-09")])
    c["med_same_day"] = case("med_same_day", meds=[med("p-med_same_day", "2015-03-10")])
    c["med_stop_day"] = case("med_stop_day", meds=[med("p-med_stop_day", "2015-01-01", "2015-03-10")])
    c["med_stop_before"] = case("med_stop_before", meds=[med("p-med_stop_before", "2015-01-01", "2015-03-09")])
    c["two_starts"] = case("two_starts", meds=[med("p-two_starts", "2015-01-01"), med("p-two_starts", "2015-02-01")])
    c["two_descs"] = case("two_descs", meds=[med("p-two_descs", "2015-01-01"), med("p-two_descs", "2015-01-01", desc="Ibuprofen 200mg tab")])
    c["null_code_opioid"] = case("null_code_opioid", meds=[med("p-null_code_opioid", "2015-01-01", code="NA", desc="FENTANYL patch")])
    c["not_keyword"] = case("not_keyword", meds=[med("p-not_keyword", "2015-01-01", desc="oxycodone 5 mg")])
    c["two_tokens"] = case("two_tokens", meds=[med("p-two_tokens", "2015-01-01", desc="fentanyl and Hydromorphone")])
    c["dirty_med_dates"] = case("dirty_med_dates", meds=[med("p-dirty_med_dates", "2015-02-30"), med("p-dirty_med_dates", "junk")])
    c["leading_zero"] = case("leading_zero", meds=[med("p-leading_zero", "2015-01-01", code="007")])
    for d, flag in [("2015-03-10", 1), ("2015-03-12", 1), ("2015-03-09", 0), ("2015-03-13", 0)]:
        c[f"death_{d}"] = case(f"death_{d}", patients=[pat(f"p-death_{d}", death=d)])

    def readm(name, start, reason=OD, birth="1990-06-15", extra=()):
        pid = f"p-{name}"
        return case(name, patients=[pat(pid, birth)],
                    encounters=[enc(pid, f"e-{name}"), enc(pid, f"e-{name}-2", start, None if start is None else "2020-01-01T00:00Z", reason), *extra])

    c["re_at_stop"] = readm("re_at_stop", "2015-03-12 10:00:00")
    c["re_after_stop"] = readm("re_after_stop", "2015-03-12T10:00:01Z")
    c["re_30_exact"] = readm("re_30_exact", "2015-04-09T08:00Z")
    c["re_30_plus"] = readm("re_30_plus", "2015-04-09T08:00:01Z")
    c["re_90_exact"] = readm("re_90_exact", "2015-06-10T10:00Z")
    c["re_90_plus"] = readm("re_90_plus", "2015-06-10T10:00:01Z")
    c["re_other_reason"] = readm("re_other_reason", "2015-04-01T00:00Z", reason="Asthma")
    c["re_age36"] = readm("re_age36", "2015-04-01T00:00Z", birth="1979-03-20")
    pid = "p-re_tie"
    c["re_tie"] = case("re_tie", encounters=[enc(pid, "e-re_tie"), enc(pid, "e-re_tie-b", "2015-04-01T00:00Z", "2015-04-01T01:00Z"),
                                             enc(pid, "e-re_tie-a", "2015-04-01T00:00Z", "2015-04-01T01:00Z")])
    pid = "p-no_stop"
    c["no_stop"] = case("no_stop", patients=[pat(pid, death="2015-04-02")],
                        encounters=[enc(pid, "e-no_stop", stop="NA"), enc(pid, "e-no_stop-2", "2015-04-01T00:00Z", "2015-04-01T01:00Z")])
    c["inverted"] = case("inverted", encounters=[enc("p-inverted", "e-inverted", stop="2015-03-09T08:00Z")])
    return c


CASES = _cases()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("cases")
    pats, encs, meds = [], [], []
    for p, e, m in CASES.values():
        pats += p
        encs += e
        meds += m
    for name, rows, cols in [("patients", pats, PAT_COLS), ("encounters", encs, ENC_COLS), ("medications", meds, MED_COLS)]:
        schema = ", ".join(f"`{c}` string" for c in cols)
        spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


@pytest.fixture(scope="module")
def cohort_rows(spark, root):
    rows = jobs.build_overdose_cohort(spark, root).collect()
    out = {}
    for r in rows:
        out.setdefault(r["patient_id"], []).append(r.asDict())
    return out


def only(cohort_rows, name, encounter=None):
    rows = [r for r in cohort_rows.get(f"p-{name}", []) if encounter is None or r["encounter_id"] == encounter]
    assert len(rows) == 1, rows
    return rows[0]


def test_base_case(cohort_rows):
    r = only(cohort_rows, "base")
    assert r["age_at_visit"] == 24
    assert r["encounter_start_timestamp"] == dt.datetime(2015, 3, 10, 8, 0)
    assert (r["death_at_visit_ind"], r["count_current_meds"], r["current_opioid_ind"]) == (0, 0, 0)
    assert (r["readmission_90_day_ind"], r["readmission_30_day_ind"], r["first_readmission_timestamp"]) == (0, 0, None)


@pytest.mark.parametrize("name", ["lower_reason", "null_reason", "before_cutoff", "age17", "age36", "leap_feb28",
                                  "null_birth", "bad_birth", "null_id"])
def test_excluded(cohort_rows, name):
    assert f"p-{name}" not in cohort_rows


def test_unknown_patient_excluded(cohort_rows):
    assert "p-nobody" not in cohort_rows


@pytest.mark.parametrize("name,age", [("age18", 18), ("age35", 35), ("leap_mar01", 18), ("at_cutoff", 24)])
def test_included_ages(cohort_rows, name, age):
    assert only(cohort_rows, name)["age_at_visit"] == age


def test_repeats_collapse_and_conflicts_fan_out(cohort_rows):
    only(cohort_rows, "repeats")
    assert sorted(r["age_at_visit"] for r in cohort_rows["p-conflict"]) == [24, 25]


@pytest.mark.parametrize(
    "name,count,flag",
    [("med_prior_day", 1, 0), ("med_same_day", 0, 0), ("med_stop_day", 1, 0), ("med_stop_before", 0, 0),
     ("two_starts", 2, 0), ("two_descs", 1, 0), ("null_code_opioid", 0, 1), ("not_keyword", 1, 0),
     ("two_tokens", 1, 1), ("dirty_med_dates", 0, 0), ("leading_zero", 1, 0)],
)
def test_medication_features(cohort_rows, name, count, flag):
    r = only(cohort_rows, name)
    assert (r["count_current_meds"], r["current_opioid_ind"]) == (count, flag)


@pytest.mark.parametrize("day,flag", [("2015-03-10", 1), ("2015-03-12", 1), ("2015-03-09", 0), ("2015-03-13", 0)])
def test_death_at_visit(cohort_rows, day, flag):
    assert only(cohort_rows, f"death_{day}")["death_at_visit_ind"] == flag


@pytest.mark.parametrize(
    "name,f90,f30",
    [("re_at_stop", 0, 0), ("re_after_stop", 1, 1), ("re_30_exact", 1, 1), ("re_30_plus", 1, 0),
     ("re_90_exact", 1, 0), ("re_90_plus", 0, 0), ("re_other_reason", 0, 0), ("re_age36", 1, 1),
     ("no_stop", 0, 0), ("inverted", 1, 1)],
)
def test_readmission_flags(cohort_rows, name, f90, f30):
    r = only(cohort_rows, name, f"e-{name}")
    assert (r["readmission_90_day_ind"], r["readmission_30_day_ind"]) == (f90, f30)


def test_age36_readmission_has_no_row_of_its_own(cohort_rows):
    assert [r["encounter_id"] for r in cohort_rows["p-re_age36"]] == ["e-re_age36"]


def test_missing_stop_gives_no_death_flag(cohort_rows):
    assert only(cohort_rows, "no_stop", "e-no_stop")["death_at_visit_ind"] == 0


def test_inverted_stay_readmits_itself(cohort_rows):
    r = only(cohort_rows, "inverted")
    assert r["first_readmission_timestamp"] == r["encounter_start_timestamp"]


def test_tie_goes_to_smallest_id(spark, root):
    first = jobs.first_readmission(spark, root).where("first_encounter_id = 'e-re_tie'").collect()
    assert [r["first_readmission_id"] for r in first] == ["e-re_tie-a"]


def test_stop_anchor_variant(spark, root):
    rows = {r["encounter_id"]: r for r in jobs.readmission_flags_stop_anchor(spark, root).collect()}
    assert rows["e-re_30_plus"]["readmission_30_day_ind"] == 1
    assert rows["e-no_stop"]["readmission_30_day_ind"] == 0


def test_exclude_self_variant(spark, root):
    rows = {r["encounter_id"]: r for r in jobs.readmission_flags_exclude_self(spark, root).collect()}
    assert rows["e-inverted"]["readmission_90_day_ind"] == 0
    assert rows["e-re_after_stop"]["readmission_90_day_ind"] == 1


def test_keyword_matches_one_row_for_two_tokens(spark, root):
    rows = jobs.opioid_medication_matches(spark, root).where("patient_id = 'p-two_tokens'").collect()
    assert len(rows) == 1


def test_timestamp_layouts_parse_equal(spark, root):
    rows = {r["encounter_id"]: r for r in jobs.normalize_encounters(spark, root).collect()}
    assert rows["e-re_at_stop-2"]["encounter_start_timestamp"] == dt.datetime(2015, 3, 12, 10, 0, 0)
    assert rows["e-at_cutoff"]["encounter_start_timestamp"] == dt.datetime(1999, 7, 16)


def test_codes_keep_leading_zeros(spark, root):
    codes = {r["medication_code"] for r in jobs.normalize_medications(spark, root).where("patient_id = 'p-leading_zero'").collect()}
    assert codes == {"007"}


def test_checks_find_planted_cases(spark, root):
    assert validate.check_cutoff(spark, root).where("patient_id = 'p-at_cutoff'").count() == 1
    dup = validate.duplicate_key_rows(spark, root).collect()
    assert [(r["patient_id"], r["row_count"]) for r in dup] == [("p-conflict", 2)]
    order = validate.check_readmission_order(spark, root).collect()
    assert order == []
    corrected = validate.corrected_check_violations(spark, root).where("check_name = 'check_readmission_order'").collect()
    assert [r["patient_id"] for r in corrected] == ["p-inverted"]


def test_header_only_tables_give_an_empty_cohort(spark, tmp_path):
    for name, cols in [("patients", PAT_COLS), ("encounters", ENC_COLS), ("medications", MED_COLS)]:
        schema = ", ".join(f"`{c}` string" for c in cols)
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.build_overdose_cohort(spark, str(tmp_path)).count() == 0
