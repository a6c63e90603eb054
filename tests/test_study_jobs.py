"""Jobs around the cohort build: named relations, studies of other parameters, and the independent opioid check."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.operators.audit import with_faults
from cohortkit.operators.quality import opioid_flag
from cohortkit.plans import cohort, validate
from cohortkit.spec import OVERDOSE_STUDY
from tests.conftest import assert_same_rows, spark_rows


def test_study_relations_answer_sql(spark, sf0001):
    counts = {r.relation_name: r.row_count for r in cohort.study_relations(spark, sf0001).collect()}
    assert len(counts) == 14
    assert counts["opioids_list"] == 3
    for name, job in {
        "encounters": cohort.normalize_encounters,
        "all_patients": cohort.followup_pool,
        "current_meds": cohort.active_medications,
        "current_opioids_agg": cohort.opioid_flags,
    }.items():
        assert_same_rows(spark_rows(spark.table(name)), spark_rows(job(spark, sf0001)))
        assert counts[name] == spark.table(name).count()
    assert_same_rows(spark_rows(spark.sql("select * from overdose_cohort")), spark_rows(cohort.build_overdose_cohort(spark, sf0001)))


def test_overdose_parameters_give_the_overdose_cohort(spark, sf0001, tmp_path):
    built = validate.cohort_for_spec(spark, sf0001, OVERDOSE_STUDY, str(tmp_path))
    assert_same_rows(spark_rows(built), spark_rows(cohort.build_overdose_cohort(spark, sf0001)))
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(validate.ALL_CHECKS)


def test_wrong_opioid_flags_are_found(spark, sf0001):
    parts = cohort.study(spark, sf0001)
    built = cohort.build_overdose_cohort(spark, sf0001)
    flipped = built.withColumn("current_opioid_ind", 1 - F.col("current_opioid_ind"))
    keys = {tuple(r) for r in built.select("patient_id", "encounter_id").collect()}
    clear = {tuple(r) for r in built.where("current_opioid_ind = 0").select("patient_id", "encounter_id").collect()}

    def found(rows, corrected):
        return {(r.patient_id, r.encounter_id) for r in opioid_flag(rows, parts.medications, OVERDOSE_STUDY, corrected).collect()}

    assert found(built, False) == found(built, True) == set()
    assert found(flipped, False) == clear
    assert found(flipped, True) == keys


def test_cohort_build_counts_only_its_patients_medications(spark, sf0001):
    def reads(df):
        return any("medications.parquet" in f for f in df.inputFiles())

    assert reads(cohort.normalize_medications(spark, sf0001))
    assert not reads(cohort.build_overdose_cohort(spark, sf0001))


def test_every_fault_is_named(spark):
    # Made-up patients and records.
    patients = spark.createDataFrame([("p", "1990-01-01", "2010-01-01"), ("p", "1991-01-01", "NA"), ("NA", "1990-01-01", "NA")], "Id string, BIRTHDATE string, DEATHDATE string")
    cases = [
        ("p", "2000-01-01", "2000-01-01", None),
        ("p", "2010-01-01T23:00:00Z", "NA", None),
        ("p", "2010-01-02", "2010-01-01", "after_death,stop_before_start"),
        ("p", "1989-12-31", None, "before_birth"),
        ("p", "NA", "2000-01-01", "no_start"),
        ("NA", "2000-01-01", None, "unknown_patient"),
        (None, "soon", None, "no_start,unknown_patient"),
    ]
    rows = spark.createDataFrame(cases, "PATIENT string, START string, STOP string, expected string")
    assert [r.reasons for r in with_faults(rows, patients).collect() if r.reasons != r.expected] == []
    assert with_faults(rows, patients).count() == len(cases)


def test_verdicts_count_the_reported_violations(spark, sf0001, tmp_path):
    built = cohort.age_band_cohort(spark, sf0001).select("patient_id", "encounter_id", "encounter_start_timestamp", "encounter_stop_timestamp")
    ages = F.when(F.col("encounter_id") == built.first().encounter_id, 99).otherwise(20).cast("long").alias("age_at_visit")
    flags = ["death_at_visit_ind", "current_opioid_ind", "readmission_90_day_ind", "readmission_30_day_ind"]
    wrong = built.select("*", ages, F.lit(-1).cast("long").alias("count_current_meds"), *(F.lit(0).alias(c) for c in flags))
    wrong = wrong.withColumn("first_readmission_timestamp", F.lit(None).cast("timestamp_ntz"))
    verdicts = validate.run_validation(validate.Build(spark, sf0001, cohort=wrong), str(tmp_path))
    found = {r.check_name: (r.status, r.violation_count) for r in verdicts.collect()}
    assert found["check_age_range"] == ("FAIL", 1)
    assert found["check_med_count_non_negative"] == ("FAIL", built.count())
    assert found["check_cutoff"] == ("PASS", 0) and len(found) == len(validate.ALL_CHECKS)
