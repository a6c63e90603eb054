"""Report jobs: cohort summaries, medication burden and cheap estimates at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import reports as rep
from cohortkit.operators.history import history_features
from cohortkit.operators.model import held_out_scores, train_and_score, yearly_metrics
from cohortkit.plans.cohort import build_overdose_cohort, opioid_flags_of, study
from cohortkit.plans.output import output_path
from cohortkit.sources.normalize import encounter_rows
from cohortkit.sources.tables import RawSources


def cohort_summary_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows, patients, deaths, opioid exposure and readmissions per calendar year."""
    return rep.summary_by_year(build_overdose_cohort(spark, root))


def readmission_rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    """90-day and 30-day readmission rates per age at visit."""
    return rep.rate_by_age(build_overdose_cohort(spark, root))


def opioid_readmission_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Readmission, death and medication burden with and without active opioids."""
    return rep.opioid_crosstab(build_overdose_cohort(spark, root))


def medication_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the active medication count across cohort rows."""
    return rep.count_histogram(build_overdose_cohort(spark, root))


def cohort_patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: index encounters, first and last visit, readmissions, opioid exposure and death."""
    return rep.patient_summary(build_overdose_cohort(spark, root))


def top_active_medications(spark: SparkSession, root: str) -> DataFrame:
    """The twenty descriptions active at the most index encounters."""
    p = study(spark, root).materialized()
    return rep.top_descriptions(p.cohort, p.medication_rows)


def top_active_medications_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The descriptions active at index encounters, ranked within each year."""
    p = study(spark, root).materialized()
    return rep.descriptions_by_year(p.cohort, p.medication_rows)


def overdose_care_costs(spark: SparkSession, root: str) -> DataFrame:
    """What each index encounter cost: its own, its medications' and its procedures' charges."""
    raw = RawSources(spark, root)
    return rep.care_costs(study(spark, root).materialized().cohort, raw.encounters, raw.medications, raw.procedures)


def active_medications_all_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Active medication count and opioid flag at every encounter."""
    p = study(spark, root)
    return rep.medication_burden(p.encounters, p.medications, p.spec)


def approx_distinct_patients_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patients per raw reason text."""
    return rep.approx_distinct_by_group(RawSources(spark, root).encounters, "REASONDESCRIPTION", "PATIENT", "reason", "approx_patients")


def approx_stay_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile stay per encounter class."""
    return rep.stay_quantiles(RawSources(spark, root).encounters)


def readmission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit a 90-day readmission model on cohort features and score every index encounter."""
    return train_and_score(build_overdose_cohort(spark, root))


def readmission_risk_model_metrics(spark: SparkSession, root: str, scores_path: str | None = None) -> DataFrame:
    """How well the readmission model ranks and calibrates per year, on patients it was not trained on.

    Every row's held-out score is written to ``scores_path`` with its outcome and year, replacing an earlier run.
    """
    path = scores_path or output_path(spark, "readmission_scores", root)
    held_out_scores(build_overdose_cohort(spark, root)).write.mode("overwrite").parquet(path)
    return yearly_metrics(spark.read.parquet(path))


def readmission_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long patients stay free of another overdose, with and without active opioids."""
    p = study(spark, root).materialized()
    return rep.readmission_survival(p.cohort, opioid_flags_of(p), p.pool, p.encounters, p.patients)


def patient_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each index encounter with the patient's recorded history before it."""
    raw = RawSources(spark, root)
    p = study(spark, root).materialized()
    return history_features(p.cohort, encounter_rows(raw.encounters), p.medication_rows, raw.procedures, raw.allergies, p.spec.reason)
