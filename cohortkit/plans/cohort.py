"""Cohort jobs over a dataset root.

Each function takes a ``SparkSession`` and the root folder of a raw extract and
returns a DataFrame; no table rows reach the driver. They share one
construction (:func:`study`). Jobs that read the follow-up pool several times
(the features and the readmission lookups) first checkpoint it, which is a
small share of the encounters, so each consumer reads it instead of repeating
the normalize-select-join chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import contains_any
from cohortkit.operators import cohort as ops
from cohortkit.session import stored_table
from cohortkit.sources.normalize import load_normalized, medication_rows
from cohortkit.sources.tables import RawSources
from cohortkit.spec import OVERDOSE_STUDY, CohortSpec


def study(spark: SparkSession, root: str, spec: CohortSpec = OVERDOSE_STUDY, fmt: str = "parquet") -> ops.CohortParts:
    """Normalized relations and selection stages of one dataset root."""
    sources = RawSources(spark, root, fmt)
    rel = load_normalized(sources)
    return ops.cohort_parts(rel["encounters"], rel["medications"], rel["patients"], spec, medication_rows(sources.medications))


def normalize_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated encounters."""
    return study(spark, root).encounters


def normalize_medications(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated medication intervals."""
    return study(spark, root).medications


def normalize_patients(spark: SparkSession, root: str) -> DataFrame:
    """Typed patients, one row per raw row."""
    return study(spark, root).patients


def qualifying_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct overdose encounters starting at or after the study cutoff."""
    return study(spark, root).qualifying


def age_at_visit(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying encounters with the patient's age at the start and birth and death dates."""
    return study(spark, root).aged


def followup_pool(spark: SparkSession, root: str) -> DataFrame:
    """Adult qualifying encounters: the readmission candidates."""
    return study(spark, root).pool


def age_band_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Index encounters of patients aged 18 to 35."""
    return study(spark, root).cohort


def active_medications(spark: SparkSession, root: str) -> DataFrame:
    """Per index encounter, the medications active on its start date."""
    p = study(spark, root).materialized()
    return ops.active_medications(p.cohort, ops.medications_of(p.cohort, p.medication_rows))


def count_active_medications(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active (code, start) pairs per index encounter that has an active medication."""
    p = study(spark, root).materialized()
    return ops.count_active_medications(ops.medication_features(p.cohort, p.medication_rows, p.spec))


def opioid_medication_matches(spark: SparkSession, root: str) -> DataFrame:
    """Active medications whose description names a study keyword."""
    p = study(spark, root).materialized()
    meds = p.medication_rows.where(contains_any("medication_description", p.spec.keywords))
    return ops.opioid_matches(p.cohort, ops.medications_of(p.cohort, meds), p.spec)


def opioid_flags(spark: SparkSession, root: str) -> DataFrame:
    """Index encounters with at least one active keyword medication."""
    return opioid_flags_of(study(spark, root).materialized())


def opioid_flags_of(p: ops.CohortParts) -> DataFrame:
    """The keys of index encounters with an active keyword medication, and a flag of 1."""
    return _flagged(ops.medication_features(p.cohort, p.medication_rows, p.spec))


def first_readmission(spark: SparkSession, root: str) -> DataFrame:
    """Earliest qualifying readmission within the window after each index stop."""
    p = study(spark, root).materialized()
    return ops.first_readmission(p.cohort, p.pool, p.spec)


def death_at_visit(spark: SparkSession, root: str) -> DataFrame:
    """Whether the patient died during each index encounter."""
    return ops.death_at_visit(study(spark, root).cohort)


def _flags(spark: SparkSession, root: str, spec: CohortSpec) -> DataFrame:
    p = study(spark, root, spec).materialized()
    return ops.readmission_flags(p.cohort, ops.first_readmission(p.cohort, p.pool, spec), spec)


def readmission_flags(spark: SparkSession, root: str) -> DataFrame:
    """90-day and 30-day readmission flags; the short window runs from the index start."""
    return _flags(spark, root, OVERDOSE_STUDY)


def readmission_flags_stop_anchor(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`readmission_flags` with the short window measured from the index stop."""
    return _flags(spark, root, OVERDOSE_STUDY.with_(short_window_anchor="stop"))


def readmission_flags_exclude_self(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`readmission_flags` where an encounter never counts as its own readmission."""
    return _flags(spark, root, OVERDOSE_STUDY.with_(exclude_self=True))


def build_overdose_cohort(spark: SparkSession, root: str, spec: CohortSpec = OVERDOSE_STUDY) -> DataFrame:
    """The analysis-ready overdose cohort: one row per index encounter with all features."""
    return ops.assemble_cohort(study(spark, root, spec))


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and patients left after each selection step."""
    p = study(spark, root)
    return ops.selection_steps(p.encounters, p.patients, p.spec)


def study_relations(spark: SparkSession, root: str, spec: CohortSpec = OVERDOSE_STUDY) -> DataFrame:
    """Register every stage of the study as a temporary view and count the rows of each.

    The views stay in the caller's session and replace others of the same name.
    """
    p = study(spark, root, spec).materialized()
    medications = ops.medications_of(p.cohort, p.medication_rows)
    features = stored_table(ops.medication_features(p.cohort, medications, spec))
    readmissions = stored_table(ops.first_readmission(p.cohort, p.pool, spec))
    relations = {
        "encounters": p.encounters,
        "medications": p.medications,
        "patients": p.patients,
        "qualifying_encounters": p.qualifying,
        "patient_age_at_visit": p.aged,
        "all_patients": p.pool,
        "cohort": p.cohort,
        "opioids_list": spark.createDataFrame([(k,) for k in spec.keywords], "opioid_token string"),
        "current_meds": ops.active_medications(p.cohort, medications),
        "current_meds_agg": ops.count_active_medications(features),
        "current_opioids": ops.opioid_matches(p.cohort, medications, spec),
        "current_opioids_agg": _flagged(features),
        "readmissions": readmissions,
        "overdose_cohort": ops.attach_features(p.cohort, features, readmissions, spec),
    }
    for name, relation in relations.items():
        relation.createOrReplaceTempView(name)
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS relation_name, count(*) AS row_count FROM {name}" for name in relations))


def _flagged(features: DataFrame) -> DataFrame:
    return features.where(F.col("current_opioid_ind") == 1).select(*ops.KEYS, F.lit(1).alias("current_opioid_ind"))
