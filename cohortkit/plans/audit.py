"""Audit jobs over the raw and normalized sources of a dataset root."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import audit
from cohortkit.plans.cohort import study
from cohortkit.plans.output import output_path
from cohortkit.sources.tables import RawSources, read_raw
from cohortkit.spec import OVERDOSE_STUDY

# (table, referring column, target table, target id column) for every reference between tables.
REFERENCES = [
    ("encounters", "PATIENT", "patients", "Id"),
    ("medications", "PATIENT", "patients", "Id"),
    ("medications", "ENCOUNTER", "encounters", "Id"),
    ("allergies", "PATIENT", "patients", "Id"),
    ("allergies", "ENCOUNTER", "encounters", "Id"),
    ("procedures", "PATIENT", "patients", "Id"),
    ("procedures", "ENCOUNTER", "encounters", "Id"),
]

# Identity documents that link patient ids registered for the same person.
IDENTITY_COLUMNS = ["SSN", "DRIVERS", "PASSPORT"]


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References to patients or encounters that do not exist, per referring column."""
    src = RawSources(spark, root)
    parts = [
        audit.orphan_references(t, src.table(t), c, src.table(tt), tc) for t, c, tt, tc in REFERENCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encounter_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Encounter ids whose raw rows disagree in other columns."""
    return audit.key_conflicts(RawSources(spark, root).encounters, "Id", "encounter_id")


def patient_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids whose raw rows disagree in other columns, with their birth-date texts."""
    return audit.key_conflicts(RawSources(spark, root).patients, "Id", "patient_id", list_values_of="BIRTHDATE")


def inverted_stays(spark: SparkSession, root: str) -> DataFrame:
    """Encounters whose stop precedes their start."""
    return audit.inverted_stays(study(spark, root).encounters, OVERDOSE_STUDY.reason)


def inverted_medication_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Medication records whose stop date precedes their start date."""
    return audit.inverted_medication_intervals(study(spark, root).medications)


def reason_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw reasons written differently from the exact overdose text."""
    return audit.reason_variants(RawSources(spark, root).encounters, OVERDOSE_STUDY.reason)


def encounter_reason_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and patients per raw reason text."""
    return audit.reason_frequencies(RawSources(spark, root).encounters)


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids grouped into people by shared identity documents."""
    return audit.identity_clusters(RawSources(spark, root).patients, "Id", IDENTITY_COLUMNS)


def audit_identity_chains(spark: SparkSession, root: str) -> DataFrame:
    """The longest chain of shared documents in each identity cluster, over patients and desk registrations."""
    patients = read_raw(spark, root, "patients").select(F.col("Id").alias("patient_id"), *IDENTITY_COLUMNS)
    registrations = read_raw(spark, root, "registrations").select(F.col("PATIENT").alias("patient_id"), *IDENTITY_COLUMNS)
    return audit.identity_chains(patients.union(registrations), "patient_id", IDENTITY_COLUMNS)


def overdose_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's adult overdose encounters chained into episodes of repeat visits."""
    return audit.episodes(study(spark, root).pool, OVERDOSE_STUDY.long_window_days)


#: Per event table: its start and stop columns, whether they hold times, and the column that names the encounter.
EVENT_TABLES = {
    "allergies": ("START", "STOP", False, "ENCOUNTER"),
    "encounters": ("START", "STOP", True, "Id"),
    "medications": ("START", "STOP", False, "ENCOUNTER"),
    "procedures": ("DATE", None, True, "ENCOUNTER"),
}


def quarantine_source_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split the event tables into clean and rejected rows, and return the rejected ones with their reasons.

    Each table is read and written once, to ``<out_dir>/<table>/rejected=true``
    with the reasons and ``.../rejected=false``. ``out_dir`` must not hold an
    earlier split; by default every run gets a folder of its own.
    """
    src = RawSources(spark, root)
    out = out_dir or f"{output_path(spark, 'quarantine', root)}/{uuid4().hex}"
    rejected = []
    for name, (start, stop, times, encounter) in EVENT_TABLES.items():
        split = audit.with_faults(src.table(name), src.patients, start, stop, times).withColumn("rejected", F.col("reasons").isNotNull())
        split.write.partitionBy("rejected").parquet(f"{out}/{name}")
        written = spark.read.schema(split.schema).parquet(f"{out}/{name}").where("rejected")
        rejected.append(
            written.select(
                F.lit(name).alias("table_name"),
                F.col("PATIENT").alias("patient_id"),
                F.col(encounter).alias("encounter_id"),
                F.col(start).alias("start_text"),
                "reasons",
            )
        )
    return reduce(DataFrame.union, rejected)
