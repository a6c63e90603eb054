"""Profiling jobs over the five raw source tables of a dataset root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.parse import na_to_null, parse_date, parse_timestamp
from cohortkit.operators import profile as prof
from cohortkit.plans.output import output_path
from cohortkit.sources.tables import RAW_TABLES, RawSources

# Raw date or time columns checked for parse failures; True where times are accepted.
DATE_COLUMNS = [
    ("encounters", "START", True),
    ("encounters", "STOP", True),
    ("medications", "START", False),
    ("medications", "STOP", False),
    ("patients", "BIRTHDATE", False),
    ("patients", "DEATHDATE", False),
    ("allergies", "START", False),
    ("allergies", "STOP", False),
    ("procedures", "DATE", True),
]

# Candidate composite keys: four key parts, the last being the date.
COMPOSITE_KEYS = {
    "allergies": ["PATIENT", "ENCOUNTER", "CODE", "START"],
    "medications": ["PATIENT", "ENCOUNTER", "CODE", "START"],
    "procedures": ["PATIENT", "ENCOUNTER", "CODE", "DATE"],
}


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return RawSources(spark, root).all_tables()


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of each raw table."""
    return prof.table_shapes(_tables(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Any ten raw encounter rows."""
    return prof.preview(RawSources(spark, root).encounters)


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest fitting type of every raw column, inferred from all rows."""
    return prof.schema_report(_tables(spark, root))


def summarize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Statistics row per raw column."""
    return prof.summarize_columns(_tables(spark, root))


def sentinel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cells exactly equal to ``NA`` per raw column, zeros included."""
    return prof.sentinel_counts(_tables(spark, root))


def parse_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Present date and time values that fail to parse, per raw column."""
    t = _tables(spark, root)
    return prof.parse_failures([(name, t[name], col, times) for name, col, times in DATE_COLUMNS])


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of the patient and encounter ids with the coverage of their main date."""
    src = RawSources(spark, root)
    p = prof.key_profile(src.patients, "patients", "Id", parse_date(na_to_null("BIRTHDATE")))
    e = prof.key_profile(src.encounters, "encounters", "Id", F.to_date(parse_timestamp(na_to_null("START"))))
    return p.unionByName(e)


def composite_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of (patient, encounter, code, date) in allergies, medications and procedures."""
    t = _tables(spark, root)
    parts = [prof.composite_key_profile(t[n], n, cols, cols[-1]) for n, cols in COMPOSITE_KEYS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dedup_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """The medications composite key profile over distinct raw rows."""
    meds = RawSources(spark, root).medications.distinct()
    cols = COMPOSITE_KEYS["medications"]
    return prof.composite_key_profile(meds, "medications_dedup", cols, cols[-1])


REPORTS = {
    "schema_report": schema_report,
    "summarize_columns": summarize_columns,
    "sentinel_counts": sentinel_counts,
    "parse_failure_report": parse_failure_report,
    "key_profile": key_profile,
    "composite_key_profile": composite_key_profile,
    "dedup_key_profile": dedup_key_profile,
}


def profile_raw_sources(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profile all five raw sources in one run; returns the table shapes.

    Writes each report (schema, statistics, sentinel counts, parse failures,
    single and composite key profiles) as Parquet under ``out_dir``. Every
    table is read in full; nothing is sampled.
    """
    out = out_dir or output_path(spark, "profile", root)
    for name, job in REPORTS.items():
        job(spark, root).write.mode("overwrite").parquet(f"{out}/{name}")
    table_shapes(spark, root).write.mode("overwrite").parquet(f"{out}/table_shapes")
    return spark.read.parquet(f"{out}/table_shapes")


__all__ = ["RAW_TABLES", *REPORTS, "table_shapes", "preview_rows", "profile_raw_sources"]
