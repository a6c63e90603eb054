"""Normalization: raw text tables into typed relations for the cohort and the checks.

Each function selects its source columns by name, turns the exact sentinel
``NA`` into null (all other text is kept verbatim, so ``na`` or `` NA`` survive
for the sentinel-leak check), parses dates and times strictly, and renames to
the normalized names. Encounters and medications are then reduced to their
distinct rows (exact repeats collapse; rows that share an id but differ
elsewhere all stay). Patients are deliberately *not* deduplicated.

The ``distinct`` is placed after the projection so only the kept columns are
shuffled, and a filter written downstream on a kept column is pushed below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.parse import na_to_null, parse_date, parse_timestamp
from cohortkit.sources.tables import RawSources

ENCOUNTER_COLUMNS = (
    "patient_id",
    "encounter_id",
    "encounter_code",
    "encounter_description",
    "encounter_start_timestamp",
    "encounter_stop_timestamp",
    "encounter_reason",
)
MEDICATION_COLUMNS = (
    "patient_id",
    "encounter_id",
    "medication_code",
    "medication_description",
    "medication_start_date",
    "medication_stop_date",
)
PATIENT_COLUMNS = ("patient_id", "birthdate", "deathdate")


def normalize_encounters(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated encounters with parsed start and stop times."""
    return encounter_rows(raw).distinct()


def encounter_rows(raw: DataFrame) -> DataFrame:
    """:func:`normalize_encounters` with exact repeats, for jobs that select or sum up rows first."""
    return raw.select(
        na_to_null("PATIENT").alias("patient_id"),
        na_to_null("Id").alias("encounter_id"),
        na_to_null("CODE").alias("encounter_code"),
        na_to_null("DESCRIPTION").alias("encounter_description"),
        parse_timestamp(na_to_null("START")).alias("encounter_start_timestamp"),
        parse_timestamp(na_to_null("STOP")).alias("encounter_stop_timestamp"),
        na_to_null("REASONDESCRIPTION").alias("encounter_reason"),
    )


def normalize_medications(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated prescription intervals; a null stop means still active.

    Codes stay text so leading zeros survive. Payer, cost, dispense and reason
    columns are dropped before the ``distinct``, so rows differing only there merge.
    """
    return medication_rows(raw).distinct()


def medication_rows(raw: DataFrame) -> DataFrame:
    """:func:`normalize_medications` with exact repeats, for jobs that select or sum up rows first."""
    return raw.select(
        na_to_null("PATIENT").alias("patient_id"),
        na_to_null("ENCOUNTER").alias("encounter_id"),
        na_to_null(F.col("CODE").cast("string")).alias("medication_code"),
        na_to_null("DESCRIPTION").alias("medication_description"),
        parse_date(na_to_null("START")).alias("medication_start_date"),
        parse_date(na_to_null("STOP")).alias("medication_stop_date"),
    )


def normalize_patients(raw: DataFrame) -> DataFrame:
    """Typed patients: id, birth and death dates; one output row per input row."""
    return raw.select(
        na_to_null("Id").alias("patient_id"),
        parse_date(na_to_null("BIRTHDATE")).alias("birthdate"),
        parse_date(na_to_null("DEATHDATE")).alias("deathdate"),
    )


def load_normalized(sources: RawSources, register_views: bool = False) -> dict[str, DataFrame]:
    """The three normalized relations of a dataset, optionally registered as temp views.

    Views are named ``encounters``, ``medications`` and ``patients`` so SQL users
    and the checks can refer to them by name.
    """
    rel = {
        "encounters": normalize_encounters(sources.encounters),
        "medications": normalize_medications(sources.medications),
        "patients": normalize_patients(sources.patients),
    }
    if register_views:
        for name, df in rel.items():
            df.createOrReplaceTempView(name)
    return rel
