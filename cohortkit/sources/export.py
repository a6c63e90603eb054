"""Export of the cohort as a headered CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output column names of the export, in order, with the cohort column each one carries.
EXPORT_COLUMNS = [
    ("PATIENT_ID", "patient_id"),
    ("ENCOUNTER_ID", "encounter_id"),
    ("HOSPITAL_ENCOUNTER_DATE", "encounter_start_timestamp"),
    ("AGE_AT_VISIT", "age_at_visit"),
    ("DEATH_AT_VISIT_IND", "death_at_visit_ind"),
    ("COUNT_CURRENT_MEDS", "count_current_meds"),
    ("CURRENT_OPIOID_IND", "current_opioid_ind"),
    ("READMISSION_90_DAY_IND", "readmission_90_day_ind"),
    ("READMISSION_30_DAY_IND", "readmission_30_day_ind"),
    ("FIRST_READMISSION_DATE", "first_readmission_timestamp"),
]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def export_frame(cohort: DataFrame) -> DataFrame:
    """The ten export columns, ordered by start, then patient id, then encounter id (nulls last)."""
    return cohort.select(*[F.col(src).alias(dst) for dst, src in EXPORT_COLUMNS]).orderBy(
        F.asc_nulls_last("HOSPITAL_ENCOUNTER_DATE"), F.asc_nulls_last("PATIENT_ID"), F.asc_nulls_last("ENCOUNTER_ID")
    )


def write_export(cohort: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the export as headered CSV, replacing any earlier export at ``path``.

    The sort is a range partitioning, so part files follow each other in row
    order and Spark writes them in parallel; ``single_file`` funnels the rows
    through one task and is meant for small cohorts only. Timestamps print as
    ``yyyy-MM-dd HH:mm:ss`` and nulls as empty fields.
    """
    out = export_frame(cohort)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
