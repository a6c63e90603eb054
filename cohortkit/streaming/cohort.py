"""Keep the overdose cohort current while encounters, patients and medications stream in.

Every feature of the cohort is computed within one patient (all joins carry
``patient_id``), so the cohort of a patient depends only on that patient's
rows. The job exploits this:

1. three streams (one per source) normalize each micro-batch by column name
   and land it in a Parquet table partitioned by ``bucket``, a hash of the
   patient id, in a folder named by the batch id (a retried batch rewrites its
   own folder, so nothing is landed twice);
2. the same batch then rebuilds the cohort of the patients it names, and no
   others, from all their rows landed so far, and adds the result to the output
   as a new revision. :func:`current_cohort` reads each patient's last revision.

A late patient row, medication or readmission therefore revises the rows
emitted earlier for its patient, and replays after a restart change nothing.
Rebuilds are serialized so the last one for a patient always sees every landed
row. Nothing is overwritten: a revision counts only once the list of its
patients is written, which happens last, so a crash leaves the revision before
it in force. Revisions that were replaced stay in the output folder.
"""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.parse import na_to_null, parse_date, parse_timestamp
from cohortkit.operators.cohort import assemble_cohort, cohort_parts
from cohortkit.spec import OVERDOSE_STUDY, CohortSpec
from cohortkit.plans.output import output_path
from cohortkit.streaming.common import run_to_completion, stream_table
from cohortkit.session import reliable_checkpoint

_lock = threading.Lock()


def _normalized(name: str, raw: DataFrame) -> DataFrame:
    """Row-wise normalization of one source (exact repeats are collapsed when the cohort is rebuilt)."""
    if name == "encounters":
        return raw.select(
            na_to_null("PATIENT").alias("patient_id"),
            na_to_null("Id").alias("encounter_id"),
            na_to_null("CODE").alias("encounter_code"),
            na_to_null("DESCRIPTION").alias("encounter_description"),
            parse_timestamp(na_to_null("START")).alias("encounter_start_timestamp"),
            parse_timestamp(na_to_null("STOP")).alias("encounter_stop_timestamp"),
            na_to_null("REASONDESCRIPTION").alias("encounter_reason"),
        )
    if name == "medications":
        return raw.select(
            na_to_null("PATIENT").alias("patient_id"),
            na_to_null("ENCOUNTER").alias("encounter_id"),
            na_to_null(F.col("CODE").cast("string")).alias("medication_code"),
            na_to_null("DESCRIPTION").alias("medication_description"),
            parse_date(na_to_null("START")).alias("medication_start_date"),
            parse_date(na_to_null("STOP")).alias("medication_stop_date"),
        )
    return raw.select(
        na_to_null("Id").alias("patient_id"),
        parse_date(na_to_null("BIRTHDATE")).alias("birthdate"),
        parse_date(na_to_null("DEATHDATE")).alias("deathdate"),
    )


def patient_bucket(patient_id: Column, n: int) -> Column:
    """Stable bucket of a patient id in ``[0, n)``."""
    return F.pmod(F.xxhash64(patient_id), F.lit(n)).cast("int")


def rebuild_patients(spark: SparkSession, loc: str, named: DataFrame, spec: CohortSpec) -> None:
    """Recompute the cohort of the patients in ``named`` (patient_id, bucket) from all their landed rows, as a new revision.

    A batch may name every patient. Only overdose encounters are therefore
    compared with the names, and of medications and patients only the rows that
    belong to encounters left by that are shuffled and deduplicated.
    """
    named = reliable_checkpoint(named.where("patient_id is not null").distinct())
    buckets = [r["bucket"] for r in named.select("bucket").distinct().collect()]
    if not buckets:
        return

    def landed(name: str) -> DataFrame | None:
        rows = _stored(spark, f"{loc}/landing/{name}")
        return None if rows is None else rows.where(F.col("bucket").isin(buckets)).drop("batch_id", "bucket")

    enc, med, pat = landed("encounters"), landed("medications"), landed("patients")
    if enc is None or pat is None:
        return
    if med is None:
        med = spark.createDataFrame(
            [],
            "patient_id string, encounter_id string, medication_code string, medication_description string, "
            "medication_start_date date, medication_stop_date date",
        )
    parts = cohort_parts(enc.join(named.select("patient_id"), "patient_id", "left_semi"), med, pat, spec)
    earlier = _stored(spark, f"{loc}/revised")
    revision = 1 if earlier is None else 1 + earlier.agg(F.max("revision")).first()[0]
    assemble_cohort(parts).write.mode("overwrite").parquet(f"{loc}/table/revision={revision}")
    named.select("patient_id").write.mode("overwrite").parquet(f"{loc}/revised/revision={revision}")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_cohort(spark: SparkSession, location: str) -> DataFrame:
    """The cohort as of the last batch: the rows of each patient's last revision."""
    rows = spark.read.parquet(f"{location}/table")
    last = spark.read.parquet(f"{location}/revised").groupBy("patient_id").agg(F.max("revision").alias("revision"))
    return rows.join(last, ["patient_id", "revision"]).select(*(c for c in rows.columns if c != "revision"))


def stream_overdose_cohort(
    spark: SparkSession, root: str, location: str | None = None, spec: CohortSpec = OVERDOSE_STUDY, buckets: int = 32
) -> DataFrame:
    """Run the three source streams until the available input is consumed; return the current cohort."""
    loc = location or output_path(spark, "stream_overdose_cohort", root)
    queries = []
    for name in ("patients", "encounters", "medications"):
        rows = _normalized(name, stream_table(spark, root, name)).withColumn("bucket", patient_bucket(F.col("patient_id"), buckets))

        def process(batch: DataFrame, batch_id: int, name: str = name) -> None:
            batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{loc}/landing/{name}/batch_id={batch_id}")
            with _lock:
                rebuild_patients(spark, loc, batch.select("patient_id", "bucket"), spec)

        queries.append(
            rows.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{loc}/checkpoint/{name}")
            .trigger(availableNow=True)
            .start()
        )
    run_to_completion(*queries)
    return current_cohort(spark, loc)
