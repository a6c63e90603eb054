"""Continuous normalization of encounters, daily overdose counts and prior-overdose alerts.

All three read the encounters stream, normalize each row by column name as it
arrives (the same expressions as the batch normalization) and keep their
progress and state in a checkpoint folder, so a stopped job resumes where it
left off without losing or double counting rows.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import days
from cohortkit.functions.parse import na_to_null, parse_timestamp
from cohortkit.operators.asof import asof_lookup
from cohortkit.spec import OVERDOSE_STUDY, CohortSpec
from cohortkit.plans.output import output_path
from cohortkit.streaming.common import run_to_completion, stream_table

START = "encounter_start_timestamp"


def _project(raw: DataFrame) -> DataFrame:
    """Row-wise normalization of raw encounters (deduplication is left to the stateful step)."""
    return raw.select(
        na_to_null("PATIENT").alias("patient_id"),
        na_to_null("Id").alias("encounter_id"),
        na_to_null("CODE").alias("encounter_code"),
        na_to_null("DESCRIPTION").alias("encounter_description"),
        parse_timestamp(na_to_null("START")).alias(START),
        parse_timestamp(na_to_null("STOP")).alias("encounter_stop_timestamp"),
        na_to_null("REASONDESCRIPTION").alias("encounter_reason"),
    )


def stream_normalize_encounters(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Append normalized encounters to a Parquet table, dropping rows equal to any row already written.

    Deduplication keeps every distinct row seen so far in the state store
    (no watermark: a repeat may arrive at any time). The file sink commits each
    micro-batch atomically with the source offsets, so a restart neither loses
    nor repeats rows. Returns the table as written.
    """
    loc = location or output_path(spark, "stream_normalize_encounters", root)
    rows = _project(stream_table(spark, root, "encounters")).dropDuplicates()
    q = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{loc}/checkpoint")
        .option("path", f"{loc}/table")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    return spark.read.parquet(f"{loc}/table")


def stream_daily_overdose_counts(spark: SparkSession, root: str, location: str | None = None, spec: CohortSpec = OVERDOSE_STUDY) -> DataFrame:
    """Per calendar day: distinct overdose encounters and patients, kept current as rows arrive, late ones included.

    Each row contributes an (encounter) and a (patient) entry for its day; the
    state store drops entries already counted, and the per-day counts are
    re-emitted in full each trigger. The result has one row per calendar day, so
    rewriting it whole stays cheap at any data size.
    """
    loc = location or output_path(spark, "stream_daily_overdose_counts", root)
    rows = _project(stream_table(spark, root, "encounters")).where(
        (F.col("encounter_reason") == F.lit(spec.reason)) & F.col(START).isNotNull() & F.col("encounter_id").isNotNull()
    )
    entries = rows.select(
        F.to_date(START).alias("day"),
        F.explode(
            F.array(
                F.struct(F.lit("encounter").alias("kind"), F.col("encounter_id").alias("id")),
                F.struct(F.lit("patient").alias("kind"), F.col("patient_id").alias("id")),
            )
        ).alias("e"),
    ).select("day", "e.kind", "e.id")
    counts = entries.dropDuplicates(["day", "kind", "id"]).groupBy("day").agg(
        F.count_if(F.col("kind") == "encounter").alias("overdose_encounters"),
        F.count_if((F.col("kind") == "patient") & F.col("id").isNotNull()).alias("overdose_patients"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{loc}/table")

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{loc}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    return spark.read.parquet(f"{loc}/table")


def prior_overdose(qualifying: DataFrame, spec: CohortSpec) -> DataFrame:
    """For each (patient, encounter, start), the latest other overdose of the patient in the preceding window.

    An as-of lookup over one row per (patient, start) holding the smallest id
    finds the latest earlier start without pairing encounters. Only when that
    candidate is the same encounter (an id recorded with two starts) is the
    row recomputed by a direct comparison restricted to those rows.
    """
    window = days(spec.long_window_days)
    triples = qualifying.select("patient_id", "encounter_id", START).distinct()
    per_start = triples.groupBy("patient_id", START).agg(F.min("encounter_id").alias("pid"))
    found = asof_lookup(triples, per_start, ["patient_id"], START, START, ["pid"], direction="prev", out="m")
    j = triples.join(found, ["patient_id", START]).where(
        F.col("m").isNotNull() & (F.col("m." + START) >= F.col(START) - window)
    )
    ok = j.where(F.col("m.pid") != F.col("encounter_id")).select(
        "patient_id", "encounter_id", START, F.col("m.pid").alias("prior_encounter_id"), F.col("m." + START).alias("prior_start")
    )
    same = j.where(F.col("m.pid") == F.col("encounter_id")).select("patient_id", "encounter_id", START)
    other = triples.select(F.col("patient_id").alias("o_pid"), F.col("encounter_id").alias("o_id"), F.col(START).alias("o_start"))
    k3 = ["patient_id", "encounter_id", START]
    cand = same.join(
        other,
        (F.col("patient_id") == F.col("o_pid"))
        & (F.col("o_id") != F.col("encounter_id"))
        & (F.col("o_start") < F.col(START))
        & (F.col("o_start") >= F.col(START) - window),
    )
    best = cand.groupBy(*k3).agg(F.max("o_start").alias("prior_start"))
    redo = (
        cand.join(best, k3)
        .where(F.col("o_start") == F.col("prior_start"))
        .groupBy(*k3, "prior_start")
        .agg(F.min("o_id").alias("prior_encounter_id"))
        .select(*k3, "prior_encounter_id", "prior_start")
    )
    return ok.unionByName(redo)


_refresh_lock = threading.Lock()


def stream_prior_overdose_alerts(spark: SparkSession, root: str, location: str | None = None, spec: CohortSpec = OVERDOSE_STUDY) -> DataFrame:
    """Alerts for overdoses preceded by another overdose of the patient within the window, kept current.

    Each micro-batch appends its qualifying encounters to a landing table (one
    folder per batch id, rewritten on retry), then recomputes the alerts of the
    patients it touched from everything landed so far and writes them as that
    batch's version. The current alerts of a patient are those of the latest
    batch that touched it, so a late earlier encounter re-emits the alerts it
    changes. Returns the current alerts.
    """
    loc = location or output_path(spark, "stream_prior_overdose_alerts", root)
    rows = _project(stream_table(spark, root, "encounters")).where(
        (F.col("encounter_reason") == F.lit(spec.reason)) & F.col(START).isNotNull() & F.col("encounter_id").isNotNull()
    ).select("patient_id", "encounter_id", START)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{loc}/landing/batch_id={batch_id}")
        with _refresh_lock:
            landed = spark.read.parquet(f"{loc}/landing").drop("batch_id")
            touched = spark.read.parquet(f"{loc}/landing/batch_id={batch_id}").select("patient_id").distinct()
            scope = landed.join(touched, "patient_id", "left_semi")
            prior_overdose(scope, spec).write.mode("overwrite").parquet(f"{loc}/alerts/batch_id={batch_id}")
            touched.write.mode("overwrite").parquet(f"{loc}/touched/batch_id={batch_id}")

    q = (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{loc}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    return current_versions(spark, f"{loc}/alerts", f"{loc}/touched", "patient_id")


def current_versions(spark: SparkSession, versions: str, touched: str, key: str) -> DataFrame:
    """Rows of the latest batch version that touched each key."""
    latest = spark.read.parquet(touched).groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.parquet(versions)
    return rows.join(latest, [key, "batch_id"], "inner").drop("batch_id")
