"""What is on record about a patient before an index encounter, as model input that never looks ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.parse import na_to_null, parse_date, parse_timestamp
from cohortkit.operators.bitmaps import rows_of
from cohortkit.operators.cohort import START
from cohortkit.operators.intervals import active_counts
from cohortkit.session import stored_table


def history_features(
    cohort: DataFrame, encounters: DataFrame, medications: DataFrame, procedures: DataFrame, allergies: DataFrame, reason: str
) -> DataFrame:
    """Counts of earlier encounters, medications, procedures and open allergies per index encounter.

    Things that count once are reduced to their earliest record, so what came
    before a moment is a running sum over days and, within the index day, over
    its moments. No index encounter is paired with the patient's records, and no
    window holds more than a patient's days or one day's moments.

    ``medications`` and ``encounters`` are normalized, the other two raw. Repeated
    rows change nothing.
    Records without a valid start never count.
    """
    index = cohort.select("patient_id", "encounter_id", START).distinct().withColumn("day", F.to_date(START))
    patients = index.select("patient_id").distinct()

    def theirs(rows: DataFrame) -> DataFrame:
        return rows_of(rows, patients, ["patient_id"])

    moments = stored_table(_moments(theirs(encounters.select("patient_id", "encounter_id", START, "encounter_reason")), reason))
    codes = theirs(medications).where("medication_code is not null").groupBy("patient_id", "medication_code")
    done = procedures.select(na_to_null("PATIENT").alias("patient_id"), na_to_null("CODE").alias("code"), parse_timestamp("DATE").cast("date").alias("day"))
    one, never = F.lit(1), F.lit(None).cast("date")
    before_day = active_counts(
        index,
        "day",
        "patient_id",
        [
            (moments.withColumn("stop", never), "day", "stop", {"encounters": F.col("ids"), "overdoses": F.col("overdose_ids")}),
            (codes.agg(F.min("medication_start_date").alias("day")).withColumn("stop", never), "day", "stop", {"prior_medications": one}),
            (theirs(done).where("code is not null").distinct().withColumn("stop", never), "day", "stop", {"prior_procedures": one}),
            (_allergy_spells(allergies, theirs), "start", "stop", {"active_allergies": one}),
        ],
    )

    # At equal moments the index encounter sorts first, so only earlier ones are summed.
    points = index.select("patient_id", "day", START).distinct().select("*", F.lit(0).alias("ids"), F.lit(0).alias("overdose_ids"), F.lit(0).alias("seen"))
    so_far = Window.partitionBy("patient_id", "day").orderBy(START, "seen").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = (
        points.unionByName(moments.withColumn("seen", F.lit(1)))
        .select("patient_id", START, "seen", *(F.sum(c).over(so_far).alias(f"{c}_today") for c in ("ids", "overdose_ids", "seen")))
        .where("seen = 0")
        .drop("seen")
    )

    days = moments.select("patient_id", "day", F.lit(True).alias("recorded")).unionByName(index.select("patient_id", "day", F.lit(False).alias("recorded")))
    earlier = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_days = days.groupBy("patient_id", "day").agg(F.max("recorded").alias("recorded")).select(
        "patient_id", "day", F.max(F.when(F.col("recorded"), F.col("day"))).over(earlier).alias("last_day")
    )

    return (
        index.join(before_day, ["patient_id", "day"])
        .join(same_day, ["patient_id", START])
        .join(last_days, ["patient_id", "day"])
        .select(
            "patient_id",
            "encounter_id",
            START,
            (F.col("encounters") + F.col("ids_today")).alias("prior_encounters"),
            (F.col("overdoses") + F.col("overdose_ids_today")).alias("prior_overdoses"),
            F.when(F.col("seen_today") > 0, 0).otherwise(F.datediff("day", "last_day")).alias("days_since_last"),
            "prior_medications",
            "prior_procedures",
            "active_allergies",
        )
    )


def _moments(encounters: DataFrame, reason: str) -> DataFrame:
    """Per patient and moment at which encounters start, how many ids, and overdose ids, start there for the first time."""
    started = encounters.where(F.col(START).isNotNull())
    firsts = started.groupBy("patient_id", "encounter_id").agg(
        F.min(START).alias("first"), F.min(F.when(F.col("encounter_reason") == reason, F.col(START))).alias("first_overdose")
    ).where("encounter_id is not null")
    parts = [
        started.select("patient_id", START, F.lit(0).alias("ids"), F.lit(0).alias("overdose_ids")),
        firsts.select("patient_id", F.col("first").alias(START), F.lit(1).alias("ids"), F.lit(0).alias("overdose_ids")),
        firsts.where("first_overdose is not null").select("patient_id", F.col("first_overdose").alias(START), F.lit(0).alias("ids"), F.lit(1).alias("overdose_ids")),
    ]
    moments = parts[0].union(parts[1]).union(parts[2]).groupBy("patient_id", START)
    return moments.agg(F.sum("ids").alias("ids"), F.sum("overdose_ids").alias("overdose_ids")).withColumn("day", F.to_date(START))


def _allergy_spells(allergies: DataFrame, theirs) -> DataFrame:
    """Per patient and allergy, the spells in which it is open; overlapping records become one."""
    open_end = F.lit("9999-12-31").cast("date")
    records = allergies.select(
        na_to_null("PATIENT").alias("patient_id"), na_to_null("CODE").alias("code"), parse_date("START").alias("start"), F.coalesce(parse_date("STOP"), open_end).alias("stop")
    )
    records = theirs(records).where("code is not null and stop > start").groupBy("patient_id", "code", "start").agg(F.max("stop").alias("stop"))
    by_start = Window.partitionBy("patient_id", "code").orderBy("start")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spells = records.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("spell", F.sum("new").over(by_start))
    return spells.groupBy("patient_id", "code", "spell").agg(F.min("start").alias("start"), F.nullif(F.max("stop"), open_end).alias("stop"))
