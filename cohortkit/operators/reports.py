"""Summary reports over a built cohort and encounter-level medication burden."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col
from cohortkit.functions.parse import na_to_null, parse_timestamp
from cohortkit.functions.temporal import minutes_between
from cohortkit.operators.bitmaps import rows_of
from cohortkit.operators.cohort import START, STOP, active_medication_counts_by_day, medications_of
from cohortkit.operators.intervals import active_counts
from cohortkit.spec import CohortSpec

#: Text of a charge: digits with at most two decimals.
AMOUNT = r"^-?\d+(\.\d{1,2})?\z"


def _rate(n: str, d: str):
    return F.try_divide(F.col(n).cast("double"), F.col(d).cast("double"))


def summary_by_year(cohort: DataFrame) -> DataFrame:
    return (
        cohort.groupBy(F.year(START).cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("cohort_rows"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            F.sum("death_at_visit_ind").cast("long").alias("deaths"),
            F.sum("current_opioid_ind").cast("long").alias("opioid_rows"),
            F.sum("readmission_90_day_ind").cast("long").alias("readmit_90"),
            F.sum("readmission_30_day_ind").cast("long").alias("readmit_30"),
        )
        .withColumn("readmit_90_rate", _rate("readmit_90", "cohort_rows"))
        .orderBy("year")
    )


def rate_by_age(cohort: DataFrame) -> DataFrame:
    return (
        cohort.groupBy("age_at_visit")
        .agg(
            F.count(F.lit(1)).alias("cohort_rows"),
            F.sum("readmission_90_day_ind").cast("long").alias("readmit_90"),
            F.sum("readmission_30_day_ind").cast("long").alias("readmit_30"),
        )
        .withColumn("rate_90", _rate("readmit_90", "cohort_rows"))
        .withColumn("rate_30", _rate("readmit_30", "cohort_rows"))
        .orderBy("age_at_visit")
    )


def opioid_crosstab(cohort: DataFrame) -> DataFrame:
    return (
        cohort.groupBy("current_opioid_ind")
        .agg(
            F.count(F.lit(1)).alias("cohort_rows"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            F.sum("readmission_90_day_ind").cast("long").alias("readmit_90"),
            F.sum("death_at_visit_ind").cast("long").alias("deaths"),
            F.avg("count_current_meds").cast("double").alias("mean_current_meds"),
        )
        .select(
            "current_opioid_ind",
            "cohort_rows",
            "distinct_patients",
            "readmit_90",
            _rate("readmit_90", "cohort_rows").alias("rate_90"),
            "deaths",
            "mean_current_meds",
        )
        .orderBy("current_opioid_ind")
    )


def count_histogram(cohort: DataFrame) -> DataFrame:
    return (
        cohort.groupBy("count_current_meds")
        .agg(F.count(F.lit(1)).alias("cohort_rows"), F.sum("current_opioid_ind").cast("long").alias("opioid_rows"))
        .orderBy("count_current_meds")
    )


def patient_summary(cohort: DataFrame) -> DataFrame:
    return cohort.groupBy("patient_id").agg(
        F.count_distinct("encounter_id").alias("index_encounters"),
        F.min(START).alias("first_start"),
        F.max(START).alias("last_start"),
        F.count_distinct(F.when(F.col("readmission_90_day_ind") == 1, F.col("encounter_id"))).alias("readmit_90_encounters"),
        F.max(F.when(F.col("current_opioid_ind") == 1, 1).otherwise(0)).cast("int").alias("any_opioid"),
        F.max(F.when(F.col("death_at_visit_ind") == 1, 1).otherwise(0)).cast("int").alias("died_at_visit"),
    )


def description_use(cohort: DataFrame, medications: DataFrame) -> DataFrame:
    """Where a medication of each description is active: (medication_description, patient_id, day, encounter_id, encounters).

    No (encounter, medication) pairs are formed. Index days meet the patient's
    descriptions within a year, and only in years in which a medication of that
    description runs, so a patient with very many records is spread over the
    years. The day counter then tells, per (patient, description, day), whether
    any is active.

    Index encounters are counted per patient and day before they are joined to
    those days: ``encounters`` is their number and ``encounter_id`` null. Only
    an encounter recorded under several days keeps a row and its id for each,
    as it must not count twice.
    """
    index = cohort.select("patient_id", "encounter_id", F.to_date(START).alias("day")).where("day is not null").distinct()
    meds = medications_of(index, medications.where(F.col("medication_description").isNotNull()))
    last = index.groupBy("patient_id").agg(F.max(F.year("day")).alias("last"))
    start, stop = F.year("medication_start_date"), F.least(F.year("medication_stop_date"), F.col("last"))  # least skips nulls
    descriptions = (
        meds.join(last, "patient_id")
        .where(start <= stop)
        .select("patient_id", "medication_description", F.explode(F.sequence(start, stop)).alias("year"))
        .distinct()
    )
    days = index.select("patient_id", "day", F.year("day").alias("year")).distinct()
    points = days.join(descriptions, ["patient_id", "year"])
    keys = ["patient_id", "medication_description"]
    active = active_counts(points, "day", keys, [(meds, "medication_start_date", "medication_stop_date", {"n": F.lit(1)})])

    dated = index.groupBy("patient_id", "encounter_id").agg(F.collect_set("day").alias("days"))
    several = F.when(F.size("days") > 1, F.col("encounter_id"))
    visits = dated.select("patient_id", F.explode("days").alias("day"), several.alias("several"), "encounter_id")
    visits = visits.groupBy("patient_id", "day", "several").agg(F.count("encounter_id").alias("encounters"))
    return active.where(F.col("n") > 0).drop("n").join(visits.withColumnRenamed("several", "encounter_id"), ["patient_id", "day"])


def top_descriptions(cohort: DataFrame, medications: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` medication descriptions active at the most index encounters."""
    counts = _use_counts(description_use(cohort, medications), "medication_description")
    order = [F.col("encounter_count").desc(), F.col("medication_description").asc()]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "medication_description", "encounter_count", "patient_count"
    )


def descriptions_by_year(cohort: DataFrame, medications: DataFrame) -> DataFrame:
    """Every medication description active at index encounters of a year, ranked within the year."""
    counts = _use_counts(description_use(cohort, medications).withColumn("year", F.year("day")), "year", "medication_description")
    in_year = Window.partitionBy("year").orderBy(F.col("encounter_count").desc(), F.col("medication_description").asc())
    return counts.select(
        "year", F.row_number().over(in_year).alias("rank"), "medication_description", "encounter_count", "patient_count"
    ).orderBy("year", "rank")


def _use_counts(use: DataFrame, *group: str) -> DataFrame:
    """Distinct encounters and patients per group of :func:`description_use` rows."""
    encounters = F.when(F.col("encounter_id").isNull(), F.sum("encounters")).otherwise(1)
    per_encounter = use.groupBy(*group, "patient_id", "encounter_id").agg(encounters.alias("encounters"))
    per_patient = per_encounter.groupBy(*group, "patient_id").agg(F.sum("encounters").alias("encounters"))
    return per_patient.groupBy(*group).agg(F.sum("encounters").alias("encounter_count"), F.count(F.lit(1)).alias("patient_count"))


def care_costs(cohort: DataFrame, encounters: DataFrame, medications: DataFrame, procedures: DataFrame) -> DataFrame:
    """Encounter, medication and procedure charges per index encounter, exact to the cent.

    Takes the raw tables. Copies of an encounter are one charge, the largest;
    repeated medication and procedure rows count once. Charges are limited to
    the index encounters before rows are compared for repeats. Text that is no
    amount adds nothing.
    """
    keys = cohort.select("patient_id", "encounter_id").distinct()

    def charges(raw: DataFrame, encounter: str, amount: str) -> DataFrame:
        rows = raw.withColumns({"patient_id": F.col("PATIENT"), "encounter_id": F.col(encounter)})
        rows = rows_of(rows, keys, ["patient_id", "encounter_id"]).distinct()
        value = F.when(F.col(amount).rlike(AMOUNT), F.col(amount).try_cast("decimal(18,2)"))
        return rows.withColumn("charge", value).groupBy("patient_id", "encounter_id")

    costs = {
        "encounter_cost": charges(encounters.select("PATIENT", "Id", "COST"), "Id", "COST").agg(F.max("charge").alias("encounter_cost")),
        "medication_cost": charges(medications, "ENCOUNTER", "TOTALCOST").agg(F.sum("charge").alias("medication_cost")),
        "procedure_cost": charges(procedures, "ENCOUNTER", "COST").agg(F.sum("charge").alias("procedure_cost")),
    }
    out = keys
    for name, cost in costs.items():
        out = out.join(cost, ["patient_id", "encounter_id"], "left")
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("decimal(18,2)"))
    return out.withColumn("total_cost", sum(map(F.col, costs), F.lit(0)).cast("decimal(18,2)"))


def medication_burden(encounters: DataFrame, medications: DataFrame, spec: CohortSpec) -> DataFrame:
    """Active (code, start) count and keyword flag at every encounter, without forming pairs."""
    triples = encounters.where(
        F.col("patient_id").isNotNull() & F.col("encounter_id").isNotNull() & F.col(START).isNotNull()
    ).select("patient_id", "encounter_id", START).distinct().withColumn("__d", F.to_date(START))
    counts = active_medication_counts_by_day(triples, "__d", medications, spec)
    j = triples.join(counts, ["patient_id", "__d"], "left")
    return j.select(
        "patient_id",
        "encounter_id",
        START,
        F.coalesce(F.col("active_pairs"), F.lit(0)).cast("long").alias("active_count"),
        F.when(F.col("active_keyword_rows") > 0, 1).otherwise(0).cast("int").alias("opioid_ind"),
    )


def approx_distinct_by_group(
    df: DataFrame, group: str, value: str, group_out: str, out: str, lg_config_k: int = 14, exact_below: int = 1000
) -> DataFrame:
    """Distinct ``value`` count per ``group``: an HLL sketch estimate, made exact for small groups.

    The sketch (2**``lg_config_k`` buckets, about 0.8% standard error at 14) is
    one mergeable partial aggregate per partition. Groups whose estimate is
    below ``exact_below`` are recounted exactly from their distinct
    (group, value) pairs, which are few by construction, so small counts are
    exact and large ones carry only the sketch's error. A null group is a group.
    """
    base = df.select(as_col(group).alias("__g"), as_col(value).alias("__v"))
    est = base.groupBy("__g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("__v", lg_config_k)).alias("__est"))
    small = est.where(F.col("__est") < exact_below).select(F.col("__g").alias("__sg"))
    exact = (
        base.join(small, base["__g"].eqNullSafe(small["__sg"]), "left_semi")
        .groupBy(F.col("__g").alias("__xg"))
        .agg(F.count_distinct("__v").alias("__exact"))
    )
    j = est.join(exact, est["__g"].eqNullSafe(exact["__xg"]), "left")
    return j.select(F.col("__g").alias(group_out), F.coalesce("__exact", "__est").cast("long").alias(out))


def stay_quantiles(encounters_raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile stay in minutes per encounter class, with the exact count.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``count / accuracy`` of the exact rank.
    """
    rows = encounters_raw.distinct().select(
        F.col("ENCOUNTERCLASS").alias("encounter_class"),
        parse_timestamp(na_to_null("START")).alias("s"),
        parse_timestamp(na_to_null("STOP")).alias("t"),
    )
    stays = rows.where(F.col("s").isNotNull() & F.col("t").isNotNull() & (F.col("t") >= F.col("s"))).select(
        "encounter_class", minutes_between("t", "s").alias("m")
    )
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return stays.groupBy("encounter_class").agg(F.count(F.lit(1)).alias("stays"), q.alias("__q")).select(
        "encounter_class",
        "stays",
        F.col("__q")[0].cast("double").alias("p50_minutes"),
        F.col("__q")[1].cast("double").alias("p90_minutes"),
        F.col("__q")[2].cast("double").alias("p99_minutes"),
    )


def readmission_survival(cohort: DataFrame, opioids: DataFrame, pool: DataFrame, encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of staying free of another overdose, with and without active opioids.

    Every patient counts once, from the stop of the first index encounter until
    the next overdose, death or the end of the records. The curve is computed
    from one count per group and day, so its size does not grow with the cohort.
    """
    earliest = F.struct(START, "encounter_id", F.col(STOP).isNull().alias("open"), F.col(STOP).alias("stop"))
    subjects = cohort.groupBy("patient_id").agg(F.min(earliest).alias("index")).select("patient_id", "index.encounter_id", "index.stop").where("stop is not null")
    again = (
        subjects.join(pool.select("patient_id", F.col("encounter_id").alias("next_id"), F.col(START).alias("next")), "patient_id")
        .where("next > stop and next_id <> encounter_id")
        .groupBy("patient_id")
        .agg(F.min("next").cast("date").alias("event"))
    )
    deaths = patients.join(subjects, "patient_id", "left_semi").groupBy("patient_id").agg(F.min("deathdate").alias("died"))
    ended = encounters.agg(F.max(START).cast("date").alias("ended"))
    censored = F.least("died", "ended")
    had_event = F.col("event").isNotNull() & (F.col("event") <= censored)
    days = (
        subjects.join(again, "patient_id", "left")
        .join(deaths, "patient_id", "left")
        .join(opioids, ["patient_id", "encounter_id"], "left")
        .crossJoin(F.broadcast(ended))  # one row
        .select(
            F.coalesce("current_opioid_ind", F.lit(0)).alias("current_opioid_ind"),
            F.greatest(F.datediff(F.when(had_event, F.col("event")).otherwise(censored), F.col("stop").cast("date")), F.lit(0)).alias("day"),
            had_event.alias("had_event"),
        )
        .groupBy("current_opioid_ind", "day")
        .agg(F.count(F.lit(1)).alias("subjects"), F.count_if("had_event").alias("events"))
    )
    group = Window.partitionBy("current_opioid_ind")
    at_risk = F.sum("subjects").over(group.orderBy(F.desc("day")))
    return (
        days.withColumn("at_risk", at_risk)
        .where("events > 0")
        .withColumn("survival", F.product(1 - F.col("events") / F.col("at_risk")).over(group.orderBy("day")))
        .select("current_opioid_ind", "day", "at_risk", "events", "survival")
    )
