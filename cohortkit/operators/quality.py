"""Data-quality checks over a built cohort.

A check is a query that returns the offending rows and is empty when the check
passes. They take the cohort and the normalized relations as DataFrames, so
they run unchanged on any build. Row-level checks share one helper
(:func:`row_rule`) that filters and labels; SQL's three-valued logic is kept,
so a null value fails a comparison and is not reported unless a rule says so.
The ``corrected_*`` rules close the known gaps of the plain ones (nulls,
the cutoff boundary and false negatives).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import contains_any, ntz
from cohortkit.functions.parse import is_sentinel_variant
from cohortkit.functions.temporal import age_in_years
from cohortkit.operators.bitmaps import rows_of
from cohortkit.operators.cohort import KEYS, START, STOP
from cohortkit.operators.intervals import active_pairs, longest_intervals
from cohortkit.spec import CohortSpec

FLAGS = ["death_at_visit_ind", "current_opioid_ind", "readmission_90_day_ind", "readmission_30_day_ind"]

# Violation codes of the metric and range rules, with what each one means.
VIOLATION_LEGEND = [
    ("death_ind_inc", "Death flag inconsistent with the death date and the encounter dates"),
    ("opioid_false_pos", "Opioid flag set but no active opioid medication found"),
    ("read30_no90", "30-day readmission without a 90-day readmission"),
    ("read_date_null", "90-day flag disagrees with the presence of a readmission time"),
    ("ind_not_01", "An indicator flag is outside 0 and 1"),
    ("count_neg_or_null", "Active medication count is null or negative"),
    ("read_date_before", "First readmission precedes the encounter start"),
]


def row_rule(cohort: DataFrame, condition: Column, label_col: str, label: str, *extra: str | Column) -> DataFrame:
    """Rows of ``cohort`` meeting ``condition`` as (keys, extra columns, label)."""
    return cohort.where(condition).select(*KEYS, *extra, F.lit(label).alias(label_col))


# --- reconciliation ---------------------------------------------------------------------------


def expected_keys(encounters: DataFrame, patients: DataFrame, spec: CohortSpec) -> DataFrame:
    """Cohort membership recomputed from the normalized sources, independently of the build.

    A null encounter id is kept here, so a (patient, null) key can appear.
    """
    e = encounters.where(
        (F.col("encounter_reason") == F.lit(spec.reason)) & (F.col(START) >= ntz(spec.cutoff))
    ).select("patient_id", "encounter_id", START)
    p = patients.select(F.col("patient_id").alias("p_id"), "birthdate")
    age = age_in_years(F.col(START), F.col("birthdate"))
    return (
        e.join(p, e["patient_id"] == p["p_id"], "inner")
        .where(age.between(spec.min_age, spec.max_age))
        .select(*KEYS)
        .distinct()
    )


def missing_keys(expected: DataFrame, cohort: DataFrame) -> DataFrame:
    """Expected keys absent from the cohort; a key with a null part never matches."""
    return expected.join(cohort.select(*KEYS), KEYS, "left_anti").withColumn(
        "failure_reason", F.lit("Missing from final overdose_cohort")
    )


def unexpected_keys(cohort: DataFrame, expected: DataFrame) -> DataFrame:
    """Cohort rows whose key is not expected; repeated rows report repeatedly."""
    return cohort.select(*KEYS).join(expected, KEYS, "left_anti").withColumn(
        "failure_reason", F.lit("Unexpected row in overdose_cohort")
    )


def reconcile_counts(index_rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """One row when the cohort's row count differs from the index rows' count, else none."""
    e = index_rows.agg(F.count(F.lit(1)).alias("expected"))
    a = cohort.agg(F.count(F.lit(1)).alias("actual"))
    return (
        e.crossJoin(a)
        .where(F.col("expected") != F.col("actual"))
        .select(
            "expected",
            "actual",
            (F.col("actual") - F.col("expected")).alias("difference"),
            F.when(F.col("actual") > F.col("expected"), "Extra rows in overdose_cohort")
            .otherwise("Missing rows in overdose_cohort")
            .alias("failure_type"),
        )
    )


def joined_rows(index_rows: DataFrame, matches: Sequence[DataFrame]) -> DataFrame:
    """One row, ``pre_group``: how many rows left-joining the features to the index rows gives.

    Each of ``matches`` holds a feature's number of rows per key. A key's index
    rows each give the product of these numbers, where none counts as one, so
    the joined rows are counted without existing.
    """
    keys = index_rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__n0"))
    names = ["__n0"]
    for feature in matches:
        names.append(f"__n{len(names)}")
        keys = keys.join(feature.select(*KEYS, F.col("matches").alias(names[-1])), KEYS, "left")
    product = reduce(lambda a, b: a * b, (F.coalesce(F.greatest(n, F.lit(1)), F.lit(1)) for n in names))
    return keys.agg(F.coalesce(F.sum(product), F.lit(0)).cast("long").alias("pre_group"))


def check_fanout(index_rows: DataFrame, matches: Sequence[DataFrame], cohort: DataFrame, max_ratio: int = 100) -> DataFrame:
    """One row when joining the features loses index rows, multiplies them beyond ``max_ratio`` or changes the grain."""
    counts = joined_rows(index_rows, matches)
    for rows, name in ((index_rows, "base_rows"), (cohort, "final_rows")):
        counts = counts.crossJoin(rows.agg(F.count(F.lit(1)).alias(name)))  # one row each
    base, joined, final = F.col("base_rows"), F.col("pre_group"), F.col("final_rows")
    reason = (
        F.when(joined < base, "Rows lost during LEFT JOINs (unexpected)")
        .when(joined > base * max_ratio, "Severe fan-out detected during joins")
        .when(final != base, "Final agg. did not preserve 1 row per encounter")
    )
    ratio = F.when(base == 0, 0.0).otherwise(F.round(joined / base, 4)).alias("fanout_ratio")
    return counts.select(base, joined, final, ratio, reason.alias("failure_reason")).where("failure_reason is not null")


def sentinel_leaks(relations: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Columns still holding ``na`` in another spelling (trimmed, any case), non-zero counts only.

    One aggregate per relation counts every listed column in a single pass.
    """
    parts = []
    for table, (df, cols) in relations.items():
        agg = df.agg(*[F.count_if(is_sentinel_variant(c)).alias(c) for c in cols])
        parts.append(
            agg.select(
                F.lit(table).alias("table_name"),
                F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])).alias("x"),
            ).select("table_name", "x.column_name", F.col("x.n").cast("long").alias("na_row_count"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("na_row_count") > 0).orderBy(F.col("na_row_count").desc(), "table_name", "column_name")


REQUIRED_COLUMNS = [
    ("patient_id", "patient_id"),
    ("encounter_id", "encounter_id"),
    (START, "enc_start"),
    (STOP, "enc_stop"),
    ("age_at_visit", "age_at_visit"),
    ("death_at_visit_ind", "death_at_visit_ind"),
    ("count_current_meds", "count_current_meds"),
    ("current_opioid_ind", "current_opioid_ind"),
    ("readmission_90_day_ind", "read_90_day"),
    ("readmission_30_day_ind", "read_30_day"),
    ("first_readmission_timestamp", "first_readmission"),
]


class MissingColumnsError(ValueError):
    """Raised when the cohort lacks a required output column."""


def require_columns(cohort: DataFrame) -> DataFrame:
    """At most one row of the eleven cohort columns; raises naming any column that is absent."""
    missing = [c for c, _ in REQUIRED_COLUMNS if c not in cohort.columns]
    if missing:
        raise MissingColumnsError(f"cohort is missing required columns: {', '.join(missing)}")
    return cohort.select(*[F.col(c).alias(a) for c, a in REQUIRED_COLUMNS]).limit(1)


# --- grain and criteria -----------------------------------------------------------------------


def null_keys(cohort: DataFrame) -> DataFrame:
    return row_rule(cohort, F.col("patient_id").isNull() | F.col("encounter_id").isNull(), "violation_type", "NULL primary key detected")


def duplicate_keys(cohort: DataFrame) -> DataFrame:
    """Keys occurring more than once; null parts group together."""
    return (
        cohort.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .withColumn("violation_type", F.lit("Duplicate key"))
    )


def source_reason(cohort: DataFrame, encounters: DataFrame, spec: CohortSpec, corrected: bool = False) -> DataFrame:
    """Cohort rows whose same-id source encounter has another reason (joined on the id alone)."""
    e = encounters.select(F.col("encounter_id").alias("e_id"), "encounter_reason")
    j = cohort.select(*KEYS).join(e, F.col("encounter_id") == F.col("e_id"), "inner")
    r = F.col("encounter_reason")
    cond = (r.isNull() | (r != F.lit(spec.reason))) if corrected else (r != F.lit(spec.reason))
    return j.where(cond).select(*KEYS, "encounter_reason", F.lit("Wrong encounter reason").alias("violation_type"))


def cutoff(cohort: DataFrame, spec: CohortSpec, corrected: bool = False) -> DataFrame:
    s = F.col(START)
    cond = (s < ntz(spec.cutoff)) | s.isNull() if corrected else s <= ntz(spec.cutoff)
    return row_rule(cohort, cond, "violation_type", "Start date too early", START)


def age_range(cohort: DataFrame, spec: CohortSpec, corrected: bool = False) -> DataFrame:
    a = F.col("age_at_visit")
    cond = (a < spec.min_age) | (a > spec.max_age)
    if corrected:
        cond = cond | a.isNull()
    return row_rule(cohort, cond, "violation_type", f"Age outside {spec.min_age}-{spec.max_age} range", "age_at_visit")


# --- metric logic -----------------------------------------------------------------------------


def death_flag(cohort: DataFrame, patients: DataFrame, encounters: DataFrame, corrected: bool = False) -> DataFrame:
    """Death flag disagreeing with the patient's death date and the source encounter's dates."""
    p = patients.select(F.col("patient_id").alias("p_id"), "deathdate")
    e = encounters.select(F.col("encounter_id").alias("e_id"), F.col(START).alias("e_start"), F.col(STOP).alias("e_stop"))
    c = cohort.select(*KEYS, START, "death_at_visit_ind")
    j = c.join(p, F.col("patient_id") == F.col("p_id"), "inner").join(e, F.col("encounter_id") == F.col("e_id"), "inner")
    flag, death = F.col("death_at_visit_ind"), F.col("deathdate")
    if corrected:
        expected = F.when(death.between(F.to_date("e_start"), F.to_date("e_stop")), 1).otherwise(0)
        cond = ~flag.eqNullSafe(expected)
    else:
        cond = (
            (flag.isNotNull() & ~flag.isin(0, 1))
            | (death.isNull() & (flag != 0))
            | (death.between(F.to_date(START), F.to_date("e_stop")) & (flag != 1))
        )
    return j.where(cond).select(*KEYS, "death_at_visit_ind", "deathdate", F.lit("death_ind_inc").alias("violation_code"))


def keyword_hits(cohort: DataFrame, medications: DataFrame, spec: CohortSpec) -> DataFrame:
    """Cohort keys with an active keyword medication on some row's start date.

    The build counts medications by day; this pairs days with intervals instead,
    so that a fault in the one shows against the other. Of the medications that a
    patient starts on one day, the one that lasts longest decides. So both sides
    have at most one row per patient and day, which bounds the pairs by the calendar.
    """
    rows = cohort.select(*KEYS, F.to_date(START).alias("__d"))
    start, stop = "medication_start_date", "medication_stop_date"
    meds = medications.where(contains_any("medication_description", spec.keywords)).select("patient_id", start, stop)
    meds = longest_intervals(rows_of(meds, cohort, ["patient_id"]), ["patient_id", start], stop)
    days = rows.select("patient_id", "__d").distinct()
    active = active_pairs(days, meds, "patient_id", F.col("__d"), start, stop).select("patient_id", "__d").distinct()
    return rows.join(active, ["patient_id", "__d"], "left_semi").select(*KEYS).distinct()


def opioid_flag(cohort: DataFrame, medications: DataFrame, spec: CohortSpec, corrected: bool = False) -> DataFrame:
    """Opioid flag set without an active keyword medication (and, corrected, the reverse too)."""
    flag = F.col("current_opioid_ind")
    if corrected:
        hits = keyword_hits(cohort, medications, spec).withColumn("__hit", F.lit(1))
        j = cohort.join(hits, KEYS, "left")
        cond = ~flag.eqNullSafe(F.coalesce(F.col("__hit"), F.lit(0)))
        return j.where(cond).select(*KEYS, "current_opioid_ind", F.lit("opioid_false_pos").alias("violation_code"))
    flagged = cohort.where(flag == 1)
    keys = flagged.select(*KEYS).distinct()
    hits = keyword_hits(cohort.join(keys, KEYS, "left_semi"), medications, spec)
    return flagged.join(hits, KEYS, "left_anti").select(*KEYS, "current_opioid_ind", F.lit("opioid_false_pos").alias("violation_code"))


def readmission_implication(cohort: DataFrame) -> DataFrame:
    cond = (F.col("readmission_30_day_ind") == 1) & (F.col("readmission_90_day_ind") == 0)
    return row_rule(cohort, cond, "violation_code", "read30_no90", "readmission_90_day_ind", "readmission_30_day_ind")


def readmission_nullity(cohort: DataFrame) -> DataFrame:
    f90, t = F.col("readmission_90_day_ind"), F.col("first_readmission_timestamp")
    cond = ((f90 == 0) & t.isNotNull()) | ((f90 == 1) & t.isNull())
    return row_rule(cohort, cond, "violation_code", "read_date_null", "readmission_90_day_ind", "first_readmission_timestamp")


def indicator_domain(cohort: DataFrame, corrected: bool = False) -> DataFrame:
    if corrected:
        cond = F.lit(False)
        for f in FLAGS:
            cond = cond | F.col(f).isNull() | ~F.col(f).isin(0, 1)
    else:
        cond = F.lit(False)
        for f in FLAGS:
            cond = cond | (F.col(f).isNotNull() & ~F.col(f).isin(0, 1))
    return row_rule(cohort, cond, "violation_code", "ind_not_01")


def med_count_non_negative(cohort: DataFrame) -> DataFrame:
    c = F.col("count_current_meds")
    return row_rule(cohort, c.isNull() | (c < 0), "violation_code", "count_neg_or_null")


def readmission_order(cohort: DataFrame, corrected: bool = False) -> DataFrame:
    t, s = F.col("first_readmission_timestamp"), F.col(START)
    cond = t.isNotNull() & ((t <= s) if corrected else (t < s))
    return row_rule(cohort, cond, "violation_code", "read_date_before")


def cohort_totals(cohort: DataFrame) -> DataFrame:
    """Headline counts for manual review; an empty cohort gives zero counts and null sums."""
    return cohort.agg(
        F.count("patient_id").alias("tot_patients"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count("encounter_id").alias("tot_encounters"),
        F.count_distinct("encounter_id").alias("unique_encounters"),
        F.sum("readmission_90_day_ind").cast("long").alias("readmit_90"),
        F.sum("readmission_30_day_ind").cast("long").alias("readmit_30"),
    )


def stack_violations(checks: dict[str, DataFrame], detail: dict[str, Column] | None = None) -> DataFrame:
    """One table of (check_name, patient_id, encounter_id, violation, detail), sorted, repeats kept."""
    detail = detail or {}
    parts = []
    for name, df in checks.items():
        label = "violation_type" if "violation_type" in df.columns else "violation_code"
        d = detail.get(name, F.lit(None).cast("string"))
        parts.append(
            df.select(
                F.lit(name).alias("check_name"),
                F.col("patient_id").cast("string").alias("patient_id"),
                F.col("encounter_id").cast("string").alias("encounter_id"),
                F.col(label).alias("violation"),
                d.cast("string").alias("detail"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.asc_nulls_last("check_name"), F.asc_nulls_last("patient_id"), F.asc_nulls_last("encounter_id"))


def verdicts(spark, counts: DataFrame, check_names: list[str]) -> DataFrame:
    """PASS or FAIL per check, passes included, from (check_name, violation_count) rows."""
    names = spark.createDataFrame([(n, i) for i, n in enumerate(check_names)], "check_name string, __pos int")
    j = F.broadcast(names).join(counts, "check_name", "left")
    n = F.coalesce(F.col("violation_count"), F.lit(0)).cast("long")
    return j.select(
        "check_name", F.when(n == 0, "PASS").otherwise("FAIL").alias("status"), n.alias("violation_count"), "__pos"
    ).orderBy("__pos").drop("__pos")


def legend(spark, violations: DataFrame) -> DataFrame:
    """Descriptions of the violation codes that occurred."""
    codes = spark.createDataFrame(VIOLATION_LEGEND, "violation string, description string")
    return violations.select("violation").distinct().join(F.broadcast(codes), "violation", "inner").orderBy("violation")

