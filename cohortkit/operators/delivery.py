"""Auditing a delivered cohort, value by value, against one recomputed from the sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import days
from cohortkit.functions.temporal import epoch_seconds
from cohortkit.operators import cohort as ops
from cohortkit.operators.cohort import COHORT_COLUMNS, KEYS, START, STOP
from cohortkit.operators.intervals import active_pairs, longest_intervals
from cohortkit.operators.quality import keyword_hits
from cohortkit.session import stored_table

VALUE_COLUMNS = [c for c in COHORT_COLUMNS if c not in KEYS]


def recomputed_cohort(parts: ops.CohortParts) -> DataFrame:
    """The cohort's rows with every feature worked out in another way than the build does.

    The build adds up medications by calendar day and looks readmissions up in
    sorted events. Here days are paired with the days on which medications start
    and stop, and stops with the encounters in the window after them, so a fault
    in the one shows against the other.
    """
    parts, spec = parts.materialized(), parts.spec
    index = parts.cohort
    medications = ops.medications_of(index, parts.medication_rows)

    counts = medications_by_day_pairs(index, medications)
    exposed = keyword_hits(index, medications, spec).withColumn("exposed", F.lit(1))
    first = readmissions_by_window(index, parts.pool, spec.long_window_days)

    rows = index.join(counts, KEYS, "left").join(exposed, KEYS, "left").join(first, KEYS, "left")
    again = F.col("first_readmission_timestamp")
    short = F.col(START if spec.short_window_anchor == "start" else STOP) + days(spec.short_window_days)
    return rows.select(
        *KEYS,
        START,
        STOP,
        "age_at_visit",
        F.coalesce(F.col("deathdate").between(F.to_date(START), F.to_date(STOP)).cast("int"), F.lit(0)).alias("death_at_visit_ind"),
        F.coalesce("n_meds", F.lit(0)).alias("count_current_meds"),
        F.coalesce("exposed", F.lit(0)).alias("current_opioid_ind"),
        again.isNotNull().cast("int").alias("readmission_90_day_ind"),
        F.coalesce((again <= short).cast("int"), F.lit(0)).alias("readmission_30_day_ind"),
        again,
    )


def medications_by_day_pairs(index: DataFrame, medications: DataFrame) -> DataFrame:
    """Distinct (code, start) pairs active on a start day of each index key: (keys, n_meds).

    On a day, those are active that started before it and did not stop before it.
    Each day is paired with the patient's earlier days that have starts or stops,
    so the calendar bounds the pairs, however many medications there are. Only a
    key recorded under several days is paired with the medications themselves.
    """
    start, stop = "medication_start_date", "medication_stop_date"
    known = medications.where(F.col("medication_code").isNotNull() & F.col(start).isNotNull())
    spans = longest_intervals(known, ["patient_id", "medication_code", start], stop).where(f"{stop} is null or {stop} > {start}")
    days = index.groupBy(*KEYS).agg(F.array_distinct(F.collect_list(F.to_date(START))).alias("days"))

    single = days.where(F.size("days") == 1).select(*KEYS, F.col("days")[0].alias("day"))
    turns = F.inline(F.array(F.struct(F.col(start).alias("on"), F.lit(1).alias("n")), F.struct(F.col(stop).alias("on"), F.lit(-1).alias("n"))))
    changes = spans.select("patient_id", turns).where("on is not null").groupBy("patient_id", "on").agg(F.sum("n").alias("n"))
    pairs = single.select("patient_id", "day").distinct().join(changes, "patient_id").where("on < day")
    by_day = single.join(pairs.groupBy("patient_id", "day").agg(F.sum("n").alias("n_meds")), ["patient_id", "day"]).select(*KEYS, "n_meds")

    several = days.where(F.size("days") > 1).select(*KEYS, F.explode("days").alias("day"))
    active = active_pairs(several, spans, "patient_id", F.col("day"), start, stop)
    return by_day.union(active.groupBy(*KEYS).agg(F.count_distinct("medication_code", start).alias("n_meds")))


def readmissions_by_window(index: DataFrame, pool: DataFrame, window_days: int) -> DataFrame:
    """The earliest start in the window after the stop, per key, start and age of the index rows: (keys, first_readmission_timestamp).

    Time is cut into stretches as long as the window, which then lies in two of
    them. One patient's rows meet per stretch only.
    """
    length = window_days * 86400
    stretch = F.floor(epoch_seconds("__stop") / length)
    stops = index.select(*KEYS, F.col(START).alias("__start"), "age_at_visit", F.col(STOP).alias("__stop")).distinct()
    stops = stops.where("__stop is not null").withColumn("__k", F.explode(F.array(stretch, stretch + 1)))
    starts = pool.select("patient_id", F.col(START).alias("__next")).distinct().withColumn("__k", F.floor(epoch_seconds("__next") / length))
    found = stops.join(starts, ["patient_id", "__k"]).where(
        (F.col("__next") > F.col("__stop")) & (F.col("__next") <= F.col("__stop") + days(window_days))
    )
    return found.groupBy(*KEYS, "__start", "age_at_visit").agg(F.min("__next").alias("first_readmission_timestamp")).drop("__start", "age_at_visit")


def as_text(name: str, kind: str) -> Column:
    """A cell as the audit prints it: times to the second, numbers in digits."""
    return F.date_format(name, "yyyy-MM-dd HH:mm:ss") if kind.startswith("timestamp") else F.col(name).cast("string")


def value_differences(delivered: DataFrame, expected: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every delivered value that no expected row of the same key has in that column: (*keys, column_name, delivered_value, expected_value).

    Keys may repeat on both sides; repeated rows change nothing, and null equals
    null, in keys too. ``expected_value`` is the key's smallest non-null expected
    value. An expected key that was not delivered gives one row with column_name
    ``missing``. A delivered key that was not expected gives a row per column.

    Rows that agree as a whole drop out first. Only what is left, usually a small
    share, is taken apart into cells.
    """
    keys, columns = list(keys), list(columns)
    sides = []
    for rows in (delivered, expected):
        kinds = dict(rows.dtypes)
        sides.append(rows.select(*keys, *[as_text(c, kinds[c]).alias(c) for c in columns]))
    # One aggregate instead of a join, as null keys and cells then compare equal.
    tagged = sides[0].withColumn("__d", F.lit(True)).unionByName(sides[1].withColumn("__d", F.lit(False)))
    rows = tagged.groupBy(*keys, *columns).agg(F.bool_or("__d").alias("delivered"), F.bool_or(~F.col("__d")).alias("expected"))
    rows = stored_table(rows)
    unequal = rows.where("not (delivered and expected)").select(*keys).distinct()
    same_key = [rows[k].eqNullSafe(unequal[k]) for k in keys]
    doubtful = rows.join(unequal, same_key, "left_semi")

    cells = doubtful.select(
        *keys, "delivered", "expected", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    )
    values = cells.groupBy(*keys, "column_name", "value").agg(F.bool_or("delivered").alias("delivered"), F.bool_or("expected").alias("expected"))
    least = values.groupBy(*keys, "column_name").agg(F.min(F.when(F.col("expected"), F.col("value"))).alias("expected_value"))
    wrong = values.where("delivered and not expected").select(*keys, "column_name", F.col("value").alias("delivered_value"))
    least = least.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("column_name").alias("__c"), "expected_value")
    at = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    wrong = wrong.join(least, [*at, F.col("column_name") == F.col("__c")]).select(*keys, "column_name", "delivered_value", "expected_value")

    none = F.lit(None).cast("string")
    missing = doubtful.groupBy(*keys).agg(F.bool_or("delivered").alias("delivered")).where("not delivered")
    return wrong.union(missing.select(*keys, F.lit("missing"), none, none))
