"""Cohort selection and per-encounter features.

The cohort is one row per index encounter: a qualifying drug-overdose
encounter of a patient aged 18 to 35, with death-at-visit, active-medication,
opioid-exposure and readmission features attached without changing the grain.
All operators are lazy ``DataFrame -> DataFrame`` functions parameterized by a
:class:`~cohortkit.spec.CohortSpec`; every join carries ``patient_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import contains_any, days, ntz
from cohortkit.functions.temporal import age_in_years, epoch_seconds
from cohortkit.operators.asof import asof_lookup
from cohortkit.operators.bitmaps import rows_of
from cohortkit.operators.intervals import active_counts, active_pairs
from cohortkit.spec import CohortSpec
from cohortkit.session import stored_table

KEYS = ["patient_id", "encounter_id"]
EVENT_COLUMNS = [
    "patient_id",
    "encounter_id",
    "encounter_start_timestamp",
    "encounter_stop_timestamp",
    "age_at_visit",
    "birthdate",
    "deathdate",
    "encounter_description",
]
COHORT_COLUMNS = [
    "patient_id",
    "encounter_id",
    "encounter_start_timestamp",
    "encounter_stop_timestamp",
    "age_at_visit",
    "death_at_visit_ind",
    "count_current_meds",
    "current_opioid_ind",
    "readmission_90_day_ind",
    "readmission_30_day_ind",
    "first_readmission_timestamp",
]
SELECTION_STEPS = ["recorded", "overdose", "after_cutoff", "known_birthdate", "adult", "age_band"]
START = "encounter_start_timestamp"
STOP = "encounter_stop_timestamp"


# --- selection -------------------------------------------------------------------------------


def qualifying_encounters(encounters: DataFrame, spec: CohortSpec) -> DataFrame:
    """Distinct encounters whose reason equals the study reason exactly and that start at or after the cutoff."""
    return (
        encounters.where((F.col("encounter_reason") == F.lit(spec.reason)) & (F.col(START) >= ntz(spec.cutoff)))
        .select("patient_id", "encounter_id", START, STOP, "encounter_description")
        .distinct()
    )


def attach_age(qualifying: DataFrame, patients: DataFrame) -> DataFrame:
    """Join every patient row of the same id and compute the birthday-accurate age at the start.

    An unknown patient gives no row; repeated or conflicting patient rows each give one.
    """
    q = qualifying.alias("q")
    p = patients.alias("p")
    return q.join(p, F.col("q.patient_id") == F.col("p.patient_id"), "inner").select(
        F.col("q.patient_id").alias("patient_id"),
        F.col("q.encounter_id").alias("encounter_id"),
        F.col("q." + START).alias(START),
        F.col("q." + STOP).alias(STOP),
        age_in_years(F.col("q." + START), F.col("p.birthdate")).alias("age_at_visit"),
        F.col("p.birthdate").alias("birthdate"),
        F.col("p.deathdate").alias("deathdate"),
        F.col("q.encounter_description").alias("encounter_description"),
    )


def followup_pool(aged: DataFrame, spec: CohortSpec) -> DataFrame:
    """Distinct adult qualifying encounters with a known id: the candidates for readmission."""
    return aged.where((F.col("age_at_visit") >= spec.min_age) & F.col("encounter_id").isNotNull()).distinct()


def age_band(pool: DataFrame, spec: CohortSpec) -> DataFrame:
    """Index encounters: pool rows whose age lies in the study band, inclusive."""
    return pool.where(F.col("age_at_visit").between(spec.min_age, spec.max_age))


def selection_steps(encounters: DataFrame, patients: DataFrame, spec: CohortSpec) -> DataFrame:
    """Encounters and patients left after each step of the selection, one row per step.

    Every encounter key gets the number of the last step that one of its rows
    reaches, so a step's count is the number of keys at or beyond it. Keys are
    summed up per patient first, which leaves one small row per task to combine.
    """
    known = F.col("patient_id").isNotNull() & F.col("encounter_id").isNotNull()
    overdose = F.coalesce(F.col("encounter_reason") == F.lit(spec.reason), F.lit(False))
    recorded = encounters.where(known).select(*KEYS, F.when(overdose, 2).otherwise(1).alias("reached"))
    age = F.col("age_at_visit")
    in_step = F.when(age.isNull(), 3).when(age < spec.min_age, 4).when(age > spec.max_age, 5).otherwise(6)
    qualifying = qualifying_encounters(encounters, spec).where(known)
    selected = qualifying.select(*KEYS, F.lit(3).alias("reached")).unionByName(
        attach_age(qualifying, patients).select(*KEYS, in_step.alias("reached"))
    )
    numbers = range(1, len(SELECTION_STEPS) + 1)
    totals = (
        recorded.unionByName(selected)
        .groupBy(*KEYS)
        .agg(F.max("reached").alias("reached"))
        .groupBy("patient_id")
        .agg(*[F.count_if(F.col("reached") >= n).alias(f"keys_{n}") for n in numbers])
        .agg(
            *[F.coalesce(F.sum(f"keys_{n}"), F.lit(0)).alias(f"encounters_{n}") for n in numbers],
            *[F.count_if(F.col(f"keys_{n}") > 0).alias(f"patients_{n}") for n in numbers],
        )
    )
    rows = [
        F.struct(
            F.lit(n).alias("step"),
            F.lit(name).alias("step_name"),
            F.col(f"encounters_{n}").alias("encounters"),
            F.col(f"patients_{n}").alias("patients"),
            (F.col(f"encounters_{max(1, n - 1)}") - F.col(f"encounters_{n}")).alias("removed_encounters"),
        )
        for n, name in zip(numbers, SELECTION_STEPS, strict=True)
    ]
    return totals.select(F.inline(F.array(*rows)))


# --- medications ------------------------------------------------------------------------------


def medications_of(cohort: DataFrame, medications: DataFrame) -> DataFrame:
    """The distinct medications of the patients in ``cohort``, stored once.

    A study's patients are few among all patients. Only their rows are shuffled,
    deduplicated and counted, and the full table is scanned a single time, if
    ``medications`` still has its repeats.
    """
    return stored_table(rows_of(medications, cohort, ["patient_id"]).distinct())


def active_medications(cohort: DataFrame, medications: DataFrame) -> DataFrame:
    """Every (index row, medication) pair where the medication is active on the index start date.

    The medication's own ``encounter_id`` plays no part; repeated index rows repeat their pairs.
    """
    points = cohort.select("patient_id", "encounter_id", START)
    meds = medications.select(
        "patient_id", "medication_code", "medication_description", "medication_start_date", "medication_stop_date"
    )
    return active_pairs(points, meds, "patient_id", F.to_date(F.col(START)), "medication_start_date", "medication_stop_date")


def active_row_counts(cohort: DataFrame, medications: DataFrame) -> DataFrame:
    """Per index key, ``matches``: its rows in :func:`active_medications`, counted by day without forming them."""
    rows = cohort.select(*KEYS, F.to_date(START).alias("__d"))
    weights = {"n": F.lit(1)}
    per_day = active_counts(
        rows, "__d", "patient_id", [(medications_of(cohort, medications), "medication_start_date", "medication_stop_date", weights)]
    )
    return rows.join(per_day, ["patient_id", "__d"]).groupBy(*KEYS).agg(F.sum("n").alias("matches"))


def opioid_matches(cohort: DataFrame, medications: DataFrame, spec: CohortSpec) -> DataFrame:
    """Distinct active medications of each index key whose lower-cased description contains a study keyword.

    Days and medications are made distinct before they are paired, so the pairs,
    which are many more, need no comparison. A medication active on several days
    of one key is taken on the first of them: it has started since the key's day
    before, or on that day.
    """
    start, stop = "medication_start_date", "medication_stop_date"
    days = cohort.select(*KEYS, F.to_date(START).alias("__d")).distinct()
    days = days.withColumn("__before", F.lag("__d").over(Window.partitionBy(*KEYS).orderBy("__d")))
    meds = medications.where(contains_any("medication_description", spec.keywords))
    meds = meds.select("patient_id", F.col("medication_code").alias("opioid_code"), "medication_description", start, stop).distinct()
    active = active_pairs(days, meds, "patient_id", F.col("__d"), start, stop)
    return active.where(F.col("__before").isNull() | (F.col(start) >= F.col("__before"))).drop("__d", "__before")


def opioid_flags(matches: DataFrame) -> DataFrame:
    """One row with ``current_opioid_ind = 1`` per index key that has a keyword match."""
    return matches.select(*KEYS).distinct().withColumn("current_opioid_ind", F.lit(1))


def distinct_code_intervals(medications: DataFrame) -> DataFrame:
    """One interval per (patient, code, start) with a non-null code.

    A (code, start) pair is active on a day when any of its rows is, so its stop is
    null if any row's stop is null, else the latest stop.
    """
    return (
        medications.where(F.col("medication_code").isNotNull() & F.col("medication_start_date").isNotNull())
        .groupBy("patient_id", "medication_code", "medication_start_date")
        .agg(
            F.when(F.count_if(F.col("medication_stop_date").isNull()) > 0, F.lit(None).cast("date"))
            .otherwise(F.max("medication_stop_date"))
            .alias("medication_stop_date")
        )
    )


def active_medication_counts_by_day(points: DataFrame, point_day: str, medications: DataFrame, spec: CohortSpec) -> DataFrame:
    """Per distinct (patient_id, day): active rows, distinct active (code, start) pairs, active keyword rows.

    Exact, and forms no point × medication pairs (see :mod:`cohortkit.operators.intervals`).
    """
    meds = medications.select(
        "patient_id", "medication_code", "medication_description", "medication_start_date", "medication_stop_date"
    )
    s, e = "medication_start_date", "medication_stop_date"
    keyword = contains_any("medication_description", spec.keywords).cast("int")
    return active_counts(
        points,
        point_day,
        "patient_id",
        [
            (meds, s, e, {"active_rows": F.lit(1), "active_keyword_rows": keyword}),
            (distinct_code_intervals(meds), s, e, {"active_pairs": F.lit(1)}),
        ],
    )


def medication_features(cohort: DataFrame, medications: DataFrame, spec: CohortSpec) -> DataFrame:
    """Per index key: ``active_rows`` (> 0 when any medication is active), ``count_current_meds``, ``current_opioid_ind``.

    Equal to aggregating :func:`active_medications` per key, but computed by the
    pair-free day counter. A key whose index rows start on more than one date
    (possible only with conflicting source rows) needs the union of several
    days' active sets, so those keys alone go through the exact pair path.
    """
    medications = medications_of(cohort, medications)
    span = cohort.groupBy(*KEYS).agg(F.min(F.to_date(START)).alias("__d"), F.max(F.to_date(START)).alias("__d2"))
    single = span.where(F.col("__d") == F.col("__d2")).select(*KEYS, "__d")
    multi = span.where(F.col("__d") != F.col("__d2")).select(*KEYS)
    counts = active_medication_counts_by_day(single, "__d", medications, spec)
    by_day = single.join(counts, ["patient_id", "__d"], "inner").select(
        *KEYS,
        "active_rows",
        F.col("active_pairs").alias("count_current_meds"),
        (F.col("active_keyword_rows") > 0).cast("int").alias("current_opioid_ind"),
    )
    multi_rows = cohort.join(multi, KEYS, "left_semi")
    pairs = active_medications(multi_rows, medications)
    by_pairs = pairs.groupBy(*KEYS).agg(
        F.count("*").alias("active_rows"),
        F.count_distinct("medication_code", "medication_start_date").alias("count_current_meds"),
        F.max(contains_any("medication_description", spec.keywords).cast("int")).alias("current_opioid_ind"),
    )
    return by_day.unionByName(by_pairs)


def count_active_medications(features: DataFrame) -> DataFrame:
    """Keys with at least one active medication and their distinct (code, start) count."""
    return features.where(F.col("active_rows") > 0).select(*KEYS, F.col("count_current_meds").cast("long"))


# --- readmission ------------------------------------------------------------------------------


def first_readmission(cohort: DataFrame, pool: DataFrame, spec: CohortSpec, exclude_self: bool | None = None) -> DataFrame:
    """Earliest qualifying readmission in (stop, stop + window] for each index group.

    Index rows sharing (patient_id, encounter_id, start, age) form one group and
    pool their candidates. The earliest candidate is found with an as-of lookup
    on (patient_id, stop), which forms no index × candidate pairs: candidates are
    first reduced to one per (patient, start) holding the smallest id and, for
    that id, the smallest age. ``last_readmission_age`` uses the fact that age
    never decreases with the start for a fixed birth date: per birth-date variant
    the latest candidate at or before the window end has the largest age.
    """
    exclude_self = spec.exclude_self if exclude_self is None else exclude_self
    window = days(spec.long_window_days)
    group = ["patient_id", "encounter_id", START, "age_at_visit"]

    index = cohort.select(*group, STOP)
    cands = pool.select("patient_id", "encounter_id", START, "age_at_visit", "birthdate")

    per_start = cands.groupBy("patient_id", START).agg(
        F.min(F.struct(F.col("encounter_id").alias("rid"), F.col("age_at_visit").alias("rage"))).alias("__m")
    ).select("patient_id", START, F.col("__m.rid").alias("rid"), F.col("__m.rage").alias("rage"))
    probes = index.select("patient_id", F.col(STOP).alias("__t")).where(F.col("__t").isNotNull())
    nxt = asof_lookup(probes, per_start, ["patient_id"], "__t", START, ["rid", "rage"], direction="next")
    nxt = nxt.where(F.col("match").isNotNull() & (F.col("match." + START) <= F.col("__t") + window)).select(
        "patient_id", "__t", F.col("match." + START).alias("rts"), F.col("match.rid").alias("rid"), F.col("match.rage").alias("rage")
    )

    # Largest candidate age inside each window, per birth-date variant.
    variants = cands.select("patient_id", "birthdate").distinct()
    var_events = cands.select("patient_id", "birthdate", START, "age_at_visit").groupBy("patient_id", "birthdate", START).agg(
        F.max("age_at_visit").alias("vage")
    )
    ends = probes.distinct().withColumn("__end", F.col("__t") + window).join(variants, "patient_id")
    last = asof_lookup(
        ends, var_events, ["patient_id", "birthdate"], "__end", START, ["vage"], direction="prev", inclusive=True
    )
    last = (
        ends.join(last, ["patient_id", "birthdate", "__end"])
        .where(F.col("match").isNotNull() & (F.col("match." + START) > F.col("__t")))
        .groupBy("patient_id", "__t")
        .agg(F.max("match.vage").alias("last_age"))
    )

    hits = index.withColumn("__t", F.col(STOP)).join(nxt, ["patient_id", "__t"], "inner")
    hits = hits.join(last, ["patient_id", "__t"], "left").select(*group, STOP, "__t", "rts", "rid", "rage", "last_age")

    if exclude_self:
        hits = _replace_self_matches(hits, cands, spec)

    return hits.groupBy(*group).agg(
        F.min(F.struct("rts", "rid", "rage")).alias("__f"),
        F.max("last_age").alias("last_readmission_age"),
    ).select(
        "patient_id",
        F.col("encounter_id").alias("first_encounter_id"),
        F.col(START).alias("first_encounter_timestamp"),
        F.col("__f.rid").alias("first_readmission_id"),
        F.col("__f.rts").alias("first_readmission_timestamp"),
        F.col("age_at_visit").alias("first_encounter_age"),
        F.col("__f.rage").alias("first_readmission_age"),
        F.col("last_readmission_age").cast("long").alias("last_readmission_age"),
    )


def _replace_self_matches(hits: DataFrame, cands: DataFrame, spec: CohortSpec) -> DataFrame:
    """Recompute, excluding the index's own id, only for hits that matched themselves.

    A self match needs a stop before the start, which is rare, so the exact band
    join below runs on a small share of rows. Its key adds a window-sized time
    bucket, so even one patient's rows spread over many tasks.
    """
    window_s = spec.long_window_days * 86400
    window = days(spec.long_window_days)
    ok = hits.where(F.col("rid") != F.col("encounter_id"))
    bad = hits.where(F.col("rid") == F.col("encounter_id"))
    probe = bad.withColumn("__b", F.explode(F.array(F.floor(epoch_seconds("__t") / window_s), F.floor(epoch_seconds("__t") / window_s) + 1)))
    c = cands.select(
        F.col("patient_id").alias("c_pid"),
        F.col("encounter_id").alias("c_id"),
        F.col(START).alias("c_ts"),
        F.col("age_at_visit").alias("c_age"),
    ).withColumn("__cb", F.floor(epoch_seconds("c_ts") / window_s))
    joined = probe.join(
        c,
        (probe["patient_id"] == c["c_pid"])
        & (probe["__b"] == c["__cb"])
        & (c["c_ts"] > probe["__t"])
        & (c["c_ts"] <= probe["__t"] + window)
        & (c["c_id"] != probe["encounter_id"]),
        "inner",
    )
    cols = [c_ for c_ in hits.columns if c_ not in ("rts", "rid", "rage")]
    redone = joined.groupBy(*cols).agg(F.min(F.struct(F.col("c_ts").alias("rts"), F.col("c_id").alias("rid"), F.col("c_age").alias("rage"))).alias("__m"))
    redone = redone.select(*cols, "__m.rts", "__m.rid", "__m.rage")
    return ok.unionByName(redone.select(*hits.columns))


def death_at_visit(cohort: DataFrame) -> DataFrame:
    """Per index row: 1 when the death date lies within the start and stop dates, inclusive, else 0."""
    return cohort.select(*KEYS, death_indicator().alias("death_at_visit_ind"))


def death_indicator():
    """1 when ``deathdate`` lies between the dates of start and stop inclusive; null inputs give 0."""
    d = F.col("deathdate")
    return F.when(d.between(F.to_date(START), F.to_date(STOP)), 1).otherwise(0).cast("int")


def readmission_flags(cohort: DataFrame, first: DataFrame, spec: CohortSpec) -> DataFrame:
    """Index rows with 90-day and short-window flags and the first readmission time.

    Joined on (patient_id, encounter_id) only, as the group key's start and age
    are the index row's own. With unique keys this is one row per index row.
    """
    f = first.select(
        "patient_id", F.col("first_encounter_id").alias("encounter_id"), "first_readmission_timestamp"
    )
    j = cohort.join(f, KEYS, "left")
    return j.select(
        "patient_id",
        "encounter_id",
        START,
        "age_at_visit",
        *_flag_columns(spec),
        "first_readmission_timestamp",
    )


def _flag_columns(spec: CohortSpec):
    first = F.col("first_readmission_timestamp")
    anchor = F.col(START) if spec.short_window_anchor == "start" else F.col(STOP)
    return [
        first.isNotNull().cast("int").alias("readmission_90_day_ind"),
        F.when(first <= anchor + days(spec.short_window_days), 1).otherwise(0).cast("int").alias("readmission_30_day_ind"),
    ]


# --- assembly ---------------------------------------------------------------------------------


@dataclass(frozen=True)
class CohortParts:
    """The intermediate relations of one cohort build, shared by the features and the checks.

    ``medication_rows`` are the medications with exact repeats, for steps that
    select a few patients' rows before they compare any.
    """

    encounters: DataFrame
    medications: DataFrame
    patients: DataFrame
    qualifying: DataFrame
    aged: DataFrame
    pool: DataFrame
    cohort: DataFrame
    spec: CohortSpec
    medication_rows: DataFrame

    def materialized(self) -> CohortParts:
        """The same parts with the follow-up pool computed once and stored.

        The pool (and the index rows filtered from it) is read by the medication
        features, both as-of lookups and the final join. It is a small share of
        the encounters, so one copy in the session's
        ``spark.checkpoint.dir`` is cheap, spares every consumer the
        normalize-select-join chain, and cuts the lineage a lost executor
        would otherwise replay.
        """
        pool = stored_table(self.pool)
        return replace(self, pool=pool, cohort=age_band(pool, self.spec))


def cohort_parts(
    encounters: DataFrame, medications: DataFrame, patients: DataFrame, spec: CohortSpec, medication_rows: DataFrame | None = None
) -> CohortParts:
    """Selection stages from normalized relations: qualifying → aged → pool → age band."""
    q = qualifying_encounters(encounters, spec)
    a = attach_age(q, patients)
    p = followup_pool(a, spec)
    c = age_band(p, spec)
    return CohortParts(encounters, medications, patients, q, a, p, c, spec, medications if medication_rows is None else medication_rows)


def assemble_cohort(parts: CohortParts) -> DataFrame:
    """The analysis-ready cohort: every feature attached to the index rows, counts and flags never null."""
    parts = parts.materialized()
    feats = medication_features(parts.cohort, parts.medication_rows, parts.spec)
    return attach_features(parts.cohort, feats, first_readmission(parts.cohort, parts.pool, parts.spec), parts.spec)


def attach_features(cohort: DataFrame, feats: DataFrame, first: DataFrame, spec: CohortSpec) -> DataFrame:
    """Index rows with their medication features and first readmissions.

    Features are aggregated to one row per key before the left joins, so the
    joins cannot multiply index rows beyond the readmission groups.
    """
    f = first.select("patient_id", F.col("first_encounter_id").alias("encounter_id"), "first_readmission_timestamp")
    j = cohort.join(f, KEYS, "left").join(feats.drop("active_rows"), KEYS, "left")
    return j.select(
        "patient_id",
        "encounter_id",
        START,
        STOP,
        "age_at_visit",
        death_indicator().alias("death_at_visit_ind"),
        F.coalesce(F.col("count_current_meds"), F.lit(0)).cast("long").alias("count_current_meds"),
        F.coalesce(F.col("current_opioid_ind"), F.lit(0)).cast("int").alias("current_opioid_ind"),
        *_flag_columns(spec),
        "first_readmission_timestamp",
    )
