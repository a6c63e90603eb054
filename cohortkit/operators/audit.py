"""Source audits: broken references, conflicting rows, impossible intervals, variant spellings,
identity clusters and overdose episodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col, days
from cohortkit.functions.parse import SENTINEL, fold_text, parse_date, parse_timestamp
from cohortkit.functions.temporal import hours_between
from cohortkit.operators.chains import longest_chains
from cohortkit.operators.components import connected_components
from cohortkit.session import reliable_checkpoint

START = "encounter_start_timestamp"
STOP = "encounter_stop_timestamp"


def _present(c):
    return c.isNotNull() & (c != F.lit(SENTINEL))


def orphan_references(table: str, df: DataFrame, column: str, targets: DataFrame, target_col: str) -> DataFrame:
    """References from ``df.column`` to ids that ``targets`` lacks, counted by rows and by distinct value.

    References are first reduced to (value, rows) so a value repeated by one hot
    patient costs one row in the join; the targets are reduced to distinct ids.
    """
    refs = (
        df.where(_present(as_col(column)))
        .groupBy(as_col(column).alias("__ref"))
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    ids = targets.select(as_col(target_col).alias("__ref")).where(F.col("__ref").isNotNull()).distinct().withColumn("__hit", F.lit(1))
    j = refs.join(ids, "__ref", "left")
    orphan = F.col("__hit").isNull()
    return j.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("present_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_values"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "present_rows", "orphan_rows", "orphan_values")


def key_conflicts(df: DataFrame, key: str, out_key: str, list_values_of: str | None = None) -> DataFrame:
    """Ids carried by two or more distinct raw rows, with the names of the columns that disagree.

    A column disagrees when its values among the id's distinct rows are not all
    equal, a null counting as a value; ``min``/``max`` and null counts decide it
    without a distinct count per column.
    """
    k = as_col(key)
    rows = df.distinct().where(_present(k))
    others = [c for c in df.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(others):
        col = as_col(c)
        aggs.append(
            ((F.min(col) != F.max(col)) | ((F.count_if(col.isNull()) > 0) & (F.count(col) > 0))).alias(f"__d{i}")
        )
    if list_values_of:
        aggs.append(F.array_sort(F.collect_set(as_col(list_values_of))).alias("__vals"))
    g = rows.groupBy(k.alias(out_key)).agg(*aggs).where(F.col("__n") >= 2)
    differing = F.array_sort(F.filter(F.array(*[F.when(F.col(f"__d{i}"), F.lit(c)) for i, c in enumerate(others)]), lambda x: x.isNotNull()))
    cols = [out_key, F.col("__n").cast("long").alias("distinct_rows"), differing.alias("differing_columns")]
    if list_values_of:
        cols.append(F.col("__vals").alias(list_values_of.lower() + "s"))
    return g.select(*cols)


def inverted_stays(encounters: DataFrame, reason: str) -> DataFrame:
    """Normalized encounters whose stop precedes their start."""
    return encounters.where(F.col(START).isNotNull() & F.col(STOP).isNotNull() & (F.col(STOP) < F.col(START))).select(
        "patient_id",
        "encounter_id",
        START,
        STOP,
        F.coalesce(F.col("encounter_reason") == F.lit(reason), F.lit(False)).alias("is_overdose"),
        hours_between(START, STOP).cast("double").alias("hours_inverted"),
    )


def inverted_medication_intervals(medications: DataFrame) -> DataFrame:
    """Normalized medications whose stop date precedes their start date (never active)."""
    s, e = F.col("medication_start_date"), F.col("medication_stop_date")
    return medications.where(s.isNotNull() & e.isNotNull() & (e < s)).select(
        "patient_id",
        "encounter_id",
        "medication_code",
        "medication_description",
        "medication_start_date",
        "medication_stop_date",
        F.datediff(s, e).cast("int").alias("days_inverted"),
    )


def reason_variants(encounters_raw: DataFrame, reason: str) -> DataFrame:
    """Raw reason texts that differ from ``reason`` but fold to the same words (case, spacing)."""
    r = F.col("REASONDESCRIPTION")
    target = " ".join(reason.split()).lower()
    return (
        encounters_raw.where(r.isNotNull() & (r != F.lit(reason)) & (fold_text(r) == F.lit(target)))
        .groupBy(r.alias("reason_text"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.when(F.col("Id") != F.lit(SENTINEL), F.col("Id"))).alias("encounter_count"),
        )
    )


def reason_frequencies(encounters_raw: DataFrame) -> DataFrame:
    """Rows and distinct patients per raw reason text (null is its own group)."""
    return (
        encounters_raw.groupBy(F.col("REASONDESCRIPTION").alias("reason"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("PATIENT").alias("distinct_patients"))
        .orderBy(F.col("row_count").desc(), F.asc_nulls_last("reason"))
    )


def identity_clusters(patients_raw: DataFrame, id_col: str, link_cols: Sequence[str]) -> DataFrame:
    """Connected components of ids linked by shared identifier values, however long the chain between them.

    Every id links to the smallest id that shares one of its values, so a value
    shared by many ids gives one link per id and not one per pair.
    """
    ids = patients_raw.select(as_col(id_col).alias("pid")).where(_present(F.col("pid"))).distinct()
    held = reliable_checkpoint(_identifiers(patients_raw, id_col, link_cols))
    smallest = held.groupBy("kind", "val").agg(F.min("pid").alias("first"))
    components = connected_components(held.join(smallest, ["kind", "val"]), "pid", "first")
    labels = ids.join(components, ids["pid"] == components["node"], "left").select("pid", F.coalesce("component", "pid").alias("label"))
    labels = reliable_checkpoint(labels)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("pid").alias("patient_id"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


def _identifiers(rows: DataFrame, id_col: str, link_cols: Sequence[str]) -> DataFrame:
    """Distinct (pid, kind, val): the identifier values of each id, by column."""
    kinds = F.array(*(F.struct(F.lit(c).alias("kind"), as_col(c).alias("val")) for c in link_cols))
    return rows.select(as_col(id_col).alias("pid"), F.inline(kinds)).where(_present(F.col("pid")) & _present(F.col("val"))).distinct()


def identity_chains(rows: DataFrame, id_col: str, link_cols: Sequence[str]) -> DataFrame:
    """The two ids furthest apart in each cluster of :func:`identity_clusters`, with the ids and values between them.

    A long chain means that its ends were merged only through others, so one
    wrong document on the way may have joined two people.
    """
    rows = reliable_checkpoint(rows.select(id_col, *link_cols).distinct())
    clusters = reliable_checkpoint(identity_clusters(rows, id_col, link_cols).where("cluster_size > 1"))
    held = _identifiers(rows, id_col, link_cols).select(F.col("pid").alias("node"), F.struct("kind", "val").alias("item"))
    chains = longest_chains(held, clusters.select(F.col("patient_id").alias("node"), F.col("cluster_id").alias("cluster")))
    sizes = clusters.where("patient_id = cluster_id").select("cluster_id", "cluster_size")
    return chains.withColumnRenamed("cluster", "cluster_id").join(sizes, "cluster_id").select(
        "cluster_id",
        "cluster_size",
        F.col("length").alias("chain_length"),
        F.col("first").alias("first_id"),
        F.col("last").alias("last_id"),
        "chain",
        F.col("items.val").alias("documents"),
    )


def episodes(pool: DataFrame, gap_days: int) -> DataFrame:
    """Chain each patient's encounters into episodes; a new one starts after a gap of more than ``gap_days``.

    Per (patient, encounter) the earliest start and latest stop are taken (a null
    stop counts as the start). An encounter continues the episode when its start
    is at most ``gap_days`` after the latest stop among the earlier encounters.
    That running maximum is computed in two levels so no window holds a whole
    patient: the maximum over earlier *days* comes from a window over one row per
    (patient, day), the maximum earlier within the same day from a window over
    (patient, day). Episode numbers are prefix counts built the same way.
    """
    enc = pool.groupBy("patient_id", "encounter_id").agg(
        F.min(START).alias("s"), F.max(F.coalesce(F.col(STOP), F.col(START))).alias("t")
    ).withColumn("d", F.to_date("s"))
    order = [F.col("s"), F.col("encounter_id")]

    day = enc.groupBy("patient_id", "d").agg(F.max("t").alias("day_max"))
    w_days = Window.partitionBy("patient_id").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    day = day.withColumn("before_max", F.max("day_max").over(w_days))

    w_in_day = Window.partitionBy("patient_id", "d").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    e = enc.join(day.select("patient_id", "d", "before_max"), ["patient_id", "d"]).withColumn(
        "prev_max", F.greatest(F.col("before_max"), F.max("t").over(w_in_day))
    )
    e = e.withColumn("is_new", (F.col("prev_max").isNull() | (F.col("s") > F.col("prev_max") + days(gap_days))).cast("int"))

    w_run = Window.partitionBy("patient_id", "d").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("new_in_day", F.sum("is_new").over(w_run))
    day_new = e.groupBy("patient_id", "d").agg(F.sum("is_new").alias("n_new"))
    w_days2 = Window.partitionBy("patient_id").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    day_new = day_new.withColumn("new_before", F.coalesce(F.sum("n_new").over(w_days2), F.lit(0)))
    e = e.join(day_new.select("patient_id", "d", "new_before"), ["patient_id", "d"]).withColumn(
        "episode_no", F.col("new_before") + F.col("new_in_day")
    )
    return e.groupBy("patient_id", "episode_no").agg(
        F.min("s").alias("episode_start"),
        F.max("t").alias("episode_end"),
        F.count(F.lit(1)).alias("encounter_count"),
        F.min(F.struct("s", "encounter_id")).getField("encounter_id").alias("first_encounter_id"),
    ).select("patient_id", "episode_start", "episode_end", "encounter_count", "first_encounter_id")


def with_faults(rows: DataFrame, patients: DataFrame, start: str = "START", stop: str | None = "STOP", times: bool = True) -> DataFrame:
    """``rows`` plus ``reasons``: why a record cannot be right, joined by commas, or null for a clean one.

    ``times`` says whether the table records times of day or dates only. A
    comparison with a missing value never counts as a fault. Patients are first
    reduced to one small row each, so a patient's records are never multiplied.
    """
    lives = patients.where(_present(F.col("Id"))).groupBy(F.col("Id").alias("__id")).agg(
        F.min(parse_date("BIRTHDATE")).alias("__born"), F.max(parse_date("DEATHDATE")).alias("__died")
    )
    parse = parse_timestamp if times else lambda c: parse_date(c).cast("timestamp_ntz")
    began, day = parse(start), parse(start).cast("date")
    faults = {
        "after_death": day > F.col("__died"),
        "before_birth": day < F.col("__born"),
        "no_start": began.isNull(),
        "stop_before_start": parse(stop) < began if stop else F.lit(False),
        "unknown_patient": F.col("__id").isNull(),
    }
    reasons = F.concat_ws(",", *(F.when(found, name) for name, found in faults.items()))
    return rows.join(lives, rows["PATIENT"] == F.col("__id"), "left").select(*(rows[c] for c in rows.columns), F.nullif(reasons, F.lit("")).alias("reasons"))
