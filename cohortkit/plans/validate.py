"""Validation jobs: every cohort check, the stacked violation report and the PASS/FAIL verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import cohort as ops
from cohortkit.operators import quality as q
from cohortkit.operators.delivery import VALUE_COLUMNS, recomputed_cohort, value_differences
from cohortkit.plans.cohort import study
from cohortkit.plans.output import output_path
from cohortkit.sources.normalize import ENCOUNTER_COLUMNS, MEDICATION_COLUMNS, PATIENT_COLUMNS
from cohortkit.spec import OPIOID_ABUSE_STUDY, OVERDOSE_STUDY, CohortSpec
from cohortkit.session import reliable_checkpoint

# The row-level checks, in report order.
ROW_CHECKS = [
    "null_key_rows",
    "duplicate_key_rows",
    "check_source_reason",
    "check_cutoff",
    "check_age_range",
    "check_death_flag",
    "check_opioid_flag",
    "check_readmission_implication",
    "check_readmission_nullity",
    "check_indicator_domain",
    "check_med_count_non_negative",
    "check_readmission_order",
]
# Every check the verdict table reports on, passes included.
ALL_CHECKS = [
    "missing_cohort_keys",
    "unexpected_cohort_keys",
    "reconcile_cohort_counts",
    "check_join_fanout",
    "sentinel_leaks",
    *ROW_CHECKS,
]


class Build:
    """One cohort build with its checks; the cohort DataFrame is reused by every check."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: CohortSpec = OVERDOSE_STUDY,
        cohort: DataFrame | None = None,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.parts = study(spark, root, spec, fmt)
        self.spec = spec
        self.cohort = cohort if cohort is not None else ops.assemble_cohort(self.parts)

    @property
    def expected(self) -> DataFrame:
        return q.expected_keys(self.parts.encounters, self.parts.patients, self.spec)

    def check(self, name: str, corrected: bool = False) -> DataFrame:
        p, c, s = self.parts, self.cohort, self.spec
        if name == "missing_cohort_keys":
            return q.missing_keys(self.expected, c)
        if name == "unexpected_cohort_keys":
            return q.unexpected_keys(c, self.expected)
        if name == "reconcile_cohort_counts":
            return q.reconcile_counts(p.cohort, c)
        if name == "check_join_fanout":
            p = p.materialized()
            first = ops.first_readmission(p.cohort, p.pool, s).withColumnRenamed("first_encounter_id", "encounter_id")
            # Keyword flags have one row per key, which multiplies nothing.
            matches = [ops.active_row_counts(p.cohort, p.medication_rows), first.groupBy(*ops.KEYS).agg(F.count(F.lit(1)).alias("matches"))]
            return q.check_fanout(p.cohort, matches, c)
        if name == "sentinel_leaks":
            return q.sentinel_leaks(
                {
                    "encounters": (p.encounters, list(ENCOUNTER_COLUMNS)),
                    "medications": (p.medications, list(MEDICATION_COLUMNS)),
                    "patients": (p.patients, list(PATIENT_COLUMNS)),
                    "overdose_cohort": (c, ["patient_id", "encounter_id"]),
                }
            )
        if name == "null_key_rows":
            return q.null_keys(c)
        if name == "duplicate_key_rows":
            return q.duplicate_keys(c)
        if name == "check_source_reason":
            return q.source_reason(c, p.encounters, s, corrected)
        if name == "check_cutoff":
            return q.cutoff(c, s, corrected)
        if name == "check_age_range":
            return q.age_range(c, s, corrected)
        if name == "check_death_flag":
            return q.death_flag(c, p.patients, p.encounters, corrected)
        if name == "check_opioid_flag":
            return q.opioid_flag(c, p.medication_rows, s, corrected)
        if name == "check_readmission_implication":
            return q.readmission_implication(c)
        if name == "check_readmission_nullity":
            return q.readmission_nullity(c)
        if name == "check_indicator_domain":
            return q.indicator_domain(c, corrected)
        if name == "check_med_count_non_negative":
            return q.med_count_non_negative(c)
        if name == "check_readmission_order":
            return q.readmission_order(c, corrected)
        raise KeyError(name)

    def report(self) -> DataFrame:
        checks = {n: self.check(n) for n in ROW_CHECKS}
        detail = {
            "duplicate_key_rows": F.col("row_count").cast("string"),
            "check_source_reason": F.col("encounter_reason"),
            "check_cutoff": F.date_format(ops.START, "yyyy-MM-dd HH:mm:ss"),
            "check_age_range": F.col("age_at_visit").cast("string"),
        }
        return q.stack_violations(checks, detail)

    def corrected_report(self) -> DataFrame:
        checks = {}
        for n in ROW_CHECKS:
            df = self.check(n, corrected=True)
            label = "violation_type" if "violation_type" in df.columns else "violation_code"
            checks[n] = df.withColumn(label, F.lit(n))
        return q.stack_violations(checks)

    def counts(self, violations: DataFrame) -> DataFrame:
        """(check_name, violation_count) for every check that found something.

        Row-level checks are counted from ``violations``, their written report, so they run once.
        """
        found = F.count(F.lit(1)).alias("violation_count")
        out = violations.groupBy("check_name").agg(found)
        for n in ALL_CHECKS:
            if n not in ROW_CHECKS:
                out = out.unionByName(self.check(n).agg(found).select(F.lit(n).alias("check_name"), "violation_count"))
        return out


def _build(spark: SparkSession, root: str, spec: CohortSpec = OVERDOSE_STUDY) -> Build:
    """A build whose cohort is computed once and checkpointed, since checks read it several times.

    The checkpoint goes to the session's ``spark.checkpoint.dir`` (shared storage
    on a cluster) and cuts the lineage each check would otherwise replay.
    """
    build = Build(spark, root, spec)
    build.cohort = reliable_checkpoint(build.cohort)
    return build


def expected_cohort_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cohort keys recomputed from the normalized sources, independently of the build."""
    sources = study(spark, root)
    return q.expected_keys(sources.encounters, sources.patients, sources.spec)


def _check_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _build(spark, root).check(name)

    job.__name__ = name
    job.__doc__ = f"Rows failing the ``{name}`` rule over a fresh cohort build."
    return job


missing_cohort_keys = _check_job("missing_cohort_keys")
unexpected_cohort_keys = _check_job("unexpected_cohort_keys")
reconcile_cohort_counts = _check_job("reconcile_cohort_counts")
check_join_fanout = _check_job("check_join_fanout")
sentinel_leaks = _check_job("sentinel_leaks")
null_key_rows = _check_job("null_key_rows")
duplicate_key_rows = _check_job("duplicate_key_rows")
check_source_reason = _check_job("check_source_reason")
check_cutoff = _check_job("check_cutoff")
check_age_range = _check_job("check_age_range")
check_death_flag = _check_job("check_death_flag")
check_opioid_flag = _check_job("check_opioid_flag")
check_readmission_implication = _check_job("check_readmission_implication")
check_readmission_nullity = _check_job("check_readmission_nullity")
check_indicator_domain = _check_job("check_indicator_domain")
check_med_count_non_negative = _check_job("check_med_count_non_negative")
check_readmission_order = _check_job("check_readmission_order")


def require_cohort_columns(spark: SparkSession, root: str) -> DataFrame:
    """At most one cohort row under the eleven required column names; raises if one is missing."""
    return q.require_columns(_build(spark, root).cohort)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every row-level violation stacked into one sorted table."""
    return _build(spark, root).report()


def corrected_check_violations(spark: SparkSession, root: str) -> DataFrame:
    """The row-level checks with their gaps closed (nulls, the cutoff boundary, false negatives)."""
    return _build(spark, root).corrected_report()


def cohort_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of the cohort for manual review."""
    return q.cohort_totals(_build(spark, root).cohort)


def run_validation(build: Build, out_dir: str) -> DataFrame:
    """Run every check on ``build`` and write the report, legend and verdicts under ``out_dir``.

    Stops with :class:`~cohortkit.operators.quality.MissingColumnsError` when a
    cohort column is missing; every other check runs even when some fail.
    Returns the verdict table as written.
    """
    q.require_columns(build.cohort).collect()
    spark = build.spark
    violations = build.report()
    violations.write.mode("overwrite").parquet(f"{out_dir}/violations")
    written = spark.read.parquet(f"{out_dir}/violations")
    q.legend(spark, written).write.mode("overwrite").parquet(f"{out_dir}/legend")
    q.verdicts(spark, build.counts(written), ALL_CHECKS).write.mode("overwrite").parquet(f"{out_dir}/verdicts")
    return spark.read.parquet(f"{out_dir}/verdicts")


def validate_overdose_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """PASS or FAIL with a violation count for each of the 17 checks over one cohort build.

    The cohort is built once and checkpointed to the session's checkpoint folder,
    so every check reads the same rows and a lost executor recomputes nothing
    upstream of it.
    """
    return run_validation(_build(spark, root), out_dir or output_path(spark, "validation", root))


def cohort_for_spec(spark: SparkSession, root: str, spec: CohortSpec = OPIOID_ABUSE_STUDY, out_dir: str | None = None) -> DataFrame:
    """The cohort of any study, checked under its own parameters.

    The verdicts, violations and legend go to ``out_dir``, by default a folder of
    this dataset and study.
    """
    build = _build(spark, root, spec)
    run_validation(build, out_dir or output_path(spark, "study_validation", f"{root.rstrip('/')}|{spec}"))
    return build.cohort


def audit_delivered_cohort(spark: SparkSession, root: str, delivered: DataFrame, spec: CohortSpec = OVERDOSE_STUDY) -> DataFrame:
    """Every wrong, missing or unexpected value of a ``delivered`` cohort, against one recomputed from the sources at ``root``."""
    return value_differences(delivered, recomputed_cohort(study(spark, root, spec)), ops.KEYS, VALUE_COLUMNS)
