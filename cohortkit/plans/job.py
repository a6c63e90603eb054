"""The end-to-end study job and the cohort export job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.cohort import build_overdose_cohort
from cohortkit.plans.output import output_path
from cohortkit.plans.validate import Build, run_validation
from cohortkit.sources.export import export_frame, write_export
from cohortkit.spec import OVERDOSE_STUDY, CohortSpec
from cohortkit.session import reliable_checkpoint


def export_overdose_cohort(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the cohort as a sorted, headered CSV (replacing an earlier export) and return its rows in that order."""
    cohort = reliable_checkpoint(build_overdose_cohort(spark, root))
    write_export(cohort, path or output_path(spark, "overdose_cohort_csv", root))
    return export_frame(cohort)


def overdose_cohort_job(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    spec: CohortSpec = OVERDOSE_STUDY,
    fmt: str = "parquet",
) -> DataFrame:
    """Normalize the sources, build the cohort once, validate it, export it, and return its rows.

    The cohort is materialized once with a reliable checkpoint (in the
    session's ``spark.checkpoint.dir``) and that copy feeds every check and the
    export, so they all see the same rows and nothing upstream reruns. The
    verdicts, violation rows and legend go to ``out_dir/validation``, the CSV to
    ``out_dir/overdose_cohort_csv``; both replace earlier runs. A missing cohort
    column stops the job; failing checks are reported, not raised.
    """
    out = out_dir or output_path(spark, "overdose_cohort_job", root)
    build = Build(spark, root, spec, fmt=fmt)
    build.cohort = reliable_checkpoint(build.cohort)
    run_validation(build, f"{out}/validation")
    write_export(build.cohort, f"{out}/overdose_cohort_csv")
    return build.cohort
