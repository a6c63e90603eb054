"""Loading a CSV extract into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.profile import column_contents
from cohortkit.plans.output import output_path
from cohortkit.sources.tables import RAW_TABLES, read_raw, table_path


def load_csv_extract(spark: SparkSession, csv_root: str, out_root: str | None = None) -> DataFrame:
    """Load ``<name>.csv`` of all five raw tables and store them as Parquet under ``out_root``.

    Every other job then takes ``out_root`` as its dataset root. An earlier load
    there is replaced. Returns what each stored column holds, to compare with
    figures of the sender.
    """
    out = out_root or output_path(spark, "csv_extract", csv_root)
    for name in RAW_TABLES:
        read_raw(spark, csv_root, name, "csv").write.mode("overwrite").parquet(table_path(out, name))
    return column_contents({name: read_raw(spark, out, name) for name in RAW_TABLES})
