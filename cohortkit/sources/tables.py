"""Reading the raw clinical extract.

The extract is five tables (patients, encounters, medications, allergies,
procedures) whose columns are the export's own upper-case headers, every one
of them text. They can live as Parquet (one ``<name>.parquet`` per table) or as
headered CSV (``<name>.csv``) under a dataset root; the root is always an
argument, so one job runs on any copy of the sources.

Everything is read as text and columns are later selected **by name**, never
by position, so column order and extra columns in a file do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.csv import read_csv

RAW_TABLES = ("patients", "encounters", "medications", "allergies", "procedures")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw table under a dataset root."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table with every column as text, exactly as exported; ``NA`` stays text.

    See :func:`cohortkit.sources.csv.read_csv` for how CSV is read. Each job on
    CSV reads the files again, so load them once with
    :func:`cohortkit.plans.load.load_csv_extract` if several jobs follow.
    """
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv(spark, path)
    raise ValueError(f"unsupported source format: {fmt}")


@dataclass(frozen=True)
class RawSources:
    """The raw tables of one dataset root, read lazily on first use."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.fmt)

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def encounters(self) -> DataFrame:
        return self.table("encounters")

    @property
    def medications(self) -> DataFrame:
        return self.table("medications")

    @property
    def allergies(self) -> DataFrame:
        return self.table("allergies")

    @property
    def procedures(self) -> DataFrame:
        return self.table("procedures")

    def all_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_TABLES}
