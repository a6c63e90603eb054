"""Shared pieces of the streaming jobs: sources, locations and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw table of a dataset root as an append-only stream, rows in stored order.

    The file source watches everything in the dataset folder whose name starts
    with the table name (``encounters.parquet``, ``encounters-2025-01.parquet``,
    ...), single files and folders of part files alike, so new files are picked
    up as they arrive. The schema is taken from the table as it is now
    (all text).
    """
    paths = f"{root.rstrip('/')}/{name}*.{fmt}"
    static = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") if fmt == "parquet" else None
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(static.schema).parquet(paths)
    header = spark.read.option("header", True).csv(f"{root.rstrip('/')}/{name}.csv").schema
    return reader.schema(header).option("header", True).option("escape", '"').csv(paths)


def run_to_completion(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
