"""Reading the corpus tables of a dataset folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortkit.session import checkpoint_dir


#: Text that Python workers get at once. Spark's default of 64 MB is held several times over, on both sides.
BATCH_BYTES = "4m"


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python a few megabytes at a time, unless the session has a size of its own."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the shared checkpoint folder, and read from there."""
    return _written(df)[0]


def _written(df: DataFrame) -> tuple[DataFrame, str]:
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def run_stages(spark: SparkSession, docs: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """``docs`` through all ``stages``, each result stored before the next stage reads it.

    A stage's table is removed once the next one is complete, so only the last remains.
    """
    earlier = None
    for stage in stages:
        docs, path = _written(stage(docs))
        if earlier:
            folder = spark._jvm.org.apache.hadoop.fs.Path(earlier)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        earlier = path
    return docs
