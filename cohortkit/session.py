"""Session settings the library relies on.

Timestamps are ``timestamp_ntz`` throughout, so results do not depend on the
session time zone; UTC is still pinned for readable output. Adaptive query
execution re-plans joins and coalesces partitions at run time, and its skew
handling splits oversized join partitions.
"""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "cohortkit") -> SparkSession:
    """A local session for tests and small runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that reused results and job outputs go to, registered with the SparkContext.

    ``spark.checkpoint.dir`` names it. On a cluster this must be shared storage
    that outlives any executor, and a session without the setting is an error.
    Only a ``local[...]`` session, which runs on one machine, gets a fresh
    scratch folder when it is unset.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not path and context.getCheckpointDir():
        return context.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; cohortkit checkpoints reused results there")
        path = tempfile.mkdtemp(prefix="cohortkit-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and cut its lineage.

    Used for small results that several later steps read, so they are computed
    once and a lost executor does not replay the plan that produced them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder as Parquet, and read from there.

    Like :func:`reliable_checkpoint`, but the size of the result is known to the
    planner, which can then broadcast it when it is small and shuffle it when not.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
