"""Where jobs write their side outputs (reports, exports) when no folder is given.

The folder is taken from the session: ``spark.cohortkit.outputDir`` when set,
else a ``cohortkit-output`` folder inside ``spark.checkpoint.dir``. On a
cluster both name shared storage, so outputs survive the loss of any executor.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from cohortkit import __version__

from cohortkit.session import checkpoint_dir


def output_root(spark: SparkSession) -> str:
    path = spark.conf.get("spark.cohortkit.outputDir", None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cohortkit-output"


def output_path(spark: SparkSession, name: str, root: str) -> str:
    """A folder for a job's outputs over the dataset at ``root``.

    Two datasets never share a folder, nor do two versions of the library.
    """
    tag = hashlib.sha1(f"{root.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"
