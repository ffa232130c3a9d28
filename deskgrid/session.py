"""Session settings the jobs rely on, and shared work folders.

Every job computes calendar days in UTC, so loading pins the session time
zone. Jobs that publish tables or cut lineage write under the shared folder
the cluster names in ``spark.checkpoint.dir``; each run takes a fresh,
uniquely named subfolder there and never touches anything else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make day boundaries and timestamp text UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/deskgrid/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder if it is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_folder(spark)}/deskgrid/rdd-checkpoints")


def ship_by_value(module) -> None:
    """Send the functions of ``module`` to Python workers by value.

    Grouped pandas functions are pickled with their code, so executors need
    only pandas and PySpark installed, not this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
