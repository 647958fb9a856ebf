"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import re
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings every job relies on.  Times are interpreted in UTC and AQE is
# left on so that joins and shuffles are re-planned from runtime sizes
# (small sides become broadcasts, skewed partitions are split).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "reelrank",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The master and the number of shuffle partitions stay as the cluster or
    ``spark-submit`` set them unless the caller passes its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``, scheme included.  Without
    that setting the warehouse folder serves, provided that every machine
    sees it: a local session always does, a cluster only when the warehouse
    is not on a local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    path = spark.conf.get("spark.sql.warehouse.dir")
    on_one_machine = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
    if not on_one_machine and urlparse(path).scheme in ("", "file"):
        raise ValueError(
            "intermediate tables need a folder that all machines share: set spark.checkpoint.dir "
            f"(the warehouse folder {path} is on a local disk)")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` and iterative MLlib jobs can cut lineage.

    A checkpoint folder the cluster already names is kept; otherwise one is
    made below the shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark) + "/checkpoints"
    sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/reelrank/{purpose}/{uuid.uuid4().hex}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", os.environ.get("TZ", "UTC"))
