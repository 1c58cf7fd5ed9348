"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution for skewed
# keys and small results, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "murmur", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, creating one with the library defaults.

    On a cluster the master and resources come from spark-submit; `master`
    is only for local runs and tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        # Local runs: the driver is the only JVM, so it needs the memory.
        builder = builder.master(master).config("spark.driver.memory", "8g")
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    It is also registered as the SparkContext checkpoint directory so that
    `DataFrame.checkpoint()` writes there. Fails when it is not set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that must cut lineage or keep streaming state use this folder, so
    that a lost executor or a restarted driver finds the files again. The
    location is read from `spark.checkpoint.dir`; it must be set on a cluster
    (tests set a scratch folder of their own).
    """
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
