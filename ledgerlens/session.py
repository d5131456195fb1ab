"""Session helpers: tuned defaults and the shared folder for durable state."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at runtime (and splits skewed join partitions), and all dates are
# zone-free calendar days.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``, or else the folder already
    given to ``SparkContext.setCheckpointDir``; the Spark context's checkpoint
    directory is pointed at it when it is not yet set.  Jobs never fall back to
    a machine-local folder, because executors on other hosts could not read it.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if not path and current.isDefined():
        path = current.get()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach")
    if current.isEmpty():
        sc.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and written to a fresh place in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Location of a named result table inside the shared folder.  Each input
    folder has its own, so a job over one leaves the other's result alone."""
    folder = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "tables", folder, name)
