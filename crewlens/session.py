"""Spark session defaults and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (coalescing,
# skew-join splitting) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "crewlens", **conf) -> SparkSession:
    """Return a session with the library's defaults; keyword settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    context); when neither is set, a folder in the SQL warehouse is used and
    made the checkpoint folder.  Jobs never use a machine-local temporary
    folder: on a cluster that would lose data when an executor goes away.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    # Unset: use a folder inside the warehouse, which is the cluster's shared
    # table storage, and make it the checkpoint folder too.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_crewlens_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder under the shared folder for one job's tables.

    ``fresh`` gives a new unique sub-folder, for runs that must not see
    files of an earlier run.
    """
    path = f"{shared_dir(spark)}/crewlens/{name}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
