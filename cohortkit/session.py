"""Session settings and the shared folder where jobs write their tables.

Jobs that land tables, checkpoint state or write extracts put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster).  Each run gets its own sub-folder, so no run touches another's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured.

    The configured ``spark.checkpoint.dir`` is preferred over the
    application's checkpoint folder (which Spark suffixes with an application
    id), so job state kept there outlives one application.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cohortkit/{job}/{uuid.uuid4().hex}"


STATE_LAYOUT = "v4"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job`` whose contents persist across runs.  The
    layout tag changes whenever a job's stored plan or state format does, so
    a new version never resumes from an incompatible checkpoint."""
    return f"{shared_dir(spark)}/cohortkit/{job}/{STATE_LAYOUT}"


RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def reuse_point(df: DataFrame) -> DataFrame:
    """``df`` materialized once for a plan that reads it several times.

    The rows are checkpointed (eagerly) to the configured shared folder, so
    every later use scans the checkpoint instead of the source tables, and a
    lost executor recomputes from the checkpoint rather than from the scans.
    Without a configured folder the lineage is kept: the same rows, recomputed
    at each use.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint()
