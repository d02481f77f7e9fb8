"""Session settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), unless
the caller passes an explicit output path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so DATE casts of TIMESTAMP_NTZ are stable,
# adaptive execution for skew and partition coalescing, and microsecond
# precision in CSV output.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "200",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tallygate", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    On a cluster with none configured this raises: jobs must not fall back
    to a machine-local folder, which executors on other hosts cannot see.
    A local-mode session runs every task on this machine, so there a new
    temporary folder is taken and recorded as the session's setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tallygate-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output path")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A folder for one job's tables under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tallygate/{job}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run (scratch state of a single run)."""
    return f"{job_folder(spark, job)}/run-{uuid.uuid4().hex}"


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table a job left at ``path``, or None if nothing was ever committed there.

    Only a missing path, or a folder without data files as an interrupted first write leaves it, counts as
    no earlier state.  Any other read error fails the job, so that it cannot start over on top of stored rows.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
