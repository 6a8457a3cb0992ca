"""Session settings and the shared work folder.

Jobs that must write (typed tables, exports, staged tables, stream
checkpoints) write under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must name shared storage (HDFS, S3, ABFS, ...) so that
files survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this library.  AQE re-plans joins from the
# measured size of each side, coalesces small shuffle partitions and splits
# skewed ones; the session time zone is pinned so dates derived from
# timestamps are UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.bucketing.enabled": "true",
}


def build_session(app_name: str = "regionlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or return a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not _is_remote(spark):
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/regionlens/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured root.  A
    Spark Connect session checkpoints where its server is configured to."""
    if _is_remote(spark):
        return
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def _is_remote(spark: SparkSession) -> bool:
    """True for a Spark Connect session, which has no local SparkContext."""
    return not hasattr(spark, "_jsparkSession")
