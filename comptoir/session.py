"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for. They are recommendations: the jobs stay
# correct without them, but skewed client joins and small shuffles rely on
# adaptive execution at scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors and the Spark driver share, for written tables and checkpoints.

    It is the one named by ``spark.checkpoint.dir`` (or given to
    ``SparkContext.setCheckpointDir``). A session that names none keeps its
    tables below ``spark.sql.warehouse.dir``, which is shared as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder named by the session."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")
