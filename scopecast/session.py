"""Session helpers: building a session and finding shared scratch storage."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Conf key naming an output root for written stage tables; falls back to the
# cluster's checkpoint directory.
OUTPUT_DIR_CONF = "scopecast.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "scopecast") -> SparkSession:
    """Create (or reuse) a session tuned for entity-level feature jobs.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the UI stays off because nothing here serves pages.
    """
    builder = SparkSession.builder
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by the driver and all executors.

    That is the one named by ``spark.checkpoint.dir``, the same for every
    application of the cluster.  Only a local-mode session without one gets a
    fresh private folder, since a machine-local folder is useless to a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) reachable by every executor")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scopecast-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure that ``DataFrame.checkpoint()`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their stage tables and reports."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/scopecast-output"
