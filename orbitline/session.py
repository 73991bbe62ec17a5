"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "orbitline", cluster_shuffle_partitions: int = 4096) -> SparkSession:
    """Return a SparkSession configured for the catalog reports.

    Adaptive query execution stays on so Spark can coalesce the small shuffle
    partitions of narrow catalog tables, switch joins to broadcast when a side
    proves small at run time and split skewed join partitions (one flagship
    platform can own a large share of all key-date rows).

    On a cluster, unless set otherwise, every shuffle starts with
    ``cluster_shuffle_partitions`` partitions and adaptive execution coalesces
    them to its advisory size, so the same job runs on a small catalog and on
    one a thousand times larger without retuning ``spark.sql.shuffle.partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.master.startswith("local") and not shuffle_partitions \
            and spark.conf.get(INITIAL_PARTITIONS_CONF, None) is None:
        spark.conf.set(INITIAL_PARTITIONS_CONF, str(cluster_shuffle_partitions))
    return spark


def shuffle_width(spark: SparkSession) -> int:
    """Partitions that a shuffle starts with, for the few jobs that must name a number."""
    return int(spark.conf.get(INITIAL_PARTITIONS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system, since executors
    that replace lost ones read checkpoints written by others; a missing
    setting is an error there.  Only in local mode (single machine, as in
    tests) is a private scratch folder created and registered with the
    context when unset, so lineage cutting works the same everywhere.  The
    setting itself is a core one that a running session may not change, so
    it is only read, never set.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder on a shared file system")
        path = tempfile.mkdtemp(prefix="orbitline-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder.

    Used for tables a job writes to cut lineage; the name is never reused, so
    a rerun never reads a half-written earlier attempt.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
