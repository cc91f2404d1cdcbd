"""Spark session settings and the shared work folder.

Jobs that materialise intermediate tables (to cut lineage and to survive the
loss of executors) write them under the folder named by the session setting
``spark.checkpoint.dir``.  On a cluster that folder must be on shared storage
(HDFS, an object store, a network file system); it is never a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job in this library is written for: ANSI semantics, wall-clock
# timestamps in UTC, adaptive execution (runtime broadcast decisions made on
# measured sizes, coalescing of small shuffle partitions, splitting of skewed
# join partitions).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Added for cluster masters: streaming state kept in RocksDB, off the JVM heap,
# so per-customer state can outgrow executor memory, with changelog commits.
# A single machine with small state runs faster on the default in-memory store.
CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "tillroll",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if not master.startswith("local"):
        conf.update(CLUSTER_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints and work tables.

    On a cluster the session must name one; the jobs raise otherwise.  A
    single-machine session (``local`` master) without one gets a fresh
    temporary folder, as a test run would.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile

        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-"))
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage; "
            "jobs write their work tables there."
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set.

    Meant for tests and local runs; a cluster names its own folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        spark.conf.set(CHECKPOINT_DIR_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used path under the checkpoint folder for ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
