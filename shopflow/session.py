"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession


# State store for the streaming jobs' windows and dedup keys: RocksDB keeps
# state on local disk with bounded memory, where the default provider keeps
# every version in the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "shopflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    The master and the number of shuffle partitions stay as the cluster sets
    them unless given here.  AQE is on so shuffle partitions coalesce at
    runtime and skewed join partitions are split; the session time zone is
    UTC so that every date and hour the jobs derive is the same wherever
    they run.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, topics and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  A local session may
    leave that unset and then works under its warehouse folder; on a cluster
    that folder may be local to one machine, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "shopflow")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of one job.

    Each call names a folder no earlier run used, so a run never resumes
    from, or writes over, what another run left behind.  Jobs that must
    resume after a stop are given their folder explicitly instead.
    """
    return f"{work_root(spark)}/shopflow/{job}-{uuid.uuid4().hex[:12]}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Applies to queries started afterwards; a query keeps the provider it was
    first started with, as recorded in its checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE_STORE)
