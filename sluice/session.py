"""Session settings and shared storage locations.

Jobs pin the session time zone to UTC: reading times are zone-less wall-clock
values and landing times are UTC instants, and arithmetic between them (ages,
delays, hour buckets) must not shift with a daylight-saving change.

Durable state (written layers, streaming checkpoints, model files) goes under
the folder the cluster names in ``spark.checkpoint.dir``.  That setting is read
from the session; only when it is unset (a local test session) is a folder
under the warehouse directory chosen and recorded on the session.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STORAGE_CONF = "sluice.storage.root"
SPLIT_CONF, USUAL_SPLIT = "spark.sql.files.maxPartitionBytes", "134217728b"
PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(app: str = "sluice", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC and keep the adaptive planner on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def size_tasks(spark: SparkSession) -> None:
    """Let the size of the data decide how many tasks share it, unless the session says otherwise.

    A landed line takes a few bytes on disk and hundreds in memory, so that a scan or shuffle task of the
    usual size would hold more lines than fit and spill them.  The adaptive planner merges shuffle
    partitions that turn out small; it can't split large ones.
    """
    if spark.conf.get(SPLIT_CONF) == USUAL_SPLIT:
        spark.conf.set(SPLIT_CONF, "16m")
    if spark.conf.get(PARTITIONS_CONF, None) is None:
        spark.conf.set(PARTITIONS_CONF, "400")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one under the warehouse only if unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        # Connect sessions have no SparkContext; DataFrame.checkpoint uses the conf.
        pass
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is not None and not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_sluice_checkpoints")
        if context is not None:
            context.setCheckpointDir(root)
    elif context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def storage_root(spark: SparkSession) -> str:
    """Folder for written layers: ``sluice.storage.root`` or the checkpoint folder."""
    root = spark.conf.get(STORAGE_CONF, None)
    return root if root else _join(checkpoint_root(spark), "layers")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, never shared with another run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return _join(storage_root(spark), f"{job}/{stamp}-{uuid.uuid4().hex[:12]}")


def _join(base: str, rel: str) -> str:
    if "://" in base or base.startswith("file:"):
        return base.rstrip("/") + "/" + rel
    return os.path.join(base, rel)
