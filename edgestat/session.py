"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "edgestat", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Jobs that write stores, stream checkpoints or lineage cuts put them
    here, so they survive the loss of an executor. Only a single-machine
    (``local``) session without one gets a fresh folder on this machine,
    which is then shared by all its tasks; a cluster session must name one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="edgestat-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} (a shared folder) before running jobs that keep state")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root;
    never reused, so no run has to clear another's files."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/edgestat/{name}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder of ``name`` under the checkpoint root that all runs share."""
    return f"{checkpoint_root(spark).rstrip('/')}/edgestat/{name}"
