"""Session helpers: the shared work folder and a local session for development."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables (pinned key ranges, the written silver ledger, staged
    layer versions) go there so that every executor can read them and a lost
    executor does not lose them. The setting is read from the session; on a
    cluster it is an error to run without one rather than fall back to a
    machine-local folder. In local mode, where one process runs every task, an
    unset folder is replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and sc.master.startswith("local"):
            # Local mode runs every task in this one process, so a fresh folder
            # on this machine is shared by all of them.
            configured = tempfile.mkdtemp(prefix="run-")
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        sc.setCheckpointDir(configured)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used path under the shared folder."""
    return f"{shared_folder(spark)}/razao-{label}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "razao", partitions: int = 8, checkpoint_dir: str | None = None):
    """A small local session for development and tests.

    Sets the checkpoint folder only when none is configured yet.
    """
    spark = (
        SparkSession.builder.master("local[*]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
