"""Where jobs write: run folders under the cluster's shared checkpoint folder."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        sc = spark.sparkContext
    except Exception:  # a Connect session has no SparkContext
        return None
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh folder is created and registered as the checkpoint folder.  A cluster
    session without the setting is an error: a machine-local folder would be
    lost with its executor.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="catalogflow-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the folder it writes to."""
    root = work_root(spark)
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    except Exception:  # a Connect session has no SparkContext; checkpoints are its server's
        pass
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; every run lands in its own folder."""
    return fresh_dir(f"{work_root(spark)}/{job}")


def fresh_dir(root: str) -> str:
    """A folder below ``root`` that no other run writes to."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/{stamp}-{uuid.uuid4().hex[:8]}"
