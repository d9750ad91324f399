"""Session settings and the shared scratch location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fxloom") -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, adaptive execution."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming state (per-date legs, seen sale ids) lives in RocksDB, off the heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints, as the cluster names it.

    It is the session's `spark.checkpoint.dir`, scheme included, so that Spark and Python
    mean the same file system. Only a local session may do without that setting: it gets a
    fresh local folder. On a cluster a local folder would split staged data over the
    executors' own disks, so its absence is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="fxloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run."""
    path = f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    local = re.sub(r"^file:/+", "/", path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path
