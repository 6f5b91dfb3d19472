"""Session helpers: a session builder and the shared scratch folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Local fallback folders by application, for sessions started without a checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "sensorwatch", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC session time, adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state on local disk in RocksDB, so large keyed state spills instead of
        # filling executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Commit each batch's state changes as a changelog instead of uploading whole snapshots.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor sees. Only when the session leaves it
    unset (a local run) is a fresh local folder created, once per application, and registered as
    the checkpoint folder; the setting itself cannot change after the session starts.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            root = _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="sensorwatch-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
