"""Session helpers: a recommended session and the shared work folder.

Stage hand-offs, checkpoints and streaming state must live on storage every
executor can reach. That folder is the cluster's ``spark.checkpoint.dir``; it is
read from the session and only set here when it is unset on a local master.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Streaming de-duplication keeps one state entry per distinct key; RocksDB keeps
# that state on local disk instead of the executor heap.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tierwise", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for: adaptive execution
    with skew-join splitting, UTC, RocksDB streaming state, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
        "spark.ui.enabled": "false",
        # Checkpoint files of ranked data are removed once no plan refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and hand-offs.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only on a local master with neither set does it set a fresh folder, since a
    machine-local folder is only shared when everything runs on one machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) read the setting only.
        root = spark.conf.get(CHECKPOINT_CONF, None)
        if not root:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors") from None
        return root.rstrip("/")
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tierwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/tierwise/{purpose}/{uuid.uuid4().hex}"


def describe_jobs(spark: SparkSession, text: str | None) -> None:
    """Label the Spark jobs that follow (shown in event logs); ``None`` clears the label."""
    try:
        spark.sparkContext.setJobDescription(text)
    except Exception:
        # Sessions without a local SparkContext cannot label jobs; the work is unchanged.
        return
