"""Session construction and shared-storage locations.

Jobs write intermediate and published tables under a shared folder.  On a cluster that is
the folder named by ``spark.checkpoint.dir`` (or ``dunlin.warehouse.dir`` when set), which
every executor can reach.  Only when neither is set (a local run or a test) do we create a
private folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "dunlin", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its skew-join
    handling splits the hot keys the input tables are known to have (one device, one
    holder, one province).  The session time zone is pinned to UTC; every job that turns
    epoch values into local dates names its zone explicitly.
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
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state can grow with the number of keys: RocksDB keeps it
        # off the JVM heap and spills to local disk, with checkpoints in the shared folder.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session."""
    conf = spark.conf
    base = conf.get("dunlin.warehouse.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir or dunlin.warehouse.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="dunlin-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
