"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every league job relies on: UTC instants; adaptive execution that
# broadcasts a join side only once its measured size is small, splits skewed
# join partitions and merges small shuffle partitions; a state store that
# spills to local disk for the stream; and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # The size check behind every broadcast: a join side is broadcast only when
    # its planned (or, after a shuffle, measured) size is below this bound.
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "podium",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the league defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def shuffles_released(*sessions: SparkSession) -> Iterator[None]:
    """Remove each finished query's shuffle files at once, not when the driver next collects garbage.

    Batch after batch they would fill the disks. What a later query needs must be stored.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = [session.conf.get(setting) for session in sessions]
    for session in sessions:
        session.conf.set(setting, "true")
    try:
        yield
    finally:
        for session, value in zip(sessions, before):
            session.conf.set(setting, value)


def shared_dir(spark: SparkSession) -> str:
    """The folder for stored tables that all executors share.

    This is the checkpoint folder: the context's, or else ``spark.checkpoint.dir``. Where
    neither is set, a local run gets a private temporary folder, and a cluster a folder in the
    user's home on its default file system. If that is a machine's own disk, other executors
    could not read what one wrote there, so a ValueError asks for the setting.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = default_dir(spark, sc.master)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def default_dir(spark: SparkSession, master: str) -> str:
    """The folder for stored tables of a session without a checkpoint folder."""
    if master == "local" or master.startswith("local["):
        return tempfile.mkdtemp(prefix="podium-checkpoints-")
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getUri().getScheme() == "file":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share: "
                         "the cluster's default file system is each machine's own disk")
    return f"{files.getHomeDirectory().toString()}/podium-checkpoints"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/podium/{name}-{uuid.uuid4().hex[:12]}"
