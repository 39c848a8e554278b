"""Stored tables that later runs reuse.

A table counts as stored only when its writing job committed: Spark's file
committer writes the ``_SUCCESS`` marker last, so a run stopped half-way leaves
no table that a later run would mistake for a complete one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_SUCCESS"
# The most rows of a table, such as one of maps, that is sent whole to every task.
MOST_SENT = 2_000_000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a completely written table."""
    return path_exists(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")


def store(df: DataFrame, path: str) -> DataFrame:
    """Replace whatever is at ``path`` with ``df`` and return the stored rows."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_whole(table: DataFrame) -> DataFrame:
    """A stored or cached table of few rows, marked to be sent to the records it is joined with.

    A league has far fewer maps than records. Past Spark's own size limit for a broadcast, the
    records would otherwise be sent to meet the maps. Above ``MOST_SENT`` rows Spark decides.
    """
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def load_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                  force: bool = False) -> DataFrame:
    """Reuse the table stored at ``path``; build and store it when missing or forced.

    A stored table has no expiry: it is returned unchanged even when the
    inputs of ``build`` changed since it was written.
    """
    if not force and is_stored(spark, path):
        return spark.read.parquet(path)
    return store(build(), path)


def committed_children(spark: SparkSession, path: str, prefix: str, after: int | None = None,
                       upto: int | None = None) -> list[int]:
    """Numbers ``n`` in (after, upto] of committed sub-folders ``<path>/<prefix><n>``, ascending."""
    if not path_exists(spark, path):
        return []
    fs, root = _hadoop_path(spark, path)
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            number = int(name[len(prefix):])
            wanted = (after is None or number > after) and (upto is None or number <= upto)
            if wanted and is_stored(spark, status.getPath().toString()):
                found.append(number)
    return sorted(found)
