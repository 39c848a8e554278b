"""The current-records table: personal bests merged batch by batch.

The table is a log under one folder: version ``v=<n>`` holds the best rows of the
batch merged by it, and every so many versions a base ``base=<n>`` holds the whole
table up to there. A folder counts once its write committed (``_SUCCESS``). Merging
a batch writes only that batch; reading reduces the newest base and the versions
after it to one row per (map_id, account_id). The reduction is a minimum over a
total order, so merging is idempotent and order-free: a batch merged twice, or
batches merged in any order, give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators.records import finish_current, merge_current
from podium.sources.store import committed_children, is_stored


class CurrentRecords:
    """A versioned current-records table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    def latest_version(self) -> int | None:
        """The newest committed version."""
        versions = committed_children(self.spark, self.path, "v=")
        return versions[-1] if versions else None

    def read_raw(self, version: int | None = None) -> DataFrame | None:
        """Merged rows as of a version (the latest by default), timestamp text unparsed."""
        bases = committed_children(self.spark, self.path, "base=", upto=version)
        after = bases[-1] if bases else None
        folders = [] if after is None else [f"{self.path}/base={after}"]
        folders += [f"{self.path}/v={n}"
                    for n in committed_children(self.spark, self.path, "v=", after, version)]
        return merge_current(self.spark.read.parquet(*folders)) if folders else None

    def merge(self, rows: DataFrame, version: int | None = None) -> int:
        """Merge usable feed rows into the table; returns the committed version.

        ``version`` names the new version (a stream passes its batch id, so a
        replayed batch rewrites its own version with the same rows).
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        merge_current(rows).write.mode("overwrite").parquet(f"{self.path}/v={version}")
        base = f"{self.path}/base={version}"
        if version % self.compact_every == self.compact_every - 1 and not is_stored(self.spark, base):
            self.read_raw(version).write.mode("overwrite").parquet(base)
        return version

    def read(self) -> DataFrame:
        """The current table in published columns."""
        raw = self.read_raw()
        if raw is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return finish_current(raw)
