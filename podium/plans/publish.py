"""Publishing a run: database tables first, snapshots only after success."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from podium.plans.league import LeagueTables
from podium.sinks.files import run_label, sink_snapshot
from podium.sinks.jdbc import PublishResult, sink_jdbc

SNAPSHOT_TABLES = ("map_records", "map_stats")
RESULT_SCHEMA = "published boolean, record_count bigint, run_label string"


def jdbc_writer(url: str, properties: dict[str, str] | None = None
                ) -> Callable[[dict[str, DataFrame]], PublishResult]:
    """A publish step that replaces the tables in the database at ``url``."""
    return lambda tables: sink_jdbc(tables, url, properties)


def publish_league(spark: SparkSession, tables: LeagueTables,
                   write: Callable[[dict[str, DataFrame]], PublishResult],
                   archive_root: str, run_time) -> DataFrame:
    """Replace the four published tables, then archive two snapshots if that succeeded.

    Returns one row: whether all four tables were replaced, the number of
    published records (0 when not published) and the run label.
    """
    published = tables.published()
    label = run_label(run_time)
    result = write(published)
    count = 0
    if result.ok:
        sink_snapshot({name: published[name] for name in SNAPSHOT_TABLES}, archive_root, label)
        count = published["map_records"].count()
    return spark.createDataFrame([(result.ok, count, label)], RESULT_SCHEMA)
