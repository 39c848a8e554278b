"""What changed between two archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_changes(archived: DataFrame, earlier: str, later: str) -> DataFrame:
    """Records that only one of two runs has, or whose time or points differ between them.

    ``archived`` holds the scored records of all runs with their ``run`` label, as the snapshot
    archive keeps them. Both runs are grouped in one pass, so a record's copies (a map listed
    twice, a player on two teams) count once and no run is matched against the other row by row.
    Returns map_id, player_id, old_time, new_time, old_points and new_points, null where a run
    lacks the record. A player who set nothing new has a row when others took points from them.
    """
    def of_run(label: str, column: str, name: str):
        return F.max(F.when(F.col("run") == label, F.col(column))).alias(name)

    return (archived.where(F.col("run").isin(earlier, later)).groupBy("map_id", "player_id")
            .agg(of_run(earlier, "record_time", "old_time"), of_run(later, "record_time", "new_time"),
                 of_run(earlier, "points", "old_points"), of_run(later, "points", "new_points"))
            .where(~F.equal_null("old_time", "new_time") | ~F.equal_null("old_points", "new_points")))
