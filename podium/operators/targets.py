"""The time that would earn a player more points on a map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.scoring import BUCKET_MS, TOP_SCORE, second_counts


def points_in_reach(scored: DataFrame, top_score: int = TOP_SCORE, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """For each player and map with more points to earn, the slowest time that earns more.

    A record with ``p`` points on a map that allows ``m`` gains once fewer than ``m - p`` rows
    are in an earlier second, so its target is the second of the row at that place. This row is
    always another player's and among the map's first ``top_score`` rows, so a map comes down to
    the few seconds that hold those. A player's copies, from a map listed twice or a second
    team, share the time and give one row. Returns map_id, player_id, record_time, points,
    target_time and target_points.
    """
    front = (second_counts(scored, bucket_ms=bucket_ms).where(F.col("ahead") < top_score)
             .groupBy("map_id").agg(F.least(F.max("n"), F.lit(top_score)).alias("most"),
                                    F.collect_list(F.struct("ahead", "second")).alias("seconds")))
    target = F.array_max(F.filter("seconds", lambda s: s["ahead"] < F.col("most") - F.col("points")))
    return (scored.select("map_id", "player_id", "record_time", "points").join(front, "map_id")
            .where(F.col("points") < F.col("most")).withColumn("target", target)
            .select("map_id", "player_id", "record_time", "points",
                    ((F.col("target.second") + 1) * bucket_ms - 1).alias("target_time"),
                    (F.col("most") - F.col("target.ahead")).cast("long").alias("target_points"))
            .distinct())
