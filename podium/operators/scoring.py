"""Points per record: ranks on whole seconds within each map.

With ``n`` rows on a map and ``ahead`` of them in a strictly earlier whole
second, a row scores ``max(min(n, 3) - ahead, 0)``.

Nothing here sorts a map's records inside one task. Records are first counted
per (map, second) -- a partial aggregate, so even a map holding a third of all
records leaves each task as at most one row per distinct second -- and the
running counts are taken over that small table before being joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.functions import floor_div

# The winner of a full field scores 3; the points ladder is 3, 2, 1, 0.
TOP_SCORE = 3
# Ranks compare times truncated to whole seconds.
BUCKET_MS = 1000


def second_counts(records: DataFrame, key: str = "map_id",
                  bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per (key, second): rows in that second, rows in earlier seconds, rows in the group."""
    per_second = (records.select(key, floor_div(F.col("record_time"), bucket_ms).alias("second"))
                  .groupBy(key, "second").agg(F.count(F.lit(1)).alias("in_second")))
    running = Window.partitionBy(key).orderBy("second")
    earlier = F.sum("in_second").over(
        running.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("in_second").over(Window.partitionBy(key))
    return per_second.select(key, "second", "in_second",
                             F.coalesce(earlier, F.lit(0)).alias("ahead"),
                             total.alias("n"))


def field_size_penalty(records: DataFrame, top_score: int = TOP_SCORE) -> DataFrame:
    """Entrants per map and the small-field penalty ``max(3 - n, 0)``."""
    return (records.groupBy("map_id").agg(F.count(F.lit(1)).alias("n"))
            .select("map_id", "n", F.greatest(F.lit(top_score) - F.col("n"), F.lit(0))
                    .cast("long").alias("penalty")))


def _with_seconds(records: DataFrame, bucket_ms: int) -> DataFrame:
    counts = second_counts(records, "map_id", bucket_ms).select("map_id", "second", "ahead", "n")
    keyed = records.withColumn("second", floor_div(F.col("record_time"), bucket_ms))
    return keyed.join(counts, ["map_id", "second"], "inner")


def rank_by_second(records: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Competition rank on whole seconds: 1 + rows of the map in an earlier second."""
    return (_with_seconds(records, bucket_ms)
            .select("map_id", "player_id", "campaign", "team", "record_time",
                    (F.col("ahead") + 1).alias("rank")))


def scoring_seconds(records: DataFrame, top_score: int = TOP_SCORE,
                    bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each map's seconds of its first ``top_score`` rows, one for each row.

    A row scores a point for each of them that it is not behind.
    """
    front = second_counts(records, "map_id", bucket_ms).where(F.col("ahead") < top_score)
    seconds = F.array_repeat("second", F.least(F.col("in_second"), F.lit(top_score)).cast("int"))
    return front.groupBy("map_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(seconds))), 1, top_score).alias("scoring"))


def points_of(time: str, scoring: str, bucket_ms: int = BUCKET_MS) -> F.Column:
    """The points of a time on a map with these :func:`scoring_seconds`."""
    second = floor_div(F.col(time), bucket_ms)
    return F.size(F.filter(scoring, lambda other: other >= second)).cast("long")


def map_points(records: DataFrame, top_score: int = TOP_SCORE,
               bucket_ms: int = BUCKET_MS, seconds: DataFrame | None = None) -> DataFrame:
    """Every record row with its points, counting every row of the map.

    Copies made by a repeated catalog listing or a player on two teams count
    towards the field size like any other row. ``seconds`` are the records'
    :func:`scoring_seconds`, if they are stored: Spark then knows that they are
    few, and need not send all records to meet them.
    """
    if seconds is None:
        seconds = scoring_seconds(records, top_score, bucket_ms)
    return (records.join(seconds, "map_id")
            .withColumn("points", points_of("record_time", "scoring", bucket_ms)).drop("scoring"))


def leaderboard_order(key: str = "map_id") -> list:
    """Exact leaderboard order inside a group, total over distinct rows."""
    return [F.col(key).asc_nulls_last(), F.col("record_time").asc_nulls_last(),
            F.col("player_id").asc_nulls_last(), F.col("source").asc_nulls_last(),
            F.col("campaign_pos").asc_nulls_last(), F.col("map_pos").asc_nulls_last(),
            F.col("username").asc_nulls_last(), F.col("team").asc_nulls_last()]


def sort_leaderboard(scored: DataFrame) -> DataFrame:
    """Each row's 1-based place on its map in exact leaderboard order.

    The place is the number of the map's rows in earlier seconds plus the row's
    place in its second. The first part is a running count over the few seconds
    of a map; only the rows of one second are ordered together in one task.
    """
    within = Window.partitionBy("map_id", "second").orderBy(*leaderboard_order()[1:])
    placed = (_with_seconds(scored, BUCKET_MS)
              .withColumn("position", F.col("ahead") + F.row_number().over(within)))
    return placed.select("map_id", "player_id", "username", "campaign", "record_time",
                         "points", F.col("position").cast("long"))
