"""How the league's best time on each map fell.

The best time before a row is a running minimum over its map's whole past. It is taken in two
steps, so that a busy map is shared by all tasks: over each map's daily minima first, which
shows on which days the best time fell at all, then within those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import parse_iso_timestamp
from podium.operators.records import usable_records


def league_attempts(record_feed: DataFrame, players: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fastest time set on a catalog map at each instant, by a league player.

    Every landed row with a readable time of setting counts, not only current records. Of equal
    times the smallest player_id has it. Returns map_id, set_at, record_time and player_id.
    """
    fastest = F.min(F.struct("record_time", F.col("account_id").alias("player_id"))).alias("fastest")
    return (usable_records(record_feed)
            .withColumn("set_at", parse_iso_timestamp(F.col("set_at_text"))).where("set_at is not null")
            .join(players.select(F.col("player_id").alias("account_id")), "account_id", "left_semi")
            .join(catalog.select("map_id"), "map_id", "left_semi")
            .groupBy("map_id", "set_at").agg(fastest).select("map_id", "set_at", "fastest.*"))


def record_history(attempts: DataFrame) -> DataFrame:
    """Every league record: a time faster than all set on its map before, or its first.

    ``attempts`` comes from :func:`league_attempts` and is read twice. Returns map_id, set_at,
    player_id, record_time, improvement on the record before (null for the first) and
    held_until, when the next one was set (null while it stands).
    """
    dated = attempts.withColumn("day", F.to_date("set_at"))
    earlier_days = Window.partitionBy("map_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    falls = (dated.groupBy("map_id", "day").agg(F.min("record_time").alias("fastest"))
             .withColumn("to_beat", F.min("fastest").over(earlier_days))
             .where("to_beat is null or fastest < to_beat").drop("fastest"))
    earlier_times = (Window.partitionBy("map_id", "day").orderBy("set_at")
                     .rowsBetween(Window.unboundedPreceding, -1))
    records = (dated.join(falls, ["map_id", "day"]).where("to_beat is null or record_time < to_beat")
               .withColumn("so_far", F.min("record_time").over(earlier_times))
               .where("so_far is null or record_time < so_far"))
    # Only records are left here, which a map has few of.
    in_order = Window.partitionBy("map_id").orderBy("set_at")
    return records.select("map_id", "set_at", "player_id", "record_time",
                          (F.lag("record_time").over(in_order) - F.col("record_time")).alias("improvement"),
                          F.lead("set_at").over(in_order).alias("held_until"))
