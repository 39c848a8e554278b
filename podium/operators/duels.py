"""Which team beats which on the maps that both raced.

A duel compares two records of a map, so a busy map has far too many to list. They are counted
instead: for every second in which a rival has records, how many records of the team lie
before, in and after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import floor_div
from podium.operators.scoring import BUCKET_MS

RESULTS = ("wins", "draws", "losses")


def team_entries(records: DataFrame, players: DataFrame) -> DataFrame:
    """Each record once for every team of its player: map_id, account_id, second, team and whether there are more."""
    teams = (players.where("team is not null").groupBy(F.col("player_id").alias("account_id"))
             .agg(F.collect_set("team").alias("teams"))
             .select("account_id", F.explode("teams").alias("team"), (F.size("teams") > 1).alias("shared")))
    return (records.select("map_id", "account_id", floor_div(F.col("record_time"), BUCKET_MS).alias("second"))
            .join(teams, "account_id"))


def _map_duels(entries: DataFrame) -> DataFrame:
    """Wins, draws and losses of every two teams on every map."""
    counts = entries.groupBy("map_id", "second", "team").agg(F.count(F.lit(1)).alias("level"))
    # Every team of a map in every second of the map: both are few, however many records it has.
    raced = (counts.select("map_id", "second").distinct()
             .join(counts.select("map_id", "team").distinct(), "map_id")
             .join(counts, ["map_id", "second", "team"], "left").fillna(0, ["level"]))
    team = Window.partitionBy("map_id", "team")
    so_far = team.orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (raced.withColumn("reached", F.sum("level").over(so_far))
              .withColumn("after", F.sum("level").over(team) - F.col("reached"))
              .withColumn("before", F.col("reached") - F.col("level")))
    rivals = counts.select("map_id", "second", F.col("team").alias("rival"), F.col("level").alias("rivals"))
    duels = placed.join(rivals, ["map_id", "second"]).where("team <> rival").select(
        "map_id", "team", "rival", *[(F.col(side) * F.col("rivals")).alias(result)
                                     for side, result in zip(("before", "level", "after"), RESULTS)])
    # A player of both teams was counted as a draw against themselves.
    own = entries.where("shared").select("map_id", "account_id", "team")
    both = (own.join(own.withColumnRenamed("team", "rival"), ["map_id", "account_id"]).where("team <> rival")
            .selectExpr("map_id", "team", "rival", "0L as wins", "-1L as draws", "0L as losses"))
    return duels.union(both).groupBy("map_id", "team", "rival").agg(*[F.sum(name).alias(name) for name in RESULTS])


def team_duels(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Duels of every two teams in every campaign, as ``team`` saw them.

    ``entries`` comes from :func:`team_entries` and is read several times. A duel is a record of
    each team on one map, by different players; the earlier whole second wins, as in scoring.
    ``maps`` counts the maps with duels. Each pair of teams appears in both directions.
    """
    listed = catalog.select("campaign", "map_id").distinct()
    return (_map_duels(entries).where("wins + draws + losses > 0").join(listed, "map_id")
            .groupBy("campaign", "team", "rival")
            .agg(F.count(F.lit(1)).alias("maps"), *[F.sum(name).alias(name) for name in RESULTS]))
