"""One pace for every player, although they raced different maps.

A record's time is taken as the map's typical time times the player's pace. In logarithms this
is a least-squares problem with one unknown per map and player, spread over all records. The
maps' unknowns follow from the players', so only the players' are searched, by conjugate
gradients: each round sends the players' values to the maps and the maps' means back. The rounds
need no times, only who raced which maps. That is kept as short lists of map numbers, so a round
moves a few bytes per record. No map ever has all its records in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.sources.store import store

#: The largest error of a logarithm of a pace, half of 0.01 %.
TOLERANCE = 5e-5
MOST_ROUNDS = 500
#: A player's maps are listed in several rows when the league has more maps than this.
LIST_LENGTH = 50_000


@dataclass(frozen=True)
class Paces:
    """``players``: player_id, records, pace. ``times``: map_id, player_id, log_time of each record."""

    players: DataFrame
    times: DataFrame

    def typical_times(self) -> DataFrame:
        """Each map's typical time in milliseconds and its number of records: map_id, records, typical_time."""
        return (self.times.join(self.players.select("player_id", "pace"), "player_id").groupBy("map_id")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.exp(F.avg(F.col("log_time") - F.log("pace"))).alias("typical_time")))


def fit_paces(records: DataFrame, folder: str, tolerance: float = TOLERANCE) -> Paces:
    """The pace of every player with a time above 0; below 1 is faster than the field.

    Typical times and paces minimize the squared differences between the logarithms of the
    times and of their products, plus the squared logarithms of the paces; the latter draw
    players with few records toward 1. ``records`` holds one row per map_id and account_id.
    Every round is stored in ``folder``, a fresh one. No logarithm of a pace is off by more
    than ``tolerance``.
    """
    times = store(records.where("record_time > 0").select(
        "map_id", F.col("account_id").alias("player_id"), F.log("record_time").alias("log_time")), f"{folder}/times")

    maps = store(times.groupBy("map_id").agg(F.avg("log_time").alias("mean"))
                 .withColumn("map", F.monotonically_increasing_id()), f"{folder}/maps")
    lists = F.lit(maps.count() // LIST_LENGTH + 1)
    # The remainder is what the paces found so far leave unexplained, seen from each player.
    raced = store(times.join(maps, "map_id").groupBy("player_id", F.pmod(F.xxhash64("map"), lists).alias("list"))
                  .agg(F.collect_list("map").alias("maps"), F.sum(F.col("log_time") - F.col("mean")).alias("remainder"))
                  .drop("list"), f"{folder}/raced")
    remainder, weight = F.col("remainder"), F.col("records") + 1
    state = store(raced.groupBy("player_id").agg(F.sum(F.size("maps")).alias("records"), F.sum("remainder").alias("remainder"))
                  .select("player_id", "records", F.lit(0.0).alias("log_pace"), "remainder",
                          (remainder / weight).alias("step")), f"{folder}/start")
    for number in range(MOST_ROUNDS):
        means = (raced.join(state.select("player_id", "step"), "player_id").select(F.explode("maps").alias("map"), "step")
                 .groupBy("map").agg(F.avg("step").alias("mean")))
        back = (raced.select("player_id", F.explode("maps").alias("map")).join(means, "map")
                .groupBy("player_id").agg(F.sum("mean").alias("from_maps")))
        moved = store(state.join(back, "player_id").withColumn(
            "effect", weight * F.col("step") - F.col("from_maps")).drop("from_maps"), f"{folder}/round-{number}")
        total = moved.agg(
            F.sum(F.col("step") * F.col("effect")).alias("curve"),
            F.sum(F.col("remainder") ** 2 / weight).alias("before"),
            F.sum(F.col("remainder") ** 2).alias("left")).first()
        # The remainder's length bounds the error of all logarithms together.
        if not total["left"] or total["left"] ** 0.5 <= tolerance:
            break
        length = total["before"] / total["curve"]
        remainder = F.col("remainder") - length * F.col("effect")
        after = moved.agg(F.sum(remainder ** 2 / weight)).first()[0]
        state = moved.select("player_id", "records", (F.col("log_pace") + length * F.col("step")).alias("log_pace"),
                             remainder.alias("remainder"),
                             (remainder / weight + after / total["before"] * F.col("step")).alias("step"))
    else:
        raise ArithmeticError(f"paces did not settle in {MOST_ROUNDS} rounds")
    return Paces(state.select("player_id", "records", F.exp("log_pace").alias("pace")), times)
