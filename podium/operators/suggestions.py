"""Maps that a player has not raced yet and should earn points on.

Players of nearly equal pace can expect the same points on most maps, so these maps are put in
order once for each narrow step of pace, by the most points that anybody in the step can expect. A
player reads that order from the top, only until enough maps are passed whose points are the same
all over the step: as many as they have raced, and those to suggest. No later map can be better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import floor_div
from podium.operators.pace import Paces
from podium.operators.scoring import BUCKET_MS, TOP_SCORE
from podium.sources.store import store

# A step of pace is about one percent.
STEPS = 100
# A page of a step's order holds this many maps of settled points, and the unsettled ones between them.
PAGE = 8


def _expected_points(time: Column) -> Column:
    """Points for one more record of a map, at a time in milliseconds."""
    second = F.floor(time / BUCKET_MS)
    ahead = F.size(F.filter("fastest", lambda other: other < second))
    return F.greatest(F.least(F.col("records") + 1, F.lit(TOP_SCORE)) - ahead, F.lit(0)).cast("long")


def next_maps(records: DataFrame, paces: Paces, folder: str, most: int = 5) -> DataFrame:
    """Each player's ``most`` unraced maps with the most expected points.

    ``records`` has one row per map_id and account_id, and ``paces`` comes from
    :func:`podium.operators.pace.fit_paces` of the same rows. The expected time is the map's
    typical time times the player's pace. Of equal points the map with fewer records comes first,
    then the smaller map_id; maps without expected points are left out. ``folder`` is a fresh one.
    """
    by_second = Window.partitionBy("map_id").orderBy("second")
    # No more records than points can be ahead of one that still earns any.
    fastest = (records.where("record_time > 0")
               .select("map_id", floor_div(F.col("record_time"), BUCKET_MS).alias("second"))
               .withColumn("number", F.row_number().over(by_second)).where(F.col("number") <= TOP_SCORE)
               .groupBy("map_id").agg(F.collect_list("second").alias("fastest")))
    maps = store(paces.typical_times().join(fastest, "map_id").withColumn("map", F.monotonically_increasing_id()),
                 f"{folder}/maps")
    players = paces.players.withColumn("step", F.floor(F.log("pace") * STEPS))
    span = players.agg(F.min("step").alias("first"), F.max("step").alias("last")).first()
    steps = F.sequence(F.lit(span["first"]).cast("long"), F.lit(span["last"]).cast("long"))

    in_order = Window.partitionBy("step").orderBy(F.desc("points"), "records", "map_id")
    settled = F.col("points") == _expected_points(F.col("typical_time") * F.exp((F.col("step") + 1) / STEPS))
    passed = F.sum(settled.cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # No page past the one that the step's busiest player reaches is needed.
    last_page = F.floor((F.col("records") + most - 1) / PAGE)
    reached = players.groupBy("step").agg(F.max(last_page).alias("last_page"))
    offers = store(maps.withColumn("step", F.explode(steps)).join(reached, "step")
                   .withColumn("points", _expected_points(F.col("typical_time") * F.exp(F.col("step") / STEPS)))
                   .where("points > 0")
                   .withColumn("page", F.floor(F.coalesce(passed, F.lit(0)) / PAGE)).where("page <= last_page")
                   .select("step", "page", "map", "map_id", "records", "typical_time", "fastest"), f"{folder}/offers")
    raced = (paces.times.join(maps.select("map_id", "map"), "map_id")
             .groupBy("player_id").agg(F.collect_list("map").alias("raced")))
    reading = players.join(raced, "player_id").select(
        "player_id", "pace", "step", "raced", F.explode(F.sequence(F.lit(0).cast("long"), last_page)).alias("page"))
    best = Window.partitionBy("player_id").orderBy(F.desc("expected_points"), "records", "map_id")
    return (reading.join(offers, ["step", "page"]).where(~F.array_contains("raced", F.col("map")))
            .withColumn("expected_time", F.col("typical_time") * F.col("pace"))
            .withColumn("expected_points", _expected_points(F.col("expected_time"))).where("expected_points > 0")
            .select("player_id", "map_id", "records", "expected_time", "expected_points")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            .select("player_id", "place", "map_id", "expected_time", "expected_points"))
