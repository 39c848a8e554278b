"""League reports: field sizes, quantiles, distinct players and level splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the time quantiles: ranks are off by at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Field-size classes of the catalog summary.
FIELD_CLASSES = ("0", "1", "2", "3+")


def record_count(scored: DataFrame) -> DataFrame:
    """The number of scored rows, copies included."""
    return scored.agg(F.count(F.lit(1)).alias("records"))


def team_points_by_level(scored: DataFrame) -> DataFrame:
    """Team points and rows per (campaign, team, map_level)."""
    return (scored.where(F.col("team").isNotNull())
            .groupBy("campaign", "team", "map_level")
            .agg(F.sum("points").cast("long").alias("points"),
                 F.count(F.lit(1)).alias("records")))


def approx_time_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact record count and approximate 10th, 50th, 90th percentile time per map.

    The quantile sketch is merged from per-task partial sketches, so a map
    holding a large share of all records costs no more than any other.
    """
    q = F.percentile_approx("record_time", [0.1, 0.5, 0.9], accuracy)
    return (current.groupBy("map_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("map_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_players_per_campaign(records: DataFrame) -> DataFrame:
    """Distinct players per campaign, counted exactly at every size.

    Rows collapse to one per (campaign, player) inside each task before anything moves, and
    the pairs are spread by both columns, so a campaign that holds most records is no hot key.
    """
    return (records.where(F.col("player_id").isNotNull())
            .groupBy("campaign", "player_id").agg(F.lit(1).alias("one"))
            .groupBy("campaign").agg(F.count("one").alias("players")))


def field_size_summary(catalog: DataFrame, restricted: DataFrame) -> DataFrame:
    """Catalog maps and their records by field size class: '0', '1', '2', '3+'."""
    maps = catalog.select("map_id").distinct()
    counts = restricted.groupBy("map_id").agg(F.count(F.lit(1)).alias("n"))
    sized = maps.join(counts, "map_id", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    field = F.when(F.col("n") >= 3, "3+").otherwise(F.col("n").cast("string"))
    summary = (sized.groupBy(field.alias("field"))
               .agg(F.count(F.lit(1)).alias("maps"), F.sum("n").cast("long").alias("records")))
    classes = summary.sparkSession.createDataFrame([(c,) for c in FIELD_CLASSES], "field string")
    return (classes.join(summary, "field", "left")
            .select("field", F.coalesce("maps", F.lit(0)).cast("long").alias("maps"),
                    F.coalesce("records", F.lit(0)).cast("long").alias("records")))
