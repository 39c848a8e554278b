"""Per-map summaries: winner, runner-up, winning gap, flags and the points list.

Stats group by map name by default, so maps that share a name merge in map id
order: the leading row may then not be the fastest and the gap can be
negative. ``key="map_id"`` gives the corrected, per-map form.

Scale: the leading two rows come from a row-number filter that Spark plans
with a partial per-task limit, so a hot map sends two rows per task through
the shuffle. The points list is rebuilt from run lengths -- inside one map
points never rise along the leaderboard -- so it too is assembled from a
pre-aggregated table of at most four rows per map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.operators.catalog import CATALOG_ORDER
from podium.operators.scoring import leaderboard_order

STATS_COLUMNS = ["map_name", "campaign", "username", "best_time", "record_medal",
                 "points", "second_user", "gap", "multi_user", "untied", "points_str"]
STRING_STATS = ["username", "second_user", "points_str"]


def leading_rows(scored: DataFrame, key: str = "map_name") -> DataFrame:
    """The first and second row of each group in leaderboard order, side by side."""
    w = Window.partitionBy(key).orderBy(*leaderboard_order())
    top = scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    row = F.struct("campaign", "username", "record_time", "record_medal", "points")
    return (top.groupBy(key)
            .agg(F.max(F.when(F.col("_rn") == 1, row)).alias("first"),
                 F.max(F.when(F.col("_rn") == 2, row)).alias("second")))


def points_runs(scored: DataFrame, key: str = "map_name") -> DataFrame:
    """Per group: the row count and the comma-joined points in leaderboard order."""
    runs = (scored.groupBy(key, "map_id", "points")
            .agg(F.count(F.lit(1)).alias("cnt")))
    run = F.struct(F.col("map_id"), (-F.col("points")).alias("neg_points"),
                   F.col("points").cast("string").alias("text"), F.col("cnt"))
    grouped = runs.groupBy(key).agg(F.array_sort(F.collect_list(run)).alias("runs"),
                                    F.sum("cnt").alias("n"))
    # Each run is "p,p,...,p": the value and a comma repeated, less the last comma.
    text = F.array_join(
        F.transform("runs", lambda r: F.regexp_replace(
            F.repeat(F.concat(r["text"], F.lit(",")), r["cnt"].cast("int")), ",$", "")),
        ",")
    return grouped.select(key, F.col("n"), text.alias("points_str"))


def map_best_record(scored: DataFrame, key: str = "map_name") -> DataFrame:
    """Each group's leading row: campaign, player, time, medal and points."""
    lead = leading_rows(scored, key)
    return lead.select(key, "first.campaign", "first.username",
                       F.col("first.record_time").alias("best_time"),
                       "first.record_medal", "first.points")


def map_runner_up(scored: DataFrame, key: str = "map_name") -> DataFrame:
    """Runner-up, winning gap, field flag and whether the lead is untied."""
    lead = leading_rows(scored, key)
    return lead.select(key, *_runner_up_columns())


def _runner_up_columns() -> list:
    second = F.col("second")
    return [
        second.isNotNull().alias("multi_user"),
        F.coalesce(F.col("second.username"), F.lit("")).alias("second_user"),
        (F.col("second.record_time") - F.col("first.record_time")).alias("gap"),
        (F.coalesce(F.col("second.points"), F.lit(0)) < F.col("first.points")).alias("untied"),
    ]


def map_points_str(scored: DataFrame, key: str = "map_name") -> DataFrame:
    """Each group's points in leaderboard order as comma-joined text."""
    return points_runs(scored, key).select(key, "points_str")


def group_stats(scored: DataFrame, key: str = "map_name") -> DataFrame:
    """One summary row per group, before it is matched to the catalog."""
    lead = leading_rows(scored, key)
    runs = points_runs(scored, key)
    return (lead.join(runs, key, "inner")
            .select(key, F.col("first.campaign").alias("campaign"),
                    F.col("first.username").alias("username"),
                    F.col("first.record_time").alias("best_time"),
                    F.col("first.record_medal").alias("record_medal"),
                    F.col("first.points").alias("points"),
                    *_runner_up_columns(), "points_str"))


def _blank_strings(df: DataFrame) -> DataFrame:
    return df.na.fill("", subset=STRING_STATS)


def map_stats(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """One summary row per catalog row, matched on (map_name, campaign).

    A catalog row whose name and campaign carry no stats row -- unplayed, or
    merged into another campaign's stats -- gets empty strings and null
    numbers and flags.
    """
    stats = group_stats(scored, "map_name")
    rows = catalog.select("map_name", "campaign", *CATALOG_ORDER)
    joined = rows.join(stats, ["map_name", "campaign"], "left")
    return _blank_strings(joined.select(*STATS_COLUMNS, *CATALOG_ORDER))


def map_stats_by_id(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map summary keyed by map id; each catalog row keeps its own name and campaign."""
    stats = group_stats(scored, "map_id").drop("campaign")
    rows = catalog.select("map_id", "map_name", "campaign", *CATALOG_ORDER)
    joined = rows.join(stats, "map_id", "left")
    return _blank_strings(joined.select("map_id", *STATS_COLUMNS, *CATALOG_ORDER))
