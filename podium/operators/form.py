"""How team standings moved: every team's points at the end of each week of a campaign.

Scoring the league anew for each week would read all records once a week. Instead a record
row is followed through time: it stays in one second of its map from some week until another,
and a second of a map is worth the same points over some stretch of weeks. Where the two
overlap, the row's player gains points when the overlap begins and loses them when it ends.
The sum of these changes up to a week is the standing at its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import floor_div, parse_iso_timestamp
from podium.operators.records import precedence, short_id, usable_records
from podium.operators.scoring import BUCKET_MS, TOP_SCORE
from podium.operators.standings import rostered_players


def _map_numbers(catalog: DataFrame, maps: DataFrame | None) -> DataFrame:
    """The given numbers of the catalog's maps, or else their ids in place of numbers."""
    return catalog.select("map_id", F.col("map_id").alias("map_number")).distinct() if maps is None else maps


def weekly_seconds(record_feed: DataFrame, players: DataFrame, catalog: DataFrame,
                   maps: DataFrame | None = None) -> DataFrame:
    """The whole second of each league player's current record, for every week with a landed row.

    A row takes effect when it was set, or when it was fetched if that is unknown. Weeks start
    on Monday, 00:00 UTC. Returns map_number, since and until (the week of the record's next row,
    or null), second and teams, those that the player scores for. ``maps`` are the catalog's
    stored :func:`~podium.operators.records.numbered_maps`; numbers make the rows shorter.

    The rows of an account are brought together once, and everything is worked out there.
    """
    effect = F.coalesce(parse_iso_timestamp(F.col("set_at_text")), F.col("fetched_at"))
    best = (usable_records(record_feed).join(_map_numbers(catalog, maps), "map_id")
            .select("map_number", short_id("account_id").alias("account"), "record_time", "fetched_at",
                    F.to_date(F.date_trunc("week", effect)).alias("since"))
            .where(F.col("since").isNotNull()).repartition("account")
            .groupBy("map_number", "account", "since").agg(F.min(precedence(medal=False, text=False)).alias("best")))
    by_week = Window.partitionBy("map_number", "account").orderBy("since")
    seconds = best.select("map_number", "account", "since", F.lead("since").over(by_week).alias("until"),
                          floor_div(F.min("best").over(by_week)["time"], BUCKET_MS).alias("second"))
    teams = (rostered_players(players).where("username <> ''").groupBy("username")
             .agg(F.array_sort(F.collect_list("team")).alias("teams")))
    people = (players.select("username", short_id("player_id").alias("account")).join(teams, "username", "left")
              .select("account", F.coalesce("teams", F.array().cast("array<string>")).alias("teams")))
    return seconds.join(people, "account").drop("account")


def _changes(rows: DataFrame, value: str, *keys: str) -> DataFrame:
    """``value`` added in week ``since`` and taken back in week ``until``, summed by keys and week."""
    added = rows.select(*keys, F.col("since").alias("week_start"), F.col(value).alias("change"))
    ended = rows.where(F.col("until").isNotNull()).select(
        *keys, F.col("until").alias("week_start"), (-F.col(value)).alias("change"))
    return added.union(ended).groupBy(*keys, "week_start").agg(F.sum("change").alias("change"))


def _stretches(rows: DataFrame, value: str, *keys: str) -> DataFrame:
    """Weeks in which ``value`` stays the same, as since (included) and until (excluded, or null)."""
    by_week = Window.partitionBy(*keys).orderBy("week_start")
    return (rows.withColumn("previous", F.lag(value).over(by_week))
            .where(~F.equal_null("previous", value))
            .select(*keys, value, F.col("week_start").alias("since"),
                    F.lead("week_start").over(by_week).alias("until")))


def second_points(weekly: DataFrame, catalog: DataFrame, maps: DataFrame | None = None,
                  top_score: int = TOP_SCORE) -> DataFrame:
    """What each second of a map is worth, over which weeks: worth_since (included) and worth_until.

    One row is made per map, second and week of change. They are many more than the changes they
    are made from, so a map's changes are brought together first and no row is sent after that.
    """
    # As in the standings, a record counts once per catalog listing and team of its player.
    listed = catalog.join(_map_numbers(catalog, maps), "map_id").groupBy("map_number").agg(F.count("*").alias("listed"))
    # The number of partitions is given, as Spark would merge those that are small before they grow.
    partitions = int(weekly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (_changes(weekly.withColumn("one", F.lit(1)), "one", "map_number", "second").join(listed, "map_number")
              .withColumn("change", F.col("change") * F.col("listed")).repartition(partitions, "map_number"))
    weeks = F.collect_set("week_start").over(Window.partitionBy("map_number"))
    frame = (counts.withColumn("weeks", weeks).groupBy("map_number", "second")
             .agg(F.first("weeks").alias("weeks"),
                  F.map_from_entries(F.collect_list(F.struct("week_start", "change"))).alias("changes"))
             .select("map_number", "second", "changes", F.explode("weeks").alias("week_start"))
             .select("map_number", "second", "week_start", F.col("changes")[F.col("week_start")].alias("change")))
    so_far = Window.partitionBy("map_number", "second").orderBy("week_start")
    field = Window.partitionBy("map_number", "week_start")
    faster = field.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    points = F.greatest(F.least(F.sum("rows").over(field), F.lit(top_score))
                        - F.coalesce(F.sum("rows").over(faster), F.lit(0)), F.lit(0))
    worth = (frame.withColumn("rows", F.sum(F.coalesce("change", F.lit(0))).over(so_far))
             .withColumn("points", points))
    return (_stretches(worth, "points", "map_number", "second").where("points > 0")
            .withColumnsRenamed({"since": "worth_since", "until": "worth_until"}))


def team_form(weekly: DataFrame, players: DataFrame, catalog: DataFrame, maps: DataFrame | None = None,
              worth: DataFrame | None = None, top_score: int = TOP_SCORE) -> DataFrame:
    """Each team's points at the end of every week of a campaign, and their change.

    ``weekly`` comes from :func:`weekly_seconds`, with the same ``maps``. ``worth`` are its
    :func:`second_points`, if they are stored. A campaign's weeks are those in which a league
    player's row took effect on one of its maps. Every team with a player is listed, zero points
    included; points fall when others improve.
    """
    if worth is None:
        worth = second_points(weekly, catalog, maps, top_score)
    listings = catalog.join(_map_numbers(catalog, maps), "map_id").select("map_number", "campaign")
    overlap = ((F.col("until").isNull() | (F.col("worth_since") < F.col("until")))
               & (F.col("worth_until").isNull() | (F.col("since") < F.col("worth_until"))))
    gains = (weekly.where(F.size("teams") > 0).join(worth, ["map_number", "second"]).where(overlap)
             .select("map_number", "points", F.explode("teams").alias("team"),
                     F.greatest("since", "worth_since").alias("since"), F.least("until", "worth_until").alias("until")))
    by_team = (_changes(gains, "points", "map_number", "team").join(listings, "map_number")
               .groupBy("campaign", "team", "week_start").agg(F.sum("change").alias("change")))

    weeks = (weekly.select("map_number", F.col("since").alias("week_start")).distinct().join(listings, "map_number")
             .select("campaign", "week_start").distinct())
    so_far = Window.partitionBy("campaign", "team").orderBy("week_start")
    return (weeks.crossJoin(rostered_players(players).select("team").distinct())
            .join(by_team, ["campaign", "team", "week_start"], "left")
            .withColumn("change", F.coalesce("change", F.lit(0)).cast("long"))
            .select("campaign", "week_start", "team", F.sum("change").over(so_far).cast("long").alias("points"),
                    "change"))
