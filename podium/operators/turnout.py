"""How well each official campaign drew the league.

Whether a player was active while a campaign ran is a question of time only. Days that lie
fully within a campaign are matched by date, whatever happened on them; single instants are
compared only on the days on which it began or ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import parse_iso_timestamp
from podium.operators.records import usable_records


def appearances(record_feed: DataFrame, player_ids: DataFrame) -> DataFrame:
    """When and where league players set a time, as distinct player_id, map_id and set_at.

    Every landed row with a readable time of setting counts, not only current records.
    """
    return (usable_records(record_feed)
            .select(F.col("account_id").alias("player_id"), "map_id",
                    parse_iso_timestamp(F.col("set_at_text")).alias("set_at"))
            .where("set_at is not null").join(player_ids, "player_id", "left_semi").distinct())


def _active_players(seen: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Players who set any time while a campaign ran: campaign_id and active_players."""
    dated = seen.withColumn("day", F.to_date("set_at"))
    # Days without any player need no row, however long a campaign runs.
    span = dated.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first = F.greatest(F.to_date("start_at"), F.lit(span["first"]).cast("date"))
    last = F.least(F.to_date("end_at"), F.lit(span["last"]).cast("date"))
    days = (campaigns.where(F.lit(span["first"] is not None) & (F.col("start_at") < F.col("end_at")) & (first <= last))
            .select("campaign_id", "start_at", "end_at", F.explode(F.sequence(first, last)).alias("day"))
            .withColumn("whole", (F.col("day").cast("timestamp") >= F.col("start_at"))
                        & (F.date_add("day", 1).cast("timestamp") <= F.col("end_at"))))
    whole = (dated.select("player_id", "day").distinct()
             .join(days.where("whole").select("campaign_id", "day"), "day"))
    begun_or_ended = (dated.select("player_id", "set_at", "day").join(days.where("not whole"), "day")
                      .where("set_at >= start_at and set_at < end_at"))
    return (whole.select("campaign_id", "player_id").union(begun_or_ended.select("campaign_id", "player_id"))
            .distinct().groupBy("campaign_id").agg(F.count(F.lit(1)).alias("active_players")))


def campaign_turnout(seen: DataFrame, official_campaigns: DataFrame, map_info: DataFrame) -> DataFrame:
    """Active players, entrants and late entrants of every official campaign.

    ``seen`` comes from :func:`appearances` and is read several times. A campaign runs from
    start_at until just before end_at. Active players set a time on any map meanwhile, entrants
    on one of the campaign's maps; late entrants came to its maps only once it was over.
    """
    campaigns = official_campaigns.select("campaign_id", F.col("name").alias("campaign"), "start_at", "end_at")
    maps = (official_campaigns.select("campaign_id", "start_at", "end_at", F.explode("playlist.mapUid").alias("uid"))
            .join(map_info.select("uid", F.col("mapId").alias("map_id")), "uid").drop("uid").distinct())
    # Times set before the start say nothing, so who has no time in the campaign's days came late.
    entered = (seen.join(maps, "map_id").where("set_at >= start_at or set_at >= end_at")
               .groupBy("campaign_id", "player_id")
               .agg(F.bool_or(F.expr("set_at >= start_at and set_at < end_at")).alias("in_time"))
               .groupBy("campaign_id").agg(F.count_if("in_time").alias("entrants"),
                                           F.count_if(~F.col("in_time")).alias("late_entrants")))
    return (campaigns.join(_active_players(seen, campaigns), "campaign_id", "left")
            .join(entered, "campaign_id", "left")
            .select("campaign_id", "campaign", *[F.coalesce(name, F.lit(0).cast("long")).alias(name)
                                                 for name in ("active_players", "entrants", "late_entrants")]))
