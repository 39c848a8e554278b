"""The map catalog: official campaigns, the training campaign and favorites.

Catalog order is the triple ``(source, campaign_pos, map_pos)``: official
campaigns (source 0) in listing order, then the training campaign (source 1),
then favorite maps (source 2) in listing order. It is unique per row and
stands in for the row order the league relies on when it caps the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import playlist_uids_in_order

# The club campaign that holds the training maps, and its catalog label.
TRAINING_CAMPAIGN_ID = 3918
TRAINING_LABEL = "Training"
FAVORITES_LABEL = "Favorites"
OFFICIAL, TRAINING, FAVORITE = 0, 1, 2
# Page limits of the listing requests: official campaigns, club campaign
# search results and favorite maps.
OFFICIAL_PAGE = 50
CLUB_PAGE = 10
FAVORITES_PAGE = 1000
# Maps kept before records are fetched.
MAX_MAPS = 1000

CATALOG_COLUMNS = ["campaign", "map_name", "map_id", "map_uid", "source",
                   "campaign_pos", "map_pos"]
CATALOG_ORDER = ["source", "campaign_pos", "map_pos"]


def pick_training(club_campaigns: DataFrame, campaign_id: int = TRAINING_CAMPAIGN_ID,
                  label: str = TRAINING_LABEL) -> DataFrame:
    """The training campaign, relabelled, from a club campaign search result.

    Taken from the matching row with the smallest ``result_pos``; no row when
    nothing matches. ``entries`` keeps the playlist sorted by position.
    """
    first = (club_campaigns.where(F.col("campaign_id") == F.lit(campaign_id))
             .groupBy("campaign_id")
             .agg(F.min_by("campaign", "result_pos").alias("campaign")))
    return first.select(
        "campaign_id",
        F.lit(label).alias("name"),
        playlist_uids_in_order(F.col("campaign.playlist")).alias("map_uids"),
        F.array_sort("campaign.playlist").alias("entries"))


def union_training(official_campaigns: DataFrame, training: DataFrame) -> DataFrame:
    """Official campaigns in listing order, then the training campaign."""
    official = official_campaigns.select(
        F.lit(OFFICIAL).alias("source"),
        F.col("list_pos").cast("long").alias("campaign_pos"),
        "name",
        playlist_uids_in_order(F.col("playlist")).alias("map_uids"),
        F.array_sort("playlist").alias("entries"))
    extra = training.select(
        F.lit(TRAINING).alias("source"),
        F.lit(0).cast("long").alias("campaign_pos"),
        "name", "map_uids", "entries")
    return official.unionByName(extra)


def playlist_uids(campaigns: DataFrame) -> DataFrame:
    """One row per playlist entry: its campaign, position and map uid."""
    return (campaigns.select("source", "campaign_pos", F.col("name").alias("campaign"),
                             F.explode("entries").alias("e"))
            .select("source", "campaign_pos", "campaign",
                    F.col("e.position").cast("long").alias("map_pos"),
                    F.col("e.mapUid").alias("map_uid")))


def join_playlist_maps(entries: DataFrame, map_info: DataFrame) -> DataFrame:
    """Resolve playlist entries to map ids and names; unknown uids drop out.

    Identical repeated metadata rows count once.
    """
    info = map_info.select(F.col("uid").alias("map_uid"), F.col("mapId").alias("map_id"),
                           F.col("name").alias("map_name")).distinct()
    return entries.join(info, "map_uid", "inner").select(*CATALOG_COLUMNS)


def official_maps(official_campaigns: DataFrame, club_campaigns: DataFrame,
                  map_info: DataFrame) -> DataFrame:
    """Catalog rows of the official campaigns and the training campaign."""
    campaigns = union_training(official_campaigns, pick_training(club_campaigns))
    return join_playlist_maps(playlist_uids(campaigns), map_info)


def join_favorite_authors(favorites: DataFrame, players: DataFrame) -> DataFrame:
    """Favorite maps whose author is a league player; no player column survives.

    A semi join: a map appears once however many player rows match it.
    """
    authors = players.select(F.col("player_id").alias("author"))
    return (favorites.join(authors, "author", "left_semi")
            .select("list_pos", "name", "mapId", "uid"))


def favorite_maps(favorites: DataFrame, players: DataFrame) -> DataFrame:
    """Catalog rows of favorite maps made by league players."""
    kept = join_favorite_authors(favorites, players)
    return kept.select(
        F.lit(FAVORITES_LABEL).alias("campaign"),
        F.col("name").alias("map_name"),
        F.col("mapId").alias("map_id"),
        F.col("uid").alias("map_uid"),
        F.lit(FAVORITE).alias("source"),
        F.lit(0).cast("long").alias("campaign_pos"),
        F.col("list_pos").cast("long").alias("map_pos"))


def map_catalog(official: DataFrame, favorites: DataFrame | None) -> DataFrame:
    """Official and training rows followed by favorite rows; nothing is deduplicated."""
    catalog = official.select(*CATALOG_COLUMNS)
    if favorites is not None:
        catalog = catalog.unionByName(favorites.select(*CATALOG_COLUMNS))
    return catalog


def cap_catalog(catalog: DataFrame, max_maps: int) -> DataFrame:
    """The first ``max_maps`` catalog rows in catalog order.

    A bounded top-k: each task keeps its own first ``max_maps`` rows before
    they are merged, so only ``max_maps`` rows per task cross the network.
    """
    return catalog.orderBy(*CATALOG_ORDER).limit(max_maps)


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Map names carried by two or more catalog rows, compared exactly."""
    return (catalog.groupBy("map_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("map_id").alias("n_maps"),
                 F.count_distinct("campaign").alias("n_campaigns"))
            .where(F.col("n_rows") >= 2))


def map_names(map_info: DataFrame, favorites: DataFrame) -> DataFrame:
    """Distinct map names of the metadata and the favorites."""
    return (map_info.select(F.col("name").alias("map_name"))
            .unionByName(favorites.select(F.col("name").alias("map_name")))
            .distinct())


def catalog_campaigns(catalog: DataFrame) -> DataFrame:
    """Distinct campaigns of the catalog."""
    return catalog.select("campaign").distinct()
