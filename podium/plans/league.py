"""One league run: players, catalog, scored records, map stats and standings.

Every step is a lazy Spark plan. Work happens when a table is stored; the
joined and the scored records are stored once each and read back, so the
record joins and the scoring run a single time per run and a lost executor
recomputes from a stored table, not from the raw feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import catalog as cat
from podium.operators.players import player_data, scan_player_ids
from podium.operators.records import current_with_players, project_records, upsert_league_records
from podium.operators.scoring import map_points, scoring_seconds
from podium.operators.standings import campaign_stats
from podium.operators.stats import map_stats
from podium.sources.store import load_or_build, sent_whole, store
from podium.sources.tables import LeagueInputs


@dataclass(frozen=True)
class LeagueOptions:
    """Which kinds of maps a run scores besides the official campaigns."""

    include_training: bool = True
    include_favorites: bool = True


@dataclass(frozen=True)
class LeagueTables:
    """The tables of one run. ``map_records`` keeps the catalog order columns."""

    player_data: DataFrame
    map_catalog: DataFrame
    map_records: DataFrame
    map_stats: DataFrame
    campaign_stats: DataFrame

    def published(self) -> dict[str, DataFrame]:
        """The four published tables in their published columns."""
        from podium.schemas import PUBLISHED
        return {
            "player_data": self.player_data.select(*PUBLISHED["player_data"].names),
            "map_records": self.map_records.select(*PUBLISHED["map_records"].names),
            "map_stats": self.map_stats.select(*PUBLISHED["map_stats"].names),
            "campaign_stats": self.campaign_stats.select(*PUBLISHED["campaign_stats"].names),
        }


def build_players(inputs: LeagueInputs) -> DataFrame:
    """The player table from the lookups and the roster."""
    return player_data(scan_player_ids(inputs.name_lookups), inputs.roster)


def build_official(inputs: LeagueInputs) -> DataFrame:
    """Catalog rows of all official campaigns and the training campaign."""
    return cat.official_maps(inputs.official_campaigns, inputs.club_campaigns, inputs.map_info)


def build_catalog(inputs: LeagueInputs, players: DataFrame, official: DataFrame | None = None,
                  options: LeagueOptions = LeagueOptions()) -> DataFrame:
    """Official, training and favorite maps in catalog order columns."""
    if official is None:
        official = build_official(inputs)
    if not options.include_training:
        official = official.where(F.col("source") != cat.TRAINING)
    favorites = (cat.favorite_maps(inputs.favorites, players)
                 if options.include_favorites else None)
    return cat.map_catalog(official, favorites)


def score(inputs: LeagueInputs, players: DataFrame, catalog: DataFrame,
          current: DataFrame | None = None) -> DataFrame:
    """Scored records of league players on catalog maps, with catalog order columns."""
    if current is None:
        current = upsert_league_records(inputs.record_feed, players, catalog)
    return map_points(project_records(current, catalog, players))


def league_tables(spark: SparkSession, inputs: LeagueInputs, store_dir: str,
                  options: LeagueOptions = LeagueOptions(), force: bool = False) -> LeagueTables:
    """Build and store the run's tables under ``store_dir``.

    The player table and the official catalog are reused from ``store_dir``
    when already stored there (``force`` rebuilds them). Both are stored whole:
    ``options`` only choose what this run reads of them. Favorites are always
    read fresh. The combined catalog, the current records, the scored records
    and both reports are written on every run.
    """
    base = store_dir.rstrip("/")
    players = load_or_build(spark, f"{base}/player_data", lambda: build_players(inputs), force)
    official = load_or_build(spark, f"{base}/official_maps",
                             lambda: build_official(inputs), force)
    catalog = sent_whole(store(build_catalog(inputs, players, official, options), f"{base}/map_catalog"))
    current = store(current_with_players(inputs.record_feed, players), f"{base}/current_records")
    # Scoring reads the joined records twice, so they are joined and stored once.
    joined = store(project_records(current, catalog, None), f"{base}/joined_records")
    seconds = store(scoring_seconds(joined), f"{base}/scoring_seconds")
    scored = store(map_points(joined, seconds=sent_whole(seconds)), f"{base}/map_records")
    # The published summary follows catalog order; standings are sorted by their keys.
    stats = store(map_stats(scored, catalog).orderBy(*cat.CATALOG_ORDER), f"{base}/map_stats")
    standings = store(campaign_stats(players, catalog, scored), f"{base}/campaign_stats")
    return LeagueTables(players, catalog, scored, stats, standings.orderBy("campaign", "team"))
