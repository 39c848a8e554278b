"""Ready-to-run jobs over a folder of landed input tables.

Each job takes a session and the folder holding the input tables and returns
the requested table as a lazy DataFrame. Jobs that store tables write them to
a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.functions import map_level as level_of
from podium.operators import catalog as cat
from podium.operators import players as pl
from podium.operators import records as rec
from podium.operators import (duels, form, history, pace, reports, scoring, standings, stats, suggestions,
                              targets, turnout)
from podium.plans.league import build_catalog, build_official, build_players, league_tables
from podium.session import run_dir
from podium.sources.store import load_or_build as stored_or_built
from podium.sources.store import sent_whole, store
from podium.sources.tables import read_inputs, read_table

_RECORD_COLUMNS = schemas.MAP_RECORDS.names
# What the queries need of the joined records: all, the map summary's, and those of player totals.
_JOINED = [*rec.RECORD_COLUMNS, *cat.CATALOG_ORDER]
_SUMMARY = [name for name in _JOINED if name not in ("map_level", "timestamp")]
_TOTALS = ["map_id", "username", "record_time", "campaign"]


def _players(spark: SparkSession, base: str) -> DataFrame:
    return build_players(read_inputs(spark, base))


def _catalog(spark: SparkSession, base: str):
    """Inputs plus the stored player table and catalog of a fresh run folder.

    Both are read by several branches of the later plans; storing them once
    keeps those branches from rebuilding them from the raw tables.
    """
    inputs = read_inputs(spark, base)
    folder = run_dir(spark, "prepared")
    players = store(build_players(inputs), f"{folder}/player_data")
    catalog = sent_whole(store(build_catalog(inputs, players), f"{folder}/map_catalog"))
    return inputs, players, catalog


class _Prepared:
    """Stored players and catalog; joined records stored on first use.

    Scoring reads the joined records twice, so the joins run once. The scored records are the
    joined ones with a column worked out from a short table, so they are not stored again.
    Only the given ``columns`` are joined and stored.
    """

    def __init__(self, spark: SparkSession, base: str, columns: list[str] = _JOINED):
        self.spark = spark
        self.columns = columns
        self.inputs, self.players, self.catalog = _catalog(spark, base)
        self._projected = None
        self._scored = None

    @property
    def projected(self) -> DataFrame:
        if self._projected is None:
            folder = run_dir(self.spark, "joined")
            maps = sent_whole(store(rec.numbered_maps(self.catalog), f"{folder}/maps"))
            self._projected = store(rec.league_records(self.inputs.record_feed, self.players, self.catalog, maps,
                                                       self.columns), f"{folder}/joined_records")
        return self._projected

    @property
    def scored(self) -> DataFrame:
        if self._scored is None:
            seconds = store(scoring.scoring_seconds(self.projected), f"{run_dir(self.spark, 'scored')}/seconds")
            self._scored = scoring.map_points(self.projected, seconds=sent_whole(seconds))
        return self._scored


def _projected(spark: SparkSession, base: str) -> DataFrame:
    """Projected records for a single pass: current records stay a lazy plan."""
    inputs, players, catalog = _catalog(spark, base)
    return rec.project_records(rec.upsert_league_records(inputs.record_feed, players, catalog), catalog, players)


# Players -----------------------------------------------------------------

def scan_player_ids(spark: SparkSession, base: str) -> DataFrame:
    """(username, player_id) pairs from every valid landed lookup."""
    return pl.scan_player_ids(read_table(spark, base, "name_lookups"))


def quarantine_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Unusable lookup responses, written to a quarantine table."""
    bad = pl.quarantine_lookups(read_table(spark, base, "name_lookups"))
    return store(bad, f"{run_dir(spark, 'quarantine_lookups')}/lookups")


def player_data(spark: SparkSession, base: str) -> DataFrame:
    """The player table, built and stored (reused by later runs on the same path)."""
    path = f"{run_dir(spark, 'player_data')}/player_data"
    return stored_or_built(spark, path, lambda: _players(spark, base))


def load_or_build(spark: SparkSession, base: str) -> DataFrame:
    """The player table through the reuse-or-build store on a fresh path."""
    path = f"{run_dir(spark, 'load_or_build')}/player_data"
    return stored_or_built(spark, path, lambda: _players(spark, base), force=False)


def unmatched_roster_names(spark: SparkSession, base: str) -> DataFrame:
    """Roster names no lookup resolved, with a likely intended spelling."""
    inputs = read_inputs(spark, base)
    return pl.unmatched_roster_names(inputs.roster, pl.scan_player_ids(inputs.name_lookups))


def likely_spellings(spark: SparkSession, base: str) -> DataFrame:
    """The account names that a mistyped roster name may have meant."""
    folder = run_dir(spark, "likely_spellings")
    player_ids = store(pl.scan_player_ids(read_table(spark, base, "name_lookups")), f"{folder}/player_ids")
    return pl.likely_spellings(read_table(spark, base, "roster"), player_ids)


def roster_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Roster names listed on more than one team."""
    return pl.roster_conflicts(read_table(spark, base, "roster"))


# Catalog -----------------------------------------------------------------

def pick_training(spark: SparkSession, base: str) -> DataFrame:
    """The training campaign from the club campaign search result."""
    return cat.pick_training(read_table(spark, base, "club_campaigns")).drop("entries")


def _campaigns(spark: SparkSession, base: str) -> DataFrame:
    training = cat.pick_training(read_table(spark, base, "club_campaigns"))
    return cat.union_training(read_table(spark, base, "official_campaigns"), training)


def union_training(spark: SparkSession, base: str) -> DataFrame:
    """Official campaigns followed by the training campaign."""
    return _campaigns(spark, base).drop("entries")


def playlist_uids(spark: SparkSession, base: str) -> DataFrame:
    """One row per campaign playlist entry."""
    return cat.playlist_uids(_campaigns(spark, base))


def join_playlist_maps(spark: SparkSession, base: str) -> DataFrame:
    """Playlist entries resolved through the map metadata."""
    entries = cat.playlist_uids(_campaigns(spark, base))
    return cat.join_playlist_maps(entries, read_table(spark, base, "map_info"))


def official_maps(spark: SparkSession, base: str) -> DataFrame:
    """The stored official and training catalog."""
    path = f"{run_dir(spark, 'official_maps')}/official_maps"
    return stored_or_built(spark, path, lambda: build_official(read_inputs(spark, base)))


def join_favorite_authors(spark: SparkSession, base: str) -> DataFrame:
    """Favorite maps made by league players."""
    return cat.join_favorite_authors(read_table(spark, base, "favorites"), _players(spark, base))


def favorite_maps(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows of favorite maps made by league players."""
    return cat.favorite_maps(read_table(spark, base, "favorites"), _players(spark, base))


def map_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The combined league catalog, stored (read back from its stored table)."""
    _, _, catalog = _catalog(spark, base)
    return catalog


def cap_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The first 1,000 catalog rows in catalog order."""
    _, _, catalog = _catalog(spark, base)
    return cat.cap_catalog(catalog, cat.MAX_MAPS)


def limit_listing(spark: SparkSession, base: str) -> DataFrame:
    """The catalog built from the first listing page of each listing."""
    inputs = read_inputs(spark, base)
    official = cat.official_maps(inputs.official_campaigns.where(F.col("list_pos") < cat.OFFICIAL_PAGE),
                                 inputs.club_campaigns.where(F.col("result_pos") < cat.CLUB_PAGE),
                                 inputs.map_info)
    page = inputs.favorites.orderBy("list_pos").limit(cat.FAVORITES_PAGE)
    return cat.map_catalog(official, cat.favorite_maps(page, build_players(inputs)))


def map_level(spark: SparkSession, base: str) -> DataFrame:
    """Difficulty level of every distinct map name."""
    names = cat.map_names(read_table(spark, base, "map_info"), read_table(spark, base, "favorites"))
    return names.select("map_name", level_of(F.col("map_name")).alias("map_level"))


def catalog_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Map names the catalog carries more than once."""
    _, _, catalog = _catalog(spark, base)
    return cat.catalog_conflicts(catalog)


# Records -----------------------------------------------------------------

def parse_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct landed timestamp text with its UTC instant."""
    return rec.parse_timestamps(read_table(spark, base, "record_feed"))


def validate_record_feed(spark: SparkSession, base: str) -> DataFrame:
    """Landed record rows failing a basic check, written to a quarantine table."""
    bad = rec.validate_record_feed(read_table(spark, base, "record_feed"))
    return store(bad, f"{run_dir(spark, 'validate_record_feed')}/records")


def upsert_records(spark: SparkSession, base: str) -> DataFrame:
    """The landed feed merged into a fresh current-records table."""
    from podium.sinks.current import CurrentRecords
    table = CurrentRecords(spark, f"{run_dir(spark, 'upsert_records')}/current_records")
    table.merge(rec.usable_records(read_table(spark, base, "record_feed")))
    return table.read()


def restrict_records(spark: SparkSession, base: str) -> DataFrame:
    """Current records of league players on catalog maps."""
    inputs, players, catalog = _catalog(spark, base)
    return rec.restrict_records(rec.upsert_records(inputs.record_feed), players, catalog)


def medal_check(spark: SparkSession, base: str) -> DataFrame:
    """Current records whose stored medal disagrees with their map's thresholds."""
    inputs = read_inputs(spark, base)
    thresholds = rec.map_thresholds(inputs.map_info, inputs.favorites)
    return rec.check_medals(rec.upsert_records(inputs.record_feed), thresholds)


def project_records(spark: SparkSession, base: str) -> DataFrame:
    """Kept records with catalog and player columns, ten columns in order."""
    return _projected(spark, base).select(*_RECORD_COLUMNS[:-1])


# Scoring -----------------------------------------------------------------

def map_points(spark: SparkSession, base: str) -> DataFrame:
    """Every kept record with its points (the map_records table)."""
    return _Prepared(spark, base).scored.select(*_RECORD_COLUMNS)


def field_size_penalty(spark: SparkSession, base: str) -> DataFrame:
    """Entrants per map and the small-field penalty."""
    return scoring.field_size_penalty(_projected(spark, base))


def rank_by_second(spark: SparkSession, base: str) -> DataFrame:
    """Whole-second competition rank of each kept record on its map."""
    return scoring.rank_by_second(_Prepared(spark, base).projected)


def sort_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Each record's place on its map's exact-time leaderboard."""
    return scoring.sort_leaderboard(_Prepared(spark, base).scored)


def points_in_reach(spark: SparkSession, base: str) -> DataFrame:
    """For each player and map with more points to earn, the time that would earn them."""
    return targets.points_in_reach(_Prepared(spark, base, ["map_id", "player_id", "record_time"]).scored)


def record_history(spark: SparkSession, base: str) -> DataFrame:
    """Every league record ever set on a catalog map, with how long it held."""
    inputs, players, catalog = _catalog(spark, base)
    attempts = store(history.league_attempts(inputs.record_feed, players, catalog),
                     f"{run_dir(spark, 'record_history')}/attempts")
    return history.record_history(attempts)


def player_pace(spark: SparkSession, base: str) -> DataFrame:
    """Every league player's pace, comparable although they raced different maps."""
    return pace.fit_paces(restrict_records(spark, base), run_dir(spark, "player_pace")).players


def next_maps(spark: SparkSession, base: str) -> DataFrame:
    """Up to five maps for each player to race next, where their pace should earn points."""
    folder = run_dir(spark, "next_maps")
    records = store(restrict_records(spark, base).select("map_id", "account_id", "record_time"), f"{folder}/records")
    return suggestions.next_maps(records, pace.fit_paces(records, f"{folder}/paces"), folder)


# Map stats ---------------------------------------------------------------

def map_best_record(spark: SparkSession, base: str) -> DataFrame:
    """Each map name's leading record."""
    return stats.map_best_record(_Prepared(spark, base).scored)


def map_points_str(spark: SparkSession, base: str) -> DataFrame:
    """Each map name's points in leaderboard order as text."""
    return stats.map_points_str(_Prepared(spark, base).scored)


def map_runner_up(spark: SparkSession, base: str) -> DataFrame:
    """Each map name's runner-up, gap and flags."""
    return stats.map_runner_up(_Prepared(spark, base).scored)


def map_stats(spark: SparkSession, base: str) -> DataFrame:
    """The published map summary, one row per catalog row."""
    p = _Prepared(spark, base, _SUMMARY)
    catalog, scored = p.catalog, p.scored
    return stats.map_stats(scored, catalog).select(*schemas.MAP_STATS.names)


def map_stats_by_id(spark: SparkSession, base: str) -> DataFrame:
    """The map summary keyed by map id."""
    p = _Prepared(spark, base)
    catalog, scored = p.catalog, p.scored
    return stats.map_stats_by_id(scored, catalog).select("map_id", *schemas.MAP_STATS.names)


def record_count(spark: SparkSession, base: str) -> DataFrame:
    """The number of scored records."""
    return reports.record_count(_projected(spark, base))


# Standings ---------------------------------------------------------------

def cross_roster_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Every rostered player and team with every catalog campaign."""
    _, players, catalog = _catalog(spark, base)
    return standings.cross_roster_campaigns(players, catalog)


def player_campaign_points(spark: SparkSession, base: str) -> DataFrame:
    """Each player's points per campaign."""
    return standings.player_campaign_points(_Prepared(spark, base, _TOTALS).scored)


def join_grid_points(spark: SparkSession, base: str) -> DataFrame:
    """Every player of every team in every campaign with a point total."""
    p = _Prepared(spark, base, _TOTALS)
    players, catalog, scored = p.players, p.catalog, p.scored
    return standings.join_grid_points(players, catalog, scored)


def overall_standings(spark: SparkSession, base: str) -> DataFrame:
    """The league table over all campaigns: players, teams and the league's total."""
    totals = store(standings.overall_totals(join_grid_points(spark, base)), f"{run_dir(spark, 'overall')}/totals")
    return standings.overall_standings(totals)


def team_campaign_points(spark: SparkSession, base: str) -> DataFrame:
    """Each team's points per campaign."""
    p = _Prepared(spark, base, _TOTALS)
    players, catalog, scored = p.players, p.catalog, p.scored
    return standings.team_campaign_points(players, catalog, scored)


def team_form(spark: SparkSession, base: str) -> DataFrame:
    """Each team's points per campaign at the end of every week with new records."""
    inputs, players, catalog = _catalog(spark, base)
    folder = run_dir(spark, "team_form")
    maps = sent_whole(store(rec.numbered_maps(catalog), f"{folder}/maps"))
    weekly = store(form.weekly_seconds(inputs.record_feed, players, catalog, maps), f"{folder}/weekly_seconds")
    worth = sent_whole(store(form.second_points(weekly, catalog, maps), f"{folder}/second_points"))
    return form.team_form(weekly, players, catalog, maps, worth)


def team_duels(spark: SparkSession, base: str) -> DataFrame:
    """How often each team was faster, level or slower than each other, per campaign."""
    inputs, players, catalog = _catalog(spark, base)
    current = rec.upsert_league_records(inputs.record_feed, players, catalog)
    records = rec.restrict_records(current, players, catalog)
    entries = store(duels.team_entries(records, players), f"{run_dir(spark, 'team_duels')}/entries")
    return duels.team_duels(entries, catalog)


def team_mvp(spark: SparkSession, base: str) -> DataFrame:
    """Each team's top scorer per campaign."""
    p = _Prepared(spark, base, _TOTALS)
    players, catalog, scored = p.players, p.catalog, p.scored
    return standings.team_mvp(players, catalog, scored)


def campaign_stats(spark: SparkSession, base: str) -> DataFrame:
    """Published team standings with MVPs."""
    p = _Prepared(spark, base, _TOTALS)
    players, catalog, scored = p.players, p.catalog, p.scored
    return standings.campaign_stats(players, catalog, scored)


# Reports -----------------------------------------------------------------

def campaign_turnout(spark: SparkSession, base: str) -> DataFrame:
    """Who raced each official campaign's maps in time, who came late and who raced elsewhere."""
    inputs = read_inputs(spark, base)
    seen = store(turnout.appearances(inputs.record_feed, pl.scan_player_ids(inputs.name_lookups)),
                 f"{run_dir(spark, 'campaign_turnout')}/appearances")
    return turnout.campaign_turnout(seen, inputs.official_campaigns, inputs.map_info)


def approx_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile time per map."""
    return reports.approx_time_quantiles(rec.upsert_records(read_table(spark, base, "record_feed")))


def approx_players_per_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Distinct players with a kept record per campaign."""
    return reports.approx_players_per_campaign(_projected(spark, base))


def team_points_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Team points split by campaign and map level."""
    return reports.team_points_by_level(_Prepared(spark, base).scored)


def field_size_summary(spark: SparkSession, base: str) -> DataFrame:
    """Catalog maps counted by field size."""
    inputs, players, catalog = _catalog(spark, base)
    restricted = rec.restrict_records(rec.upsert_records(inputs.record_feed), players, catalog)
    return reports.field_size_summary(catalog, restricted)


# Whole run ---------------------------------------------------------------

def league_run(spark: SparkSession, base: str) -> DataFrame:
    """One full run with every table stored; returns the scored records."""
    tables = league_tables(spark, read_inputs(spark, base), run_dir(spark, "league"))
    return tables.map_records.select(*_RECORD_COLUMNS)

# Sinks -------------------------------------------------------------------

def sink_csv(spark: SparkSession, base: str) -> DataFrame:
    """The map summary stored as headed CSV and read back."""
    from podium.sinks.files import read_csv_table
    from podium.sinks.files import sink_csv as write_csv
    path = f"{run_dir(spark, 'sink_csv')}/map_stats"
    write_csv(map_stats(spark, base), path)
    return read_csv_table(spark, path, schemas.MAP_STATS)


def database_columns(spark: SparkSession, base: str) -> DataFrame:
    """The database type of every published column, measured on one full run."""
    from podium.sinks.column_types import database_columns as measure
    return measure(league_tables(spark, read_inputs(spark, base), run_dir(spark, "league")).published())


def sink_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots of the scored records and the map summary under a run label, counted back."""
    import datetime as dt

    from podium.sinks.files import run_label, snapshot_counts
    from podium.sinks.files import sink_snapshot as write_snapshot
    p = _Prepared(spark, base)
    catalog, scored = p.catalog, p.scored
    root = f"{run_dir(spark, 'sink_snapshot')}/archive"
    label = run_label(dt.datetime.now(dt.timezone.utc))
    write_snapshot({"map_records": scored.select(*_RECORD_COLUMNS),
                    "map_stats": stats.map_stats(scored, catalog).select(*schemas.MAP_STATS.names)},
                   root, label)
    return snapshot_counts(spark, root, {"map_records": schemas.MAP_RECORDS,
                                         "map_stats": schemas.MAP_STATS})
