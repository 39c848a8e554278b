"""Every query with a relational statement matches it on whole input tables."""

from __future__ import annotations

import pytest

from podium.plans import jobs
from podium.plans import league_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck_views

# Query job and the SQL that states its result; True where the order matters.
CASES = {
    "scan_player_ids": (jobs.scan_player_ids, sql.SCAN_PLAYER_IDS_SQL, False),
    "quarantine_lookups": (jobs.quarantine_lookups, sql.QUARANTINE_LOOKUPS_SQL, False),
    "player_data": (jobs.player_data, sql.PLAYER_DATA_SQL, False),
    "load_or_build": (jobs.load_or_build, sql.PLAYER_DATA_SQL, False),
    "unmatched_roster_names": (jobs.unmatched_roster_names, sql.UNMATCHED_ROSTER_NAMES_SQL, False),
    "roster_conflicts": (jobs.roster_conflicts, sql.ROSTER_CONFLICTS_SQL, False),
    "pick_training": (jobs.pick_training, sql.PICK_TRAINING_SQL, False),
    "union_training": (jobs.union_training, sql.UNION_TRAINING_SQL, False),
    "playlist_uids": (jobs.playlist_uids, sql.PLAYLIST_UIDS_SQL, False),
    "join_playlist_maps": (jobs.join_playlist_maps, sql.JOIN_PLAYLIST_MAPS_SQL, False),
    "official_maps": (jobs.official_maps, sql.OFFICIAL_MAPS_SQL, False),
    "join_favorite_authors": (jobs.join_favorite_authors, sql.JOIN_FAVORITE_AUTHORS_SQL, False),
    "favorite_maps": (jobs.favorite_maps, sql.FAVORITE_MAPS_SQL, False),
    "map_catalog": (jobs.map_catalog, sql.MAP_CATALOG_SQL, False),
    "cap_catalog": (jobs.cap_catalog, sql.CAP_CATALOG_SQL, False),
    "limit_listing": (jobs.limit_listing, sql.LIMIT_LISTING_SQL, False),
    "map_level": (jobs.map_level, sql.MAP_LEVEL_SQL, False),
    "catalog_conflicts": (jobs.catalog_conflicts, sql.CATALOG_CONFLICTS_SQL, False),
    "parse_timestamp": (jobs.parse_timestamp, sql.PARSE_TIMESTAMP_SQL, False),
    "validate_record_feed": (jobs.validate_record_feed, sql.VALIDATE_RECORD_FEED_SQL, False),
    "medal_check": (jobs.medal_check, sql.MEDAL_CHECK_SQL, False),
    "upsert_records": (jobs.upsert_records, sql.UPSERT_RECORDS_SQL, False),
    "restrict_records": (jobs.restrict_records, sql.RESTRICT_RECORDS_SQL, False),
    "project_records": (jobs.project_records, sql.PROJECT_RECORDS_SQL, False),
    "map_points": (jobs.map_points, sql.MAP_POINTS_SQL, False),
    "field_size_penalty": (jobs.field_size_penalty, sql.FIELD_SIZE_PENALTY_SQL, False),
    "rank_by_second": (jobs.rank_by_second, sql.RANK_BY_SECOND_SQL, False),
    "sort_leaderboard": (jobs.sort_leaderboard, sql.SORT_LEADERBOARD_SQL, False),
    "points_in_reach": (jobs.points_in_reach, sql.POINTS_IN_REACH_SQL, False),
    "record_history": (jobs.record_history, sql.RECORD_HISTORY_SQL, False),
    "map_best_record": (jobs.map_best_record, sql.MAP_BEST_RECORD_SQL, False),
    "map_points_str": (jobs.map_points_str, sql.MAP_POINTS_STR_SQL, False),
    "map_runner_up": (jobs.map_runner_up, sql.MAP_RUNNER_UP_SQL, False),
    "map_stats": (jobs.map_stats, sql.MAP_STATS_SQL, False),
    "map_stats_by_id": (jobs.map_stats_by_id, sql.MAP_STATS_BY_ID_SQL, False),
    "record_count": (jobs.record_count, sql.RECORD_COUNT_SQL, False),
    "cross_roster_campaigns": (jobs.cross_roster_campaigns, sql.CROSS_ROSTER_CAMPAIGNS_SQL, False),
    "player_campaign_points": (jobs.player_campaign_points, sql.PLAYER_CAMPAIGN_POINTS_SQL, False),
    "join_grid_points": (jobs.join_grid_points, sql.JOIN_GRID_POINTS_SQL, False),
    "team_campaign_points": (jobs.team_campaign_points, sql.TEAM_CAMPAIGN_POINTS_SQL, False),
    "overall_standings": (jobs.overall_standings, sql.OVERALL_STANDINGS_SQL, False),
    "team_duels": (jobs.team_duels, sql.TEAM_DUELS_SQL, False),
    "campaign_turnout": (jobs.campaign_turnout, sql.CAMPAIGN_TURNOUT_SQL, False),
    "team_mvp": (jobs.team_mvp, sql.TEAM_MVP_SQL, False),
    "campaign_stats": (jobs.campaign_stats, sql.CAMPAIGN_STATS_SQL, True),
    "team_points_by_level": (jobs.team_points_by_level, sql.TEAM_POINTS_BY_LEVEL_SQL, False),
    "field_size_summary": (jobs.field_size_summary, sql.FIELD_SIZE_SUMMARY_SQL, False),
    "league_run": (jobs.league_run, sql.MAP_POINTS_SQL, False),
    "sink_csv": (jobs.sink_csv, sql.SINK_CSV_SQL, False),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request):
    base = data_dir(request.param)
    return base, duck_views(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, dataset, name):
    base, con = dataset
    job, statement, ordered = CASES[name]
    assert_same(job(spark, base), con, statement, ordered)
