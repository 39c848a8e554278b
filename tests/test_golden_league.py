"""The hand-worked league: points, map summary and standings."""

from __future__ import annotations

from podium.operators import catalog as cat
from podium.operators import scoring, stats
from podium.plans.league import build_catalog, build_players, score
from podium.schemas import MAP_STATS
from tests.league_fixture import (EXPECTED_MAP_STATS, RECORDS,
                                  golden_inputs)


def _league(spark, **kwargs):
    inputs = golden_inputs(spark, **kwargs)
    players = build_players(inputs)
    catalog = build_catalog(inputs, players)
    return inputs, players, catalog


def test_points_per_record(spark):
    inputs, players, catalog = _league(spark)
    got = {(r.map_id, r.player_id): r.points for r in score(inputs, players, catalog).collect()}
    expected = {(m, a): p for m, a, _, _, p in RECORDS if p is not None}
    assert got == expected


def test_catalog_order_and_levels(spark):
    from pyspark.sql import functions as F

    from podium.functions import map_level
    _, _, catalog = _league(spark)
    rows = (catalog.orderBy(*cat.CATALOG_ORDER)
            .select("campaign", "map_name", "map_id", map_level(F.col("map_name")).alias("lvl"))
            .collect())
    assert [tuple(r) for r in rows] == [
        ("Spring", "Spring - 01", "m1", 0), ("Spring", "Spring - 06", "m2", 1),
        ("Spring", "Spring - 25", "m3", 4), ("Training", "Training - 01", "m4", 0),
        ("Favorites", "Loop", "m5", -1), ("Favorites", "Dirt - x", "m6", -1),
        ("Favorites", "Ice - 26", "m7", 5)]


def test_map_stats(spark):
    inputs, players, catalog = _league(spark)
    scored = score(inputs, players, catalog)
    got = (stats.map_stats(scored, catalog).orderBy(*cat.CATALOG_ORDER)
           .select(*MAP_STATS.names).collect())
    assert [tuple(r) for r in got] == EXPECTED_MAP_STATS


def test_shared_name_merges_in_map_id_order(spark):
    # Two maps named alike in two campaigns (made up for the test).
    official = [("m1", "u1", "Dup")]
    extra = [(2, 1, "B", None, None, [(0, "u2")])]
    inputs = golden_inputs(spark, records=[("m1", "p1", 50000, 1, 1), ("x_u2", "p2", 10000, 1, 2),
                                           ("x_u2", "p3", 12000, 1, 1)],
                           official=official, favorites=[], extra_official=extra)
    # Rename the extra map to share the name of m1.
    from pyspark.sql import functions as F
    info = inputs.map_info.withColumn(
        "name", F.when(F.col("mapId") == "xu2", "Dup").otherwise(F.col("name")))
    feed = inputs.record_feed.withColumn("mapId", F.regexp_replace("mapId", "x_u2", "xu2"))
    inputs = inputs.__class__(inputs.roster, inputs.name_lookups, inputs.official_campaigns,
                              inputs.club_campaigns, info, inputs.favorites, feed)
    players = build_players(inputs)
    catalog = build_catalog(inputs, players)
    scored = score(inputs, players, catalog)
    by_name = {(r.map_name, r.campaign): r for r in stats.map_stats(scored, catalog).collect()}
    a = by_name[("Dup", "Spring")]
    assert (a.username, a.second_user, a.gap, a.untied, a.points_str) == ("ana", "bo", -40000,
                                                                         False, "1,2,1")
    assert by_name[("Dup", "B")].username == ""
    by_id = {r.map_id: r.points_str for r in stats.map_stats_by_id(scored, catalog).collect()}
    assert by_id["m1"] == "1" and by_id["xu2"] == "2,1"


def test_map_listed_twice_doubles_its_records(spark):
    favorites = [("m1", "u1", "Spring - 01", "p1")]
    inputs = golden_inputs(spark, records=[("m1", "p1", 10000, 1, 3), ("m1", "p2", 12000, 1, 1)],
                           favorites=favorites)
    players = build_players(inputs)
    catalog = build_catalog(inputs, players)
    points = sorted(r.points for r in score(inputs, players, catalog).collect())
    assert points == [1, 1, 3, 3]


def test_ranks_and_leaderboard(spark):
    inputs, players, catalog = _league(spark)
    from podium.operators.records import project_records, upsert_records
    projected = project_records(upsert_records(inputs.record_feed), catalog, players)
    ranks = {r.player_id: r.rank for r in scoring.rank_by_second(projected).collect()
             if r.map_id == "m1"}
    assert ranks == {"p1": 1, "p3": 1, "p2": 3, "p4": 4}
    places = {r.player_id: r.position
              for r in scoring.sort_leaderboard(scoring.map_points(projected)).collect()
              if r.map_id == "m6"}
    assert places == {"p1": 1, "p3": 2}
