"""A league where one map holds a third of all records: exact results, bounded plans."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

from podium.operators import scoring, stats
from podium.operators.records import project_records, upsert_records
from podium.plans.league import build_catalog, build_players
from podium.sources.store import store
from podium.sources.tables import LeagueInputs
from tests.league_fixture import (CLUB_SCHEMA, FAVORITES_SCHEMA, FEED_SCHEMA, LOOKUP_SCHEMA,
                                  MAP_INFO_SCHEMA, OFFICIAL_SCHEMA, ROSTER_SCHEMA, T0)


def _league(spark, players=600, maps=40, seed=3):
    """Made-up league: map 0 gets a third of the records; times tie often."""
    rng = random.Random(seed)
    names = [f"racer{i:04d}" for i in range(players)]
    roster = spark.createDataFrame([(n, f"team{i % 7}") for i, n in enumerate(names)],
                                   ROSTER_SCHEMA)
    bodies = [json.dumps({n: f"acc{i:04d}" for i, n in list(enumerate(names))[k:k + 50]})
              for k in range(0, players, 50)]
    lookups = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], LOOKUP_SCHEMA)
    uids = [f"u{m}" for m in range(maps)]
    official = spark.createDataFrame(
        [(1, 0, "Season", T0, T0, [(i, u) for i, u in enumerate(uids)])], OFFICIAL_SCHEMA)
    club = spark.createDataFrame([], CLUB_SCHEMA)
    info = spark.createDataFrame(
        [(f"m{m}", f"u{m}", f"Season - {m + 1:02d}", "maker", 1, 2, 3, 4, "TA", T0)
         for m in range(maps)], MAP_INFO_SCHEMA)
    favorites = spark.createDataFrame([], FAVORITES_SCHEMA)
    rows = []
    for i in range(players):
        for m in range(maps):
            hot = m == 0
            if hot or rng.random() < 0.05:
                t = 30000 + rng.randrange(0, 40) * (250 if hot else 997)
                rows.append((1, T0, f"m{m}", f"acc{i:04d}", "2025-01-01T00:00:00Z",
                             (t, t, 0), rng.randrange(0, 5)))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    return LeagueInputs(roster, lookups, official, club, info, favorites, feed), rows


def test_hot_map_points_and_stats_match_brute_force(spark):
    inputs, rows = _league(spark)
    hot = sum(1 for r in rows if r[2] == "m0")
    assert hot * 3 >= len(rows)
    players = build_players(inputs)
    catalog = build_catalog(inputs, players)
    projected = project_records(upsert_records(inputs.record_feed), catalog, players)
    scored = scoring.map_points(projected)
    by_map = defaultdict(list)
    for r in rows:
        by_map[r[2]].append((r[5][0], r[3]))
    expected = {}
    for m, recs in by_map.items():
        n = len(recs)
        seconds = Counter(t // 1000 for t, _ in recs)
        for t, acc in recs:
            ahead = sum(c for s, c in seconds.items() if s < t // 1000)
            expected[(m, acc)] = max(min(n, 3) - ahead, 0)
    got = {(r.map_id, r.player_id): r.points for r in scored.collect()}
    assert got == expected
    best = {r.map_name: r for r in stats.map_best_record(scored).collect()}
    hot_recs = sorted(by_map["m0"])
    assert best["Season - 01"].best_time == hot_recs[0][0]
    strs = {r.map_name: r.points_str for r in stats.map_points_str(scored).collect()}
    assert strs["Season - 01"] == ",".join(
        str(expected[("m0", acc)]) for _, acc in hot_recs)


def test_no_window_runs_over_all_records_of_a_map(spark):
    inputs, _ = _league(spark, players=50, maps=5)
    players = build_players(inputs)
    catalog = build_catalog(inputs, players)
    scored = scoring.map_points(project_records(upsert_records(inputs.record_feed),
                                                catalog, players))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("in_second" in line for line in windows)


def test_scored_records_stay_where_they_are(spark, tmp_path):
    # Records made up for the test: fields of one to six, with ties in the seconds that score.
    times = {"m1": [1_500], "m2": [1_000, 1_999], "m3": [1_000, 2_000, 2_500, 3_000], "m4": [-1, 0, 1, 999, 1_000, 9_000],
             "m5": [1_000, 2_000, 3_000, 3_999, 4_000]}
    records = store(spark.createDataFrame([(m, time) for m in times for time in times[m]], "map_id string, record_time long"),
                    f"{tmp_path}/records")
    scored = scoring.map_points(records, seconds=store(scoring.scoring_seconds(records), f"{tmp_path}/seconds"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    ahead = {(m, time): sum(other // 1000 < time // 1000 for other in times[m]) for m in times for time in times[m]}
    assert {(row.map_id, row.record_time): row.points for row in scored.collect()} == {
        key: max(min(len(times[key[0]]), 3) - faster, 0) for key, faster in ahead.items()}
