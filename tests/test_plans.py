"""Plan checks: no Python in the hot path, bounded hot groups, pruned scans."""

from __future__ import annotations

import re

from podium.operators import stats
from podium.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    base = data_dir("sf0.001")
    for job in (jobs.map_points, jobs.map_stats, jobs.campaign_stats, jobs.upsert_records,
                jobs.player_data, jobs.sort_leaderboard):
        plan = _plan(job(spark, base))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_leading_rows_limit_each_task_before_the_shuffle(spark):
    scored = jobs.map_points(spark, data_dir("sf0.001"))
    plan = _plan(stats.leading_rows(scored.withColumns(
        {"source": scored.points * 0, "campaign_pos": scored.points * 0,
         "map_pos": scored.points * 0})))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_record_scan_reads_only_needed_columns(spark):
    text = _plan(jobs.parse_timestamp(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp:string>" in text
    from podium.operators.records import upsert_records
    from podium.sources.tables import read_table
    current = _plan(upsert_records(read_table(spark, data_dir("sf0.001"), "record_feed")))
    feed_scan = [line for line in current.splitlines() if "record_feed" in line]
    assert feed_scan and all("batch_id" not in line for line in feed_scan)
    assert all("PushedFilters: [IsNotNull(mapId), IsNotNull(accountId)" in line
               for line in feed_scan)


def test_cross_join_only_for_campaign_grids(spark):
    base = data_dir("sf0.001")
    for job in (jobs.map_points, jobs.map_stats, jobs.upsert_records):
        plan = _plan(job(spark, base))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_records_are_sent_by_account_once(spark):
    from podium.operators.records import project_records, upsert_records
    from podium.operators.scoring import map_points
    from podium.plans.league import build_catalog, build_players, score
    from tests.compare import spark_rows
    from tests.league_fixture import golden_inputs
    inputs = golden_inputs(spark)
    players = build_players(inputs)
    catalog = build_catalog(inputs, players)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        scored = score(inputs, players, catalog)
        # The merge of a player's records finds them where the players were joined.
        assert not re.search(r"hashpartitioning\(map_id#\d+, account_id#\d+", _plan(scored))
    finally:
        spark.conf.set(limit, before)
    plain = map_points(project_records(upsert_records(inputs.record_feed), catalog, players))
    assert sorted(spark_rows(scored)) == sorted(spark_rows(plain))


def test_records_are_not_sent_to_maps(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        assert "hashpartitioning" not in _plan(jobs.map_points(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(limit, before)


def test_grid_is_made_where_it_is_written(spark):
    plan = _plan(jobs.join_grid_points(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" in plan and "hashpartitioning" not in plan.split("NestedLoopJoin")[0]


def test_leaderboard_sends_records_by_second_once(spark):
    plan = _plan(jobs.sort_leaderboard(spark, data_dir("sf0.001")))
    assert "row_number()" in plan and not re.search(r"hashpartitioning\(map_id#\d+, record_time", plan)
