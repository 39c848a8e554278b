"""Validation and the current-records merge and its laws."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from podium.operators import records as rec
from podium.plans import jobs
from podium.plans.league import build_catalog, build_players
from podium.sinks.current import CurrentRecords
from podium.sources.store import store
from tests.compare import spark_rows
from tests.league_fixture import golden_inputs

FEED = ("batch_id bigint, fetched_at timestamp, mapId string, accountId string, "
        "timestamp string, recordScore struct<time:bigint,score:bigint,respawnCount:int>, "
        "medal bigint")


def _t(h):
    return dt.datetime(2025, 3, 1, h, tzinfo=dt.timezone.utc)


# Landed rows, made up for the test: copies, improvements, ties and broken rows.
ROWS = [
    (1, _t(1), "m1", "a", "2025-03-01T00:00:00Z", (30000, 0, 0), 2),
    (1, _t(1), "m1", "a", "2025-03-01T00:00:00Z", (30000, 0, 0), 2),
    (2, _t(2), "m1", "a", "2025-03-01T01:00:00+00:00", (29000, 0, 0), 3),
    (3, _t(2), "m1", "a", "2025-03-01T01:00:00+02:00", (29000, 0, 0), None),
    (3, _t(2), "m1", "a", "2025-03-01T00:59:00+00:00", (29000, 0, 0), 3),
    (4, _t(3), "m1", "b", "yesterday", (41000, 0, 0), 1),
    (4, _t(3), "m1", "b", None, (40000, 0, 0), 7),
    (5, _t(4), None, "b", "2025-03-01T00:00:00Z", (1, 0, 0), 1),
    (5, _t(4), "m2", None, "2025-03-01T00:00:00Z", (1, 0, 0), 1),
    (5, _t(4), "m2", "c", "2025-03-01T00:00:00Z", None, 1),
    (5, _t(4), "m2", "c", "2025-03-01T00:00:00Z", (None, 1, 0), 1),
    (6, _t(5), "m2", "c", "", (50000, 0, 0), None),
]


def test_upsert_picks_latest_then_fastest(spark):
    feed = spark.createDataFrame(ROWS, FEED)
    got = {(r.map_id, r.account_id): (r.record_time, r.record_medal, r.set_at is not None)
           for r in rec.upsert_records(feed).collect()}
    assert got == {("m1", "a"): (29000, 3, True), ("m1", "b"): (40000, 7, False),
                   ("m2", "c"): (50000, None, False)}


def test_validate_reasons(spark):
    feed = spark.createDataFrame(ROWS, FEED)
    got = sorted((r.batch_id, r.reason) for r in rec.validate_record_feed(feed).collect())
    assert got == [(3, "bad_medal"), (4, "bad_timestamp"), (4, "bad_timestamp"), (5, "no_account"),
                   (5, "no_map"), (5, "no_time"), (5, "no_time"), (6, "bad_timestamp")]


def test_merge_laws(spark):
    """Any order, grouping or repetition of batches gives the whole-feed table."""
    feed = spark.createDataFrame(ROWS, FEED)
    expected = sorted(spark_rows(rec.upsert_records(feed)))
    batches = sorted({r[0] for r in ROWS})
    rng = random.Random(7)
    for attempt in range(2):
        order = batches + [rng.choice(batches)]
        rng.shuffle(order)
        table = CurrentRecords(spark, tempfile.mkdtemp(prefix="current-", dir="/tmp"), compact_every=2)
        for b in order:
            table.merge(rec.usable_records(feed.where(f"batch_id = {b}")))
        assert sorted(spark_rows(table.read())) == expected


def test_replayed_version_rewrites_the_same_table(spark):
    feed = spark.createDataFrame(ROWS, FEED)
    table = CurrentRecords(spark, tempfile.mkdtemp(prefix="current-", dir="/tmp"))
    first = rec.usable_records(feed.where("batch_id <= 2"))
    second = rec.usable_records(feed.where("batch_id > 2"))
    assert table.merge(first) == 0
    assert table.merge(second) == 1
    once = sorted(spark_rows(table.read()))
    assert table.merge(second, version=1) == 1  # a stopped merge of version 1, run again
    assert sorted(spark_rows(table.read())) == once
    assert once == sorted(spark_rows(rec.upsert_records(feed)))


def test_merging_a_batch_writes_only_its_rows(spark):
    feed = spark.createDataFrame(ROWS, FEED)
    table = CurrentRecords(spark, tempfile.mkdtemp(prefix="current-", dir="/tmp"))
    table.merge(rec.usable_records(feed))
    files = {path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")}
    small = rec.usable_records(feed).limit(1)
    table.merge(small)
    assert spark.read.parquet(f"{table.path}/v=1").count() == 1
    assert {path: path.stat().st_mtime_ns for path in files} == files
    assert sorted(spark_rows(table.read())) == sorted(spark_rows(rec.upsert_records(feed)))


THRESHOLDS = "mapId string, authorScore bigint, goldScore bigint, silverScore bigint, bronzeScore bigint"
CURRENT = "map_id string, account_id string, record_time bigint, record_medal bigint"


def _earned(time, limits):
    for code, limit in zip((4, 3, 2, 1), limits):
        if limit is not None and time <= limit:
            return code
    return 0


def test_check_medals_matches_brute_force(spark):
    # Maps and records made up for the test: a map listed twice with the same
    # limits, a map missing a threshold, a map with no thresholds, times on and
    # next to each threshold, stale, too-high and missing medals.
    info = [("m1", 10, 20, 30, 40), ("m1", 10, 20, 30, 40), ("m2", 10, None, 30, 40),
            (None, 1, 2, 3, 4)]
    favorites = [("m3", 5, 6, 7, 8), ("m1", 10, 20, 30, 40)]
    current = [("m1", "a", 10, 4), ("m1", "b", 11, 4), ("m1", "c", 20, 2), ("m1", "d", 41, 0),
               ("m1", "e", 40, None), ("m2", "a", 15, 3), ("m2", "b", 15, 2), ("m3", "a", 9, 1),
               ("m9", "a", 1, 0), ("m3", "b", 5, 4)]
    thresholds = rec.map_thresholds(spark.createDataFrame(info, THRESHOLDS),
                                    spark.createDataFrame(favorites, THRESHOLDS))
    got = sorted(spark_rows(rec.check_medals(spark.createDataFrame(current, CURRENT), thresholds)))
    limits = {row[0]: row[1:] for row in info + favorites if row[0] is not None}
    expected = []
    for map_id, account, time, medal in current:
        if map_id not in limits:
            continue
        earned = _earned(time, limits[map_id])
        status = ("no_medal" if medal is None else "below" if medal < earned
                  else "above" if medal > earned else None)
        if status:
            expected.append((map_id, account, time, medal, earned, status))
    assert got == sorted(expected)
    assert {row[-1] for row in got} == {"no_medal", "below", "above"}


def test_short_ids_differ_and_read_back(spark):
    # Made-up ids: a uuid, the same in capitals and without dashes, its 16 bytes as text, short ones.
    uuid = "61626364-6566-6768-696a-6b6c6d6e6f70"
    ids = [uuid, uuid.upper(), uuid.replace("-", ""), "abcdefghijklmnop", "p1", "", "\u00e9 1"]
    keys = spark.createDataFrame([(i,) for i in ids], "id string").select("id", rec.short_id("id").alias("key"))
    rows = keys.select("id", "key", rec.long_id("key").alias("again")).collect()
    assert [r.again for r in rows] == ids and len({bytes(r.key) for r in rows}) == len(ids)
    assert len(rows[0].key) == 16


def _league(spark):
    inputs = golden_inputs(spark)
    players = build_players(inputs)
    second_team = players.where("username = 'ana'").withColumn("team", F.lit("blue"))
    players = players.union(second_team).cache()
    catalog = build_catalog(inputs, players).cache()
    return inputs.record_feed, players, catalog, rec.numbered_maps(catalog).cache()


@pytest.mark.parametrize("columns", [jobs._TOTALS, jobs._SUMMARY, jobs._JOINED, ["map_id", "player_id", "record_time"]])
def test_league_records_send_only_what_is_asked_for(spark, columns):
    feed, players, catalog, maps = _league(spark)
    records = rec.league_records(feed, players, catalog, maps, columns)
    expected = rec.project_records(rec.upsert_records(feed), catalog, players).select(*columns)
    assert sorted(spark_rows(records), key=repr) == sorted(spark_rows(expected), key=repr)
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert ("no_text" in plan) == ("timestamp" in columns)
    assert ("no_medal" in plan) == ("record_medal" in columns)


def test_current_records_meet_their_players_in_place(spark, tmp_path):
    feed, players, catalog, _ = _league(spark)
    current = store(rec.current_with_players(feed, players), f"{tmp_path}/current")
    expected = rec.upsert_records(feed)
    assert sorted(spark_rows(current.drop("players")), key=repr) == sorted(spark_rows(expected), key=repr)
    joined = rec.project_records(current, catalog, None)
    plain = rec.project_records(expected, catalog, players)
    assert sorted(spark_rows(joined), key=repr) == sorted(spark_rows(plain), key=repr)
