"""A small hand-made league in the raw input layout.

Players, maps and records are invented for the tests. Expected values were
worked out by hand from the scoring rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from podium.sources.tables import LeagueInputs

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)

ROSTER_SCHEMA = "username string, team string"
LOOKUP_SCHEMA = "lookup_id bigint, requested_at timestamp, body string"
PLAYLIST = "array<struct<position:int,mapUid:string>>"
OFFICIAL_SCHEMA = (f"campaign_id bigint, list_pos int, name string, start_at timestamp, "
                   f"end_at timestamp, playlist {PLAYLIST}")
CLUB_SCHEMA = (f"result_pos int, campaign_id bigint, club_id bigint, club_name string, "
               f"campaign struct<name:string,playlist:{PLAYLIST}>")
MAP_INFO_SCHEMA = ("mapId string, uid string, name string, author string, authorScore bigint, "
                   "goldScore bigint, silverScore bigint, bronzeScore bigint, mapType string, "
                   "uploadedAt timestamp")
FAVORITES_SCHEMA = ("list_pos bigint, mapId string, uid string, name string, author string, "
                    "authorScore bigint, goldScore bigint, silverScore bigint, bronzeScore bigint, "
                    "uploadedAt timestamp")
FEED_SCHEMA = ("batch_id bigint, fetched_at timestamp, mapId string, accountId string, "
               "timestamp string, recordScore struct<time:bigint,score:bigint,respawnCount:int>, "
               "medal bigint")

PLAYERS = [("ana", "p1", "red"), ("bo", "p2", "red"), ("cy", "p3", "blue"),
           ("di", "p4", "blue"), ("ed", "p5", "green")]
OFFICIAL_MAPS = [("m1", "u1", "Spring - 01"), ("m2", "u2", "Spring - 06"),
                 ("m3", "u3", "Spring - 25")]
TRAINING_MAPS = [("m4", "u4", "Training - 01")]
FAVORITE_MAPS = [("m5", "u5", "Loop", "p1"), ("m6", "u6", "Dirt - x", "p2"),
                 ("m7", "u7", "Ice - 26", "p3")]
# (map, account, time in ms, medal, expected points); None marks a dropped row.
RECORDS = [
    ("m1", "p4", 25000, 1, 0), ("m1", "p1", 20100, 4, 3), ("m1", "p2", 21000, 3, 1),
    ("m1", "p3", 20900, 4, 3), ("m2", "p1", 31000, 2, 1), ("m2", "p3", 30999, 3, 2),
    ("m3", "p2", 45000, 0, 1), ("m5", "p2", 11900, 2, 2), ("m5", "p4", 10000, 4, 3),
    ("m5", "p1", 11200, 2, 2), ("m6", "p3", 9500, 3, 2), ("m6", "p1", 9500, 3, 2),
    ("m7", "p1", 5001, 4, 3), ("m7", "p2", 5002, 4, 3), ("m7", "p3", 5003, 4, 3),
    ("m7", "p4", 5004, 4, 3), ("m1", "p9", 1000, 4, None), ("m9", "p1", 1000, 4, None),
]
STAMP = "2024-01-01T00:00:00+00:00"

EXPECTED_MAP_STATS = [
    ("Spring - 01", "Spring", "ana", 20100, 4, 3, "cy", 800, True, False, "3,3,1,0"),
    ("Spring - 06", "Spring", "cy", 30999, 3, 2, "ana", 1, True, True, "2,1"),
    ("Spring - 25", "Spring", "bo", 45000, 0, 1, "", None, False, True, "1"),
    ("Training - 01", "Training", "", None, None, None, "", None, None, None, ""),
    ("Loop", "Favorites", "di", 10000, 4, 3, "ana", 1200, True, True, "3,2,2"),
    ("Dirt - x", "Favorites", "ana", 9500, 3, 2, "cy", 0, True, False, "2,2"),
    ("Ice - 26", "Favorites", "ana", 5001, 4, 3, "bo", 1, True, False, "3,3,3,3"),
]
EXPECTED_CAMPAIGN_STATS = [
    ("Favorites", "blue", 11, "di", 6), ("Favorites", "green", 0, "", 0),
    ("Favorites", "red", 12, "ana", 7), ("Spring", "blue", 5, "cy", 5),
    ("Spring", "green", 0, "", 0), ("Spring", "red", 6, "ana", 4),
    ("Training", "blue", 0, "", 0), ("Training", "green", 0, "", 0),
    ("Training", "red", 0, "", 0),
]


def _info(map_id, uid, name, author="x-maker"):
    return (map_id, uid, name, author, 40000, 45000, 50000, 60000, "TimeAttack", T0)


def golden_inputs(spark: SparkSession, records=RECORDS, official=OFFICIAL_MAPS,
                  favorites=FAVORITE_MAPS, extra_official=()) -> LeagueInputs:
    """The golden league as raw input tables."""
    import json
    roster = spark.createDataFrame([(u, t) for u, _, t in PLAYERS], ROSTER_SCHEMA)
    body = json.dumps({u: p for u, p, _ in PLAYERS})
    lookups = spark.createDataFrame([(0, T0, body)], LOOKUP_SCHEMA)
    campaigns = [(1, 0, "Spring", T0, T0, [(i, uid) for i, (_, uid, _) in enumerate(official)])]
    campaigns += list(extra_official)
    official_df = spark.createDataFrame(campaigns, OFFICIAL_SCHEMA)
    club = spark.createDataFrame(
        [(0, 77, 1, "club", ("other", [(0, "u8")])),
         (1, 3918, 2, "club-b", ("TRAINING", [(i, uid) for i, (_, uid, _) in enumerate(TRAINING_MAPS)])),
         (2, 3918, 2, "club-b", ("TRAINING old", []))], CLUB_SCHEMA)
    info_rows = [_info(m, u, n) for m, u, n in list(official) + TRAINING_MAPS]
    for c in extra_official:
        info_rows += [_info(f"x{uid}", uid, f"extra {uid}") for _, uid in c[5]]
    map_info = spark.createDataFrame(info_rows, MAP_INFO_SCHEMA)
    fav = spark.createDataFrame(
        [(i, m, u, n, a, 1, 2, 3, 4, T0) for i, (m, u, n, a) in enumerate(favorites)],
        FAVORITES_SCHEMA)
    feed = spark.createDataFrame(
        [(1, T0, m, a, STAMP, (t, t, 0), medal) for m, a, t, medal, _ in records], FEED_SCHEMA)
    return LeagueInputs(roster, lookups, official_df, club, map_info, fav, feed)
