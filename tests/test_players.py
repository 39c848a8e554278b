"""Lookups, the player table and roster reports on odd inputs."""

from __future__ import annotations

import datetime as dt
import random
import re

from podium.operators import players as pl

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Landed lookup bodies, made up for the test: valid, escaped, cut off, not a map.
BODIES = [
    (0, '{"ana": "p1", "bo": "p2"}'),
    (1, '{"\\u00e9lo": "p3", "ana": "p1"}'),
    (2, '{"élo": "p3", "cy": "p4"'),
    (3, '["ana", "p1"]'),
    (4, '{"di": 5}'),
    (5, '{}'),
    (6, '{"ana": "p7"}'),
    (7, '{"ed": null}'),
]


def _lookups(spark):
    return spark.createDataFrame([(i, T0, b) for i, b in BODIES],
                                 "lookup_id bigint, requested_at timestamp, body string")


def test_scan_player_ids(spark):
    got = {tuple(r) for r in pl.scan_player_ids(_lookups(spark)).collect()}
    assert got == {("ana", "p1"), ("bo", "p2"), ("élo", "p3"), ("ana", "p7")}


def test_quarantine_lookups(spark):
    got = {(r.lookup_id, r.reason) for r in pl.quarantine_lookups(_lookups(spark)).collect()}
    assert got == {(2, "invalid_json"), (3, "not_string_map"), (4, "not_string_map"),
                   (7, "not_string_map")}


def test_player_data_joins_on_name(spark):
    roster = spark.createDataFrame(
        [("ana", "red"), ("ana", "red"), ("ana", "blue"), ("bo", None), (" cy", "green"),
         ("zed", "red")], "username string, team string")
    got = sorted(pl.player_data(pl.scan_player_ids(_lookups(spark)), roster).collect(),
                 key=lambda r: (r.username, r.player_id, r.team or ""))
    assert [tuple(r) for r in got] == [
        ("ana", "p1", "blue"), ("ana", "p1", "red"), ("ana", "p7", "blue"), ("ana", "p7", "red"),
        ("bo", "p2", None), ("élo", "p3", None)]


def test_unmatched_and_conflicts(spark):
    roster = spark.createDataFrame(
        [("ANA ", "red"), ("ANA ", "red"), ("bo", "red"), ("zed", "x"), ("zed", "y"),
         ("zed", None), ("ÉLO", "z")], "username string, team string")
    ids = pl.scan_player_ids(_lookups(spark))
    got = {tuple(r) for r in pl.unmatched_roster_names(roster, ids).collect()}
    assert got == {("ANA ", 2, "ana"), ("zed", 3, None), ("ÉLO", 1, "élo")}
    conflicts = [tuple(r) for r in pl.roster_conflicts(roster).collect()]
    assert conflicts == [("zed", ["x", "y"], 3)]


def test_lookup_bodies_are_read_strictly(spark):
    # Made-up bodies: text behind the object, two objects, a repeated key, a list, a cut-off one.
    bodies = ['{"a":"x"} trailing', '{"c":"x"}{"d":"y"}', '{"e":"1","e":"2"}', '[]', '{"f":"x"', '{"g":"x"}, 1']
    lookups = spark.createDataFrame([(k, None, body) for k, body in enumerate(bodies)],
                                    "lookup_id long, requested_at timestamp, body string")
    assert [tuple(r) for r in pl.scan_player_ids(lookups).collect()] == [("e", "2")]
    reasons = {r.lookup_id: r.reason for r in pl.quarantine_lookups(lookups).collect()}
    assert reasons == {0: "invalid_json", 1: "invalid_json", 3: "not_string_map", 4: "invalid_json",
                       5: "invalid_json"}


def _edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row, before = [i], row
        for j, b in enumerate(other, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def test_likely_spellings_match_brute_force(spark):
    # Names made up for the test: short ones, letters beyond ASCII, blanks and a long one.
    draw = random.Random(5)
    names = {"".join(draw.choices("abÉ速", k=draw.randint(0, 6))) for _ in range(300)}
    names |= {"Player_1234", "player_1243", "Player_9999", " Player_123", "x" * 90, "x" * 88 + "yy", "x" * 87, "\U0001F3CE1"}
    names = sorted(names)
    roster = draw.sample(names, len(names) // 2) + ["PLAYER_1234 ", "x" * 91]
    known = draw.sample(names, len(names) // 2)
    found = pl.likely_spellings(
        spark.createDataFrame([(n, "t") for n in roster + roster[:9]] + [(None, "t")], "username string, team string"),
        spark.createDataFrame([(n, str(k)) for k, n in enumerate(known + known[:9])], "username string, player_id string"))
    expected = {(a, b, edits, b in roster) for a in set(roster) - set(known) for b in known
                if (edits := _edits(a.strip().lower(), b.strip().lower())) <= 2}
    assert len(expected) > 100
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(expected) and set(rows) == expected


def test_names_are_not_sent_with_their_shortened_forms(spark):
    # Names made up for the test.
    roster = spark.createDataFrame([("Racer1", "t")], "username string, team string")
    known = spark.createDataFrame([("Racer2", "1")], "username string, player_id string")
    plan = pl.likely_spellings(roster, known)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\[hash\(username#\d+, 42\) AS name_hash#\d+, shortened#\d+\]", plan)
