"""Record history, targets and changes between runs, against plain Python; all records are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from podium.operators.changes import run_changes
from podium.operators.history import league_attempts, record_history
from podium.operators.scoring import map_points
from podium.operators.targets import points_in_reach
from tests.compare import spark_rows
from tests.league_fixture import FEED_SCHEMA, T0

SCORED = "map_id string, player_id string, team string, record_time long"


def test_history_matches_a_plain_loop(spark):
    draw, rows = random.Random(11), []
    for k in range(900):
        # Few instants and times, so that several rows share one and times are equalled.
        at = T0 + dt.timedelta(hours=6 * draw.randrange(60))
        text = draw.choice([at.isoformat(), at.isoformat(), (at + dt.timedelta(hours=2)).replace(
            tzinfo=dt.timezone(dt.timedelta(hours=2))).isoformat(), None, "soon"])
        time = draw.choice([None, *range(9_000 - 10 * k // 3, 9_060 - 10 * k // 3, 7)])
        rows.append((k, T0, draw.choice(["m1", "m1", "m1", "m2", "m9", None]), draw.choice(["p1", "p2", "p3", "out"]),
                     text, (time, 0, 0), 1))
    feed = spark.createDataFrame(rows + rows[:40], FEED_SCHEMA)
    players = spark.createDataFrame([("p1",), ("p2",), ("p3",), ("p1",), (None,)], "player_id string")
    catalog = spark.createDataFrame([("m1",), ("m2",), ("m2",), ("m3",)], "map_id string")

    expected = []
    for map_id in ("m1", "m2"):
        attempts = sorted((dt.datetime.fromisoformat(text), time, player)
                          for _, _, on, player, text, (time, *_), _ in rows
                          if on == map_id and player != "out" and time and text not in (None, "soon"))
        found, seen = [], set()
        for at, time, player in attempts:
            if at not in seen and (not found or time < found[-1][3]):
                found.append([map_id, at, player, time, found[-1][3] - time if found else None, None])
            seen.add(at)
        for record, following in zip(found, found[1:]):
            record[5] = following[1]
        expected += found
    assert len(expected) > 10

    def text(at):
        return at and at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    history = spark_rows(record_history(league_attempts(feed, players, catalog)))
    assert sorted(history, key=str) == sorted(((m, text(a), p, t, i, text(h)) for m, a, p, t, i, h in expected), key=str)


def _points(rows, map_id):
    times = [time // 1000 for on, _, _, time in rows if on == map_id]
    return {(player, time): max(min(len(times), 3) - sum(second < time // 1000 for second in times), 0)
            for on, player, _, time in rows if on == map_id}


def test_targets_are_the_slowest_times_that_earn_more(spark):
    draw, rows = random.Random(3), []
    for number in range(60):
        for player in range(draw.randint(1, 6)):
            # A player on two teams has two rows that share a time.
            time = draw.randint(10_000, 14_000)
            rows += [(f"m{number}", f"p{player}", team, time) for team in ["a", "b"][:draw.randint(1, 2)]]
    found = points_in_reach(map_points(spark.createDataFrame(rows, SCORED))).collect()
    assert len({(row.map_id, row.player_id) for row in found}) == len(found)
    targets = {(row.map_id, row.player_id): row for row in found}
    for map_id, player, _, time in rows:
        points, row = _points(rows, map_id)[player, time], targets.get((map_id, player))
        most = min(sum(on == map_id for on, *_ in rows), 3)
        assert (row is None) == (points == most)
        if row is not None:
            assert (row.record_time, row.points) == (time, points) and row.target_points > points
            # At the target the player earns the promised points, a millisecond later fewer.
            for new, reached in ((row.target_time, True), (row.target_time + 1, False)):
                changed = [(on, who, team, new if (on, who) == (map_id, player) else at) for on, who, team, at in rows]
                earned = _points(changed, map_id)[player, new]
                assert earned == row.target_points if reached else earned < row.target_points


def test_changes_between_runs(spark):
    old = [("m1", "p1", 10_000, 3), ("m1", "p1", 10_000, 3), ("m1", "p2", 12_000, 2), ("m2", "p1", 9_000, 1)]
    new = [("m1", "p1", 10_000, 2), ("m1", "p2", 9_500, 3), ("m2", "p1", 9_000, 1), ("m3", "p3", 7_000, 1)]
    archived = spark.createDataFrame([(*row, "a") for row in old] + [(*row, "b") for row in new],
                                     "map_id string, player_id string, record_time long, points long, run string")
    expected = {("m1", "p1", 10_000, 10_000, 3, 2), ("m1", "p2", 12_000, 9_500, 2, 3),
                ("m3", "p3", None, 7_000, None, 1)}
    assert set(map(tuple, run_changes(archived, "a", "b").collect())) == expected
    assert set(map(tuple, run_changes(archived, "b", "a").collect())) == {
        (on, who, t2, t1, p2, p1) for on, who, t1, t2, p1, p2 in expected}
    assert run_changes(archived, "a", "a").count() == 0
    assert run_changes(archived.where(F.lit(False)), "a", "b").count() == 0
