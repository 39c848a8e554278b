"""Suggested maps against a plain search through all maps; all records are made up."""

from __future__ import annotations

import math
import random

import pytest

from podium.operators.pace import Paces
from podium.operators.suggestions import next_maps

RECORDS = "map_id string, account_id string, record_time long"


def test_suggestions_match_a_plain_search(spark, tmp_path):
    draw, times = random.Random(4), {}
    paces = {f"p{k}": draw.uniform(0.7, 1.5) for k in range(50)}
    for number in range(150):
        # Some maps have one record or two, and one player has raced most of them.
        for player in {*draw.sample(sorted(paces), draw.choice([1, 2, 3, 5])), *(["p0"] if number % 10 else [])}:
            times[f"m{number}", player] = round((20 + number % 30) * 1_000 * paces[player] * draw.uniform(0.97, 1.03))
    counts = {player: sum(who == player for _, who in times) for player in paces}
    fitted = Paces(
        spark.createDataFrame([(player, counts[player], pace) for player, pace in paces.items() if counts[player]],
                              "player_id string, records long, pace double"),
        spark.createDataFrame([(*key, math.log(time)) for key, time in times.items()],
                              "map_id string, player_id string, log_time double"))
    records = spark.createDataFrame([(*key, time) for key, time in times.items()] + [("m1", "zero", 0)], RECORDS)
    found = {(row.player_id, row.place): row for row in next_maps(records, fitted, f"{tmp_path}/some").collect()}

    fields = {}
    for (map_id, player), time in times.items():
        fields.setdefault(map_id, []).append((player, time))
    expected = {}
    for player, pace in paces.items():
        offers = []
        for map_id, field in fields.items():
            time = pace * math.exp(sum(math.log(t / paces[who]) for who, t in field) / len(field))
            points = min(len(field) + 1, 3) - sum(t // 1000 < time // 1000 for _, t in field)
            if counts[player] and points > 0 and player not in dict(field):
                offers.append((-points, len(field), map_id, time))
        expected |= {(player, place): offer for place, offer in enumerate(sorted(offers)[:5], 1)}
    assert len(expected) > 200 and set(found) == set(expected)
    for key, (points, _, map_id, time) in expected.items():
        assert (found[key].map_id, found[key].expected_points) == (map_id, -points)
        assert found[key].expected_time == pytest.approx(time)


def test_no_records_give_no_suggestions(spark, tmp_path):
    nobody = Paces(spark.createDataFrame([], "player_id string, records long, pace double"),
                   spark.createDataFrame([], "map_id string, player_id string, log_time double"))
    assert next_maps(spark.createDataFrame([], RECORDS), nobody, f"{tmp_path}/none").count() == 0


def test_maps_between_two_points_are_not_all_looked_at(spark, tmp_path):
    # A player of pace 1 would be just in time on every second one of these maps, so their points are unsettled.
    times = {(f"m{number:03}", f"p{k}"): (30_000 if number % 2 else 20_990) + k for number in range(400) for k in range(3)}
    fitted = Paces(
        spark.createDataFrame([(f"p{k}", 400, 1.0) for k in range(3)] + [("new", 1, 1.0)],
                              "player_id string, records long, pace double"),
        spark.createDataFrame([(*key, math.log(time)) for key, time in {**times, ("own", "new"): 9_000}.items()],
                              "map_id string, player_id string, log_time double"))
    records = spark.createDataFrame([(*key, time) for key, time in times.items()] + [("own", "new", 9_000)], RECORDS)
    found = next_maps(records, fitted, str(tmp_path)).where("player_id = 'new'").orderBy("place").collect()
    assert [(row.map_id, row.expected_points) for row in found] == [(f"m{number:03}", 3) for number in range(5)]
    offers = spark.read.parquet(f"{tmp_path}/offers")
    assert offers.groupBy("step", "page").count().agg({"count": "max"}).first()[0] <= 20
