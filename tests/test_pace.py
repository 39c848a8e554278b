"""Paces against an exact solution of the same least-squares problem."""

from __future__ import annotations

import random

import numpy as np
import pytest

from podium.operators import pace
from podium.operators.pace import fit_paces

RECORDS = "map_id string, account_id string, record_time long"


def _exact(rows):
    players, maps = sorted({row[1] for row in rows}), sorted({row[0] for row in rows})
    system = np.zeros((len(rows) + len(players), len(players) + len(maps)))
    for number, (map_id, player, _) in enumerate(rows):
        system[number, players.index(player)] = system[number, len(players) + maps.index(map_id)] = 1
    system[range(len(rows), len(system)), range(len(players))] = 1
    wanted = np.append(np.log([row[2] for row in rows]), np.zeros(len(players)))
    found = np.exp(np.linalg.lstsq(system, wanted, rcond=None)[0])
    return dict(zip(players, found)), dict(zip(maps, found[len(players):]))


def _rows(factor=1):
    # Records made up for the test. One map is raced by everybody, and two players meet nobody else.
    draw, rows = random.Random(8), []
    for player in range(80):
        skill = draw.uniform(0.8, 1.6)
        for map_id in {0, *draw.sample(range(1, 25), draw.randint(0, 12))}:
            time = round(1_000 * (map_id + 20) * skill * draw.uniform(0.95, 1.05))
            rows.append((f"m{map_id}", f"p{player}", time * factor if map_id == 3 else time))
    return rows + [("far", "x", 30_000), ("far", "y", 60_000), ("alone", "z", 5_000)]


def test_paces_match_the_exact_solution(spark, tmp_path):
    rows = _rows()
    given = spark.createDataFrame(rows + [("m1", "p1000", 0), ("m2", "p1001", -5)], RECORDS)
    found = fit_paces(given, f"{tmp_path}/one")
    paces, typical = _exact(rows)
    got = {row["player_id"]: row for row in found.players.collect()}
    assert {player: row["pace"] for player, row in got.items()} == pytest.approx(paces, rel=1e-4)
    assert all(row["records"] == sum(who == player for _, who, _ in rows) for player, row in got.items())
    assert np.log([row["pace"] for row in got.values()]).sum() == pytest.approx(0, abs=1e-3)
    times = {row["map_id"]: row["typical_time"] for row in found.typical_times().collect()}
    assert times == pytest.approx(typical, rel=1e-4)
    # A map that takes everybody seven times as long changes no pace.
    longer = fit_paces(spark.createDataFrame(_rows(7), RECORDS), f"{tmp_path}/two").players.collect()
    assert {row["player_id"]: row["pace"] for row in longer} == pytest.approx(paces, rel=2e-4)


def test_no_records_give_no_paces(spark, tmp_path):
    assert fit_paces(spark.createDataFrame([], RECORDS), str(tmp_path)).players.count() == 0


def test_rounds_need_only_short_lists_of_maps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pace, "LIST_LENGTH", 5)
    rows = _rows()
    found = fit_paces(spark.createDataFrame(rows, RECORDS), str(tmp_path)).players.collect()
    assert {row["player_id"]: row["pace"] for row in found} == pytest.approx(_exact(rows)[0], rel=1e-4)
    lists = spark.read.parquet(f"{tmp_path}/raced").selectExpr("count(*)", "max(size(maps))", "sum(size(maps))").first()
    assert lists[0] > len(found) and lists[1] < 13 and lists[2] == len(rows)
