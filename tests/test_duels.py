"""Team duels: whose records are compared."""

from __future__ import annotations

from podium.operators.duels import team_entries


def test_only_players_of_several_teams_are_marked_shared(spark):
    # Players and records made up for the test.
    players = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", "x"), ("b", None)],
                                    "player_id string, team string")
    records = spark.createDataFrame([("m", "a", 1500), ("m", "b", 2500)], "map_id string, account_id string, record_time long")
    entries = team_entries(records, players).select("account_id", "team", "second", "shared").collect()
    assert sorted(map(tuple, entries)) == [("a", "x", 1, True), ("a", "y", 1, True), ("b", "x", 2, False)]
