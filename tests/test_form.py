"""Weekly team form against scoring the league anew for every week."""

from __future__ import annotations

import datetime as dt
import random
from podium.operators.form import second_points, team_form, weekly_seconds
from podium.operators.scoring import map_points
from podium.plans.league import build_catalog, build_players
from tests.league_fixture import T0, golden_inputs


def _feed():
    # Records made up for the test: players improve, get slower and tie over four weeks; some
    # rows repeat, some have no readable time of setting, and one takes effect on a week's border.
    draw, rows = random.Random(5), []
    for k in range(70):
        fetched = T0 + dt.timedelta(days=draw.randrange(26), minutes=k)
        text = draw.choice([(fetched - dt.timedelta(days=draw.randrange(4))).isoformat(), "unknown", None])
        time = draw.randrange(9_000, 14_000)
        rows.append((k, fetched, draw.choice(["m1", "m2", "m5", "m7", "m9"]), f"p{draw.randint(1, 6)}",
                     text, (time, time, 0), draw.choice([1, None])))
    rows.append((80, T0 + dt.timedelta(days=20), "m1", "p5", "2025-01-06T00:00:00+00:00", (8_000, 0, 0), 4))
    return rows + rows[:9]


def test_rows_made_for_every_week_are_not_sent(spark):
    inputs = golden_inputs(spark)
    players = build_players(inputs).cache()
    catalog = build_catalog(inputs, players).cache()
    weekly = weekly_seconds(inputs.record_feed, players, catalog)
    plan = second_points(weekly, catalog)._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first.
    made = plan.index("Generate explode(weeks")
    assert "Window" in plan[:made] and "Exchange" not in plan[:made]
