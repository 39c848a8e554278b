"""The command line builds and stores the league tables."""

from __future__ import annotations

import json
import tempfile

from podium.__main__ import main
from tests.conftest import data_dir


def test_league_command(spark, capsys):
    store = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/store"
    main(["league", "--inputs", data_dir("sf0.001"), "--store", store])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(counts) == {"player_data", "map_records", "map_stats", "campaign_stats"}
    assert counts["map_records"] > 0
    stored = spark.read.parquet(f"{store}/map_stats").count()
    assert stored == counts["map_stats"]
