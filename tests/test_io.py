"""Scans, sinks, the stored-table cache and publishing, on small odd inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from podium import schemas
from podium.plans.league import LeagueOptions, league_tables
from podium.plans.publish import publish_league
from podium.sinks import files
from podium.sinks.jdbc import PublishResult, empty_strings_as_null, unsupported_columns
from podium.sources import store, text
from tests.compare import spark_rows
from tests.league_fixture import golden_inputs


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="podium-test-", dir="/tmp")


def test_roster_csv_keeps_blanks_quotes_and_unicode(spark):
    folder = _fresh()
    # A made-up team sheet with awkward names.
    lines = ['"  ana ",red', '"bo, jr","blue ""b"""', 'ÇelTa,', 'ÇelTa,', 'dee,green']
    half = len(lines) // 2
    for i, chunk in enumerate((lines[:half], lines[half:])):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(chunk) + "\n")
    got = sorted(tuple(r) for r in text.scan_roster(spark, folder).collect())
    assert got == sorted([("  ana ", "red"), ("bo, jr", 'blue "b"'), ("ÇelTa", None),
                          ("ÇelTa", None), ("dee", "green")])


def test_campaign_listing_json(spark):
    folder = _fresh()
    doc = {"campaignList": [{"name": "Spring ", "playlist": [{"mapUid": "u1"}, {"mapUid": "u1"}]},
                            {"name": "Empty", "playlist": []}]}
    with open(os.path.join(folder, "listing.json"), "w") as fh:
        fh.write(json.dumps(doc) + "\n")
    got = [tuple(r) for r in text.scan_campaigns(spark, folder).orderBy("campaign_pos").collect()]
    assert got == [(0, "Spring ", ["u1", "u1"]), (1, "Empty", [])]


def test_record_arrays_over_many_files(spark):
    folder = _fresh()
    recs = [{"mapId": "m1", "accountId": "a", "timestamp": "x", "recordScore": {"time": 5},
             "medal": 1},
            {"mapId": None, "accountId": "b", "timestamp": None, "recordScore": None,
             "medal": None}]
    for i in range(3):
        with open(os.path.join(folder, f"batch-{i}.json"), "w") as fh:
            json.dump(recs if i < 2 else recs[:1], fh, indent=1)
    rows = sorted(text.scan_records(spark, folder).collect(), key=lambda r: str(r.mapId))
    assert len(rows) == 5
    assert sum(r.record_time is None for r in rows) == 2
    # A landing that stopped half-way must not pass for an empty one.
    with open(os.path.join(folder, "cut.json"), "w") as fh:
        fh.write(json.dumps(recs)[:-20])
    with pytest.raises(Exception, match="cut.json|MALFORMED"):
        text.scan_records(spark, folder).collect()


def test_sink_csv_round_trip(spark):
    folder = _fresh() + "/stats"
    # Made-up summary rows with commas, quotes, blanks, Unicode and empty strings.
    rows = [("a, \"b\"", " Spring ", "élo", 1, 2, 3, "", None, True, None, "3,2"),
            ("x", "y", "", None, None, None, "", None, None, None, "")]
    df = spark.createDataFrame(rows, schemas.MAP_STATS)
    files.sink_csv(df, folder)
    files.sink_csv(df, folder)
    back = files.read_csv_table(spark, folder, schemas.MAP_STATS)
    blank = {"": None}
    want = sorted(tuple(blank.get(v, v) if isinstance(v, str) else v for v in r) for r in rows)
    assert sorted(spark_rows(back)) == want


def test_snapshots_keep_earlier_runs(spark):
    root = _fresh()
    df = spark.createDataFrame([(1,), (2,)], "x long")
    files.sink_snapshot({"t": df}, root, "2026-01-01-00-00-00")
    files.sink_snapshot({"t": df.limit(1)}, root, "2026-01-02-00-00-00")
    counts = {(r.table, r.run): r.rows for r in files.snapshot_counts(
        spark, root, {"t": df.schema}).collect()}
    assert counts == {("t", "2026-01-01-00-00-00"): 2, ("t", "2026-01-02-00-00-00"): 1}


def test_load_or_build_reuses_and_rebuilds(spark):
    path = _fresh() + "/players"
    calls = []

    def build(n):
        def make():
            calls.append(n)
            return spark.createDataFrame([(f"u{n}", "p", "t")], schemas.PLAYER_DATA)
        return make

    assert store.load_or_build(spark, path, build(1)).first().username == "u1"
    assert store.load_or_build(spark, path, build(2)).first().username == "u1"
    assert store.load_or_build(spark, path, build(3), force=True).first().username == "u3"
    os.remove(os.path.join(path, store.COMMIT_MARKER))  # as if a run stopped before its commit
    assert store.load_or_build(spark, path, build(4)).first().username == "u4"
    assert calls == [1, 3, 4]


def test_jdbc_checks_types_and_blanks(spark):
    df = spark.createDataFrame([("", 1.5)], "s string, d double")
    assert unsupported_columns({"t": df}) == ["t.d: double"]
    assert empty_strings_as_null(df.select("s")).first().s is None


@pytest.mark.parametrize("ok", [True, False])
def test_publish_archives_only_after_success(spark, ok):
    root = _fresh()
    tables = league_tables(spark, golden_inputs(spark), root + "/store")
    seen = {}

    def write(published):
        seen.update(published)
        return PublishResult(ok, list(published) if ok else [], None if ok else "boom")

    row = publish_league(spark, tables, write, root + "/archive",
                         dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)).first()
    assert set(seen) == {"player_data", "map_records", "map_stats", "campaign_stats"}
    assert row.run_label == "2026-01-02-03-04-05"
    assert row.published is ok
    assert row.record_count == (16 if ok else 0)
    assert os.path.exists(root + "/archive") is ok


def test_lookup_bodies_landed_as_text(spark):
    from podium.operators.players import quarantine_lookups, scan_player_ids
    folder = _fresh()
    # Made-up landed lookup responses, one JSON object per line; one is cut off.
    with open(os.path.join(folder, "lookups.txt"), "w", encoding="utf-8") as fh:
        fh.write('{"ana": "p1", "\\u00e9lo": "p2"}\n{"bo": "p3"\n{"élo": "p2"}\n')
    bodies = text.scan_player_id_text(spark, folder)
    assert {tuple(r) for r in scan_player_ids(bodies).collect()} == {("ana", "p1"), ("élo", "p2")}
    numbered = bodies.selectExpr("0 AS lookup_id", "current_timestamp() AS requested_at", "body")
    assert [r.reason for r in quarantine_lookups(numbered).collect()] == ["invalid_json"]


def test_options_of_one_run_do_not_reach_the_next(spark, tmp_path):
    inputs = golden_inputs(spark)
    first = league_tables(spark, inputs, str(tmp_path), LeagueOptions(include_training=False))
    assert "Training" not in {r.campaign for r in first.map_catalog.collect()}
    second = league_tables(spark, inputs, str(tmp_path))
    assert "Training" in {r.campaign for r in second.map_catalog.collect()}


def test_snapshots_are_compressed_and_read_beside_plain_ones(spark):
    root = _fresh()
    # Made-up texts with a line break, a comma and quotes.
    df = spark.createDataFrame([("a\nb",), ('c, "d"',)], "x string")
    files.sink_csv(df, f"{root}/t/run=2026-01-01-00-00-00")
    files.sink_snapshot({"t": df}, root, "2026-01-02-00-00-00")
    names = [n for n in os.listdir(f"{root}/t/run=2026-01-02-00-00-00") if n.startswith("part-")]
    assert names and all(n.endswith(".csv.gz") for n in names)
    read = files.read_snapshots(spark, root, {"t": df.schema})["t"]
    assert sorted(r.x for r in read.collect()) == sorted(['a\nb', 'c, "d"'] * 2)
