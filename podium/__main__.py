"""Command line: run the league over a folder of landed input tables.

    python -m podium league --inputs PATH --store PATH [--force] [--master URL]
    python -m podium stream --landing GLOB --root PATH --inputs PATH [--master URL]

``league`` builds and stores the four tables (and the catalog and current
records) under ``--store`` and prints their row counts. ``stream`` processes
every landed record file not yet seen and updates the stream tables under
``--root``; run it again to pick up new files.
"""

from __future__ import annotations

import argparse
import json

from podium.plans.league import build_catalog, build_players, league_tables
from podium.session import build_session
from podium.sources.tables import read_inputs
from podium.streaming.records import LeagueStream


def _league(args) -> dict:
    spark = build_session(args.master)
    tables = league_tables(spark, read_inputs(spark, args.inputs), args.store, force=args.force)
    return {name: df.count() for name, df in tables.published().items()}


def _stream(args) -> dict:
    spark = build_session(args.master)
    inputs = read_inputs(spark, args.inputs)
    players = build_players(inputs).cache()
    catalog = build_catalog(inputs, players).cache()
    stream = LeagueStream(spark, args.landing, args.root, players, catalog, standings=True)
    stream.run_available()
    return {"current_records": stream.current().count(),
            "campaign_stats": stream.campaign_stats().count()}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    league = sub.add_parser("league", help="build and store the league tables")
    league.add_argument("--inputs", required=True, help="folder holding <table>.parquet inputs")
    league.add_argument("--store", required=True, help="folder for the stored tables")
    league.add_argument("--force", action="store_true", help="rebuild cached tables")
    league.set_defaults(run=_league)
    stream = sub.add_parser("stream", help="process newly landed record files")
    stream.add_argument("--landing", required=True, help="glob of landed record folders")
    stream.add_argument("--root", required=True, help="folder of the stream tables")
    stream.add_argument("--inputs", required=True, help="folder holding the other inputs")
    stream.set_defaults(run=_stream)
    args = parser.parse_args(argv)
    print(json.dumps(args.run(args)))


if __name__ == "__main__":
    main()
