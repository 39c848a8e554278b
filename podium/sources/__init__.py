"""Readers of the league's inputs: landed tables, CSV and JSON responses."""

from podium.sources.tables import LeagueInputs, read_inputs, read_table

__all__ = ["LeagueInputs", "read_inputs", "read_table"]
