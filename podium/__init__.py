"""Time-trial league analytics on Spark.

The package turns raw league inputs -- a team roster, landed name lookups,
campaign listings, map metadata, favorite maps and the personal-best record
feed -- into four published tables: ``player_data``, ``map_records`` (every kept
record with its points), ``map_stats`` (winner, runner-up and gap per map) and
``campaign_stats`` (team standings with a most valuable player).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
joins, aggregates and windows, so the same code scores a club or a very large
league.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources"]
