"""The league's landed input tables, stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("roster", "name_lookups", "official_campaigns", "club_campaigns",
                "map_info", "favorites", "record_feed")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LeagueInputs:
    """Raw inputs of one league run, as lazily read DataFrames."""

    roster: DataFrame
    name_lookups: DataFrame
    official_campaigns: DataFrame
    club_campaigns: DataFrame
    map_info: DataFrame
    favorites: DataFrame
    record_feed: DataFrame


def read_inputs(spark: SparkSession, base: str) -> LeagueInputs:
    """Read every input table from the folder ``base``."""
    return LeagueInputs(**{name: read_table(spark, base, name) for name in INPUT_TABLES})
