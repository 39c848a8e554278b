"""Database column types hold the longest value of each column."""

from __future__ import annotations

import pytest

from podium.schemas import PUBLISHED
from podium.sinks.column_types import create_statements, database_columns


def test_types_follow_the_longest_value_in_bytes(spark):
    texts = spark.createDataFrame(
        [("é" * 100, "é" * 101, "a" * 4000, "1,2" * 2_000, None, ""), ("a", None, "b", "c", None, None)],
        "fits string, over string, wide string, points string, none string, empty string")
    other = spark.createDataFrame([], PUBLISHED["map_stats"]).select("gap", "untied", "username")
    found = database_columns({"texts": texts, "other": other})
    assert found.columns == ["table_name", "column_name", "position", "longest", "column_type"]
    assert sorted(map(tuple, found.collect())) == [
        ("other", "gap", 1, None, "NUMBER"), ("other", "untied", 2, None, "NUMBER"),
        ("other", "username", 3, 0, "VARCHAR2(200)"),
        ("texts", "empty", 6, 0, "VARCHAR2(200)"), ("texts", "fits", 1, 200, "VARCHAR2(200)"),
        ("texts", "none", 5, 0, "VARCHAR2(200)"), ("texts", "over", 2, 202, "VARCHAR2(4000)"),
        ("texts", "points", 4, 6000, "CLOB"), ("texts", "wide", 3, 4000, "VARCHAR2(4000)")]
    assert create_statements(found)["other"] == (
        'CREATE TABLE "other" ("gap" NUMBER, "untied" NUMBER, "username" VARCHAR2(200))')


def test_unknown_types_are_refused(spark):
    with pytest.raises(TypeError, match="t.x: no database type for double"):
        database_columns({"t": spark.createDataFrame([(1.5,)], "x double")})
