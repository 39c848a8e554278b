"""Column functions: map levels and timestamp parsing, odd inputs included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podium.functions import floor_div, map_level, parse_iso_timestamp, trimmed_lower

LEVELS = [
    ("A - 05", 0), ("A - 06", 1), ("A - 26", 5), ("A - 00", -1), ("A - -7", -2),
    ("A - +7", 1), ("A - 07 - B", 1), ("A - B - 07", -1), ("A-07", -1), ("A - 3.5", -1),
    ("A - 1_0", -1), (None, -1), ("$oTech - 12 $zrush", -1), ("A - ", -1), ("A -  7", -1),
    ("A - 99999999999999999999", -1), ("A - 9223372036854775807", 1844674407370955161),
    ("A - -9223372036854775808", -1844674407370955162), ("A - ٣", -1), ("Spring - 01", 0),
]


def test_map_level(spark):
    df = spark.createDataFrame([(n,) for n, _ in LEVELS], "name string")
    got = [r[0] for r in df.select(map_level(F.col("name"))).collect()]
    assert got == [lvl for _, lvl in LEVELS]


TIMES = [
    ("2026-01-02T03:04:05+02:00", dt.datetime(2026, 1, 2, 1, 4, 5)),
    ("2025-02-28T01:02:03Z", dt.datetime(2025, 2, 28, 1, 2, 3)),
    ("2025-02-28T01:02:03.5-01:30", dt.datetime(2025, 2, 28, 2, 32, 3, 500000)),
    ("2025-02-28T01:02:03.123456789Z", dt.datetime(2025, 2, 28, 1, 2, 3, 123456)),
    ("2025-02-30T00:00:00Z", None), ("2025-02-28T24:00:00Z", None),
    ("2025-02-28T23:59:60Z", None), ("2025-02-28 01:02:03Z", None),
    ("2025-02-28T01:02:03", None), ("yesterday", None), ("", None), (None, None),
    ("2025-02-28T01:02:03+0200", None),
]


def test_parse_iso_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(
        F.date_format(parse_iso_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    want = [None if w is None else w.strftime("%Y-%m-%d %H:%M:%S.%f") for _, w in TIMES]
    assert got == want


@pytest.mark.parametrize("value", [0, 999, 1000, 1999, -1, -1000, -1001, 123456789,
                                   2**63 - 1, -2**63, 9007199254740993001])
def test_floor_div(spark, value):
    got = spark.range(1).select(floor_div(F.lit(value), 1000)).first()[0]
    assert got == value // 1000


def test_trimmed_lower(spark):
    df = spark.createDataFrame([("  ÉLAN\t",), ("Bo",), ("　Cy ",)], "n string")
    assert [r[0] for r in df.select(trimmed_lower(F.col("n"))).collect()] == ["élan", "bo", "cy"]


def test_texts_with_a_line_break_behind_them_do_not_parse(spark):
    row = spark.range(1).select(map_level(F.lit("A - 07\n")).alias("level"),
                                parse_iso_timestamp(F.lit("2025-03-01T10:00:00Z\n")).alias("at")).first()
    assert tuple(row) == (-1, None)
