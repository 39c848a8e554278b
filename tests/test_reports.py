"""Reports checked against brute force on the whole tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from podium.operators import reports
from podium.operators.records import upsert_records
from podium.plans import jobs
from podium.sources.tables import read_table
from tests.conftest import data_dir


def test_time_quantiles_within_one_percent_of_rank(spark):
    base = data_dir("sf0.01")
    current = upsert_records(read_table(spark, base, "record_feed"))
    got = {r.map_id: r for r in reports.approx_time_quantiles(current).collect()}
    times = {}
    for r in current.select("map_id", "record_time").collect():
        times.setdefault(r.map_id, []).append(r.record_time)
    assert set(got) == set(times)
    for map_id, values in times.items():
        values.sort()
        n = len(values)
        row = got[map_id]
        assert row.n == n
        assert row.p10 <= row.p50 <= row.p90
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            exact = math.ceil(q * n)
            tolerance = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tolerance


def test_distinct_players_are_exact_at_every_size(spark):
    small = spark.createDataFrame([("a", "p"), ("a", "p"), ("a", "q"), ("a", None)],
                                  "campaign string, player_id string")
    large = spark.range(5_000).select(F.lit("b").alias("campaign"),
                                      (F.col("id") % 2_500).cast("string").alias("player_id"))
    got = reports.approx_players_per_campaign(small.union(large)).collect()
    assert {tuple(row) for row in got} == {("a", 2), ("b", 2_500)}


def test_field_size_summary_has_every_class(spark):
    catalog = spark.createDataFrame([("m1",), ("m2",), ("m2",), ("m3",)], "map_id string")
    restricted = spark.createDataFrame([("m1", "a"), ("m1", "b"), ("m3", "a"), ("m9", "a")],
                                       "map_id string, account_id string")
    got = {tuple(r) for r in reports.field_size_summary(catalog, restricted).collect()}
    assert got == {("0", 1, 0), ("1", 1, 1), ("2", 1, 2), ("3+", 0, 0)}
