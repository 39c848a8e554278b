"""Where stored tables go when no checkpoint folder is set."""

from __future__ import annotations

import time

import pytest

from podium.session import default_dir, shuffles_released


def test_local_runs_get_a_private_folder(spark):
    assert default_dir(spark, "local[4]") != default_dir(spark, "local[4]")


def test_cluster_without_shared_storage_asks_for_the_setting(spark):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        default_dir(spark, "yarn")


def test_finished_queries_leave_no_shuffle_files(spark, tmp_path):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        found = files.getAllFiles()
        return {name for k in range(found.size()) if (name := found.apply(k).getName()).startswith("shuffle_")}

    before = shuffled()
    with shuffles_released(spark):
        spark.range(1000).repartition(3, "id").write.parquet(f"{tmp_path}/table")
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
