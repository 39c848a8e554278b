"""CSV folders and run-labelled snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from podium.sources.text import scan_csv

# Writer options that let every value read back unchanged: no trimming, quotes
# doubled, empty strings as empty fields, microsecond timestamps with offsets.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "encoding": "UTF-8",
}


def sink_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Replace the folder ``path`` with ``df`` as headed CSV, no index column."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`sink_csv` back with its schema."""
    return scan_csv(spark, path, schema)


def run_label(run_time: dt.datetime) -> str:
    """The run label of a run time: ``yyyy-MM-dd-HH-mm-ss`` in UTC.

    A naive run time is taken as UTC.
    """
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    return run_time.astimezone(dt.timezone.utc).strftime("%Y-%m-%d-%H-%M-%S")


def sink_snapshot(tables: dict[str, DataFrame], root: str, label: str) -> None:
    """Write each table as gzipped CSV under ``<root>/<table>/run=<label>``; earlier runs stay."""
    for name, df in tables.items():
        sink_csv(df, f"{root.rstrip('/')}/{name}/run={label}", compression="gzip")


def read_snapshots(spark: SparkSession, root: str,
                   schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Each archived table as one table partitioned by ``run``."""
    out = {}
    for name, schema in schemas.items():
        with_run = StructType(list(schema.fields) + [StructField("run", StringType())])
        out[name] = scan_csv(spark, f"{root.rstrip('/')}/{name}", with_run)
    return out


def snapshot_counts(spark: SparkSession, root: str,
                    schemas: dict[str, StructType]) -> DataFrame:
    """Rows per (table, run) found in the archive."""
    parts = [df.groupBy("run").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "run", "rows")
             for name, df in read_snapshots(spark, root, schemas).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
