"""Replace published tables in a relational database over JDBC.

All schemas are checked before any table is touched. Each table is then
dropped and recreated by Spark's JDBC writer, written by the executors in
parallel batches, and committed on its own; the first failure stops the run
and is reported as a result instead of raised. Empty strings are stored as
NULL, so every database sees the same missing values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType,
                               TimestampType)

SUPPORTED_TYPES = (StringType, LongType, IntegerType, BooleanType, TimestampType)


@dataclass
class PublishResult:
    """Outcome of a JDBC publish: whether every table was replaced."""

    ok: bool
    replaced: list[str] = field(default_factory=list)
    error: str | None = None


def unsupported_columns(tables: dict[str, DataFrame]) -> list[str]:
    """``table.column`` of every column whose type has no database mapping."""
    bad = []
    for name, df in tables.items():
        for f in df.schema.fields:
            if not isinstance(f.dataType, SUPPORTED_TYPES):
                bad.append(f"{name}.{f.name}: {f.dataType.simpleString()}")
    return bad


def empty_strings_as_null(df: DataFrame) -> DataFrame:
    """String columns with ``''`` replaced by NULL."""
    cols = [F.when(F.col(f.name) == "", F.lit(None).cast("string")).otherwise(F.col(f.name))
            .alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def sink_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
              batch_size: int = 10_000) -> PublishResult:
    """Replace each named table at ``url``; stop and report at the first error.

    Tables are created with the dialect's default text type. Where that is bounded, as in
    Oracle, create the tables first from :mod:`podium.sinks.column_types` and pass the
    property ``truncate: "true"``: the tables then keep their columns, and long points lists fit.
    """
    bad = unsupported_columns(tables)
    if bad:
        return PublishResult(False, [], "unsupported column types: " + ", ".join(bad))
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    done: list[str] = []
    for name, df in tables.items():
        try:
            empty_strings_as_null(df).write.jdbc(url, name, mode="overwrite", properties=props)
        except Exception as exc:  # a database error ends the publish as a failure
            return PublishResult(False, done, f"{name}: {type(exc).__name__}: {exc}")
        done.append(name)
    return PublishResult(True, done)
