"""Database column types that hold every value of the published tables.

A JDBC writer gives all text columns one default type, which some databases make too short for
a busy map's points list. Here each text column is measured and gets the smallest type that
fits. ``create_statements`` turns the result into empty tables for the writer to fill.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegerType, LongType, StringType, TimestampType

NUMBER, TIMESTAMP, LONG_TEXT = "NUMBER", "TIMESTAMP WITH TIME ZONE", "CLOB"
#: Text types by the bytes they hold; longer text is a CLOB.
TEXT_BYTES = (200, 4000)


def _fixed_type(table: str, column: str, kind: DataType) -> str | None:
    if isinstance(kind, (LongType, IntegerType, BooleanType)):
        return NUMBER
    if isinstance(kind, TimestampType):
        return TIMESTAMP
    if isinstance(kind, StringType):
        return None
    raise TypeError(f"{table}.{column}: no database type for {kind.simpleString()}")


def _measured(name: str, table: DataFrame) -> DataFrame:
    """One row per column; a single pass finds the longest value of every text column."""
    fixed = [_fixed_type(name, field.name, field.dataType) for field in table.schema.fields]
    longest = [F.lit(None).cast("long") if kind else F.coalesce(F.max(F.octet_length(f"`{column}`")), F.lit(0)).cast("long")
               for column, kind in zip(table.columns, fixed)]
    columns = F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(place).alias("position"),
                                 F.col(f"longest_{place}").alias("longest"), F.lit(kind).cast("string").alias("fixed"))
                        for place, (column, kind) in enumerate(zip(table.columns, fixed), 1)])
    measured = table.agg(*[value.alias(f"longest_{place}") for place, value in enumerate(longest, 1)])
    text = F.lit(LONG_TEXT)
    for size in sorted(TEXT_BYTES, reverse=True):
        text = F.when(F.col("longest") <= size, F.lit(f"VARCHAR2({size})")).otherwise(text)
    return (measured.select(F.inline(columns))
            .select(F.lit(name).alias("table_name"), "column_name", "position", "longest",
                    F.coalesce("fixed", text).alias("column_type")))


def database_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """The database type of each column of the named tables.

    Returns table_name, column_name, position (from 1), longest (the most UTF-8 bytes of a text
    value, 0 where all are null or empty; null for other columns) and column_type. A column
    that is not text, a whole number, a flag or a timestamp raises a TypeError.
    """
    return reduce(DataFrame.unionAll, [_measured(name, table) for name, table in tables.items()])


def create_statements(columns: DataFrame) -> dict[str, str]:
    """A CREATE TABLE statement per table of :func:`database_columns`."""
    found: dict[str, list[str]] = {}
    for row in columns.orderBy("table_name", "position").collect():
        found.setdefault(row["table_name"], []).append(f'"{row["column_name"]}" {row["column_type"]}')
    return {table: f'CREATE TABLE "{table}" ({", ".join(parts)})' for table, parts in found.items()}
