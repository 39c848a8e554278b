"""Native column expressions.

Everything here is a JVM-side expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between a map's series and its number, e.g. "Spring 2024 - 07".
LEVEL_SEPARATOR = " - "
# Map numbers 1-5 are level 0, 6-10 level 1, and so on.
LEVEL_WIDTH = 5
# Text accepted as a record timestamp: ISO 8601 date and time with a 'T', an
# optional fraction and a 'Z' or +HH:MM / -HH:MM zone.
ISO_TIMESTAMP_PATTERN = (r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
                         r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
                         r"(Z|[+-]\d{2}:\d{2})\z")


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for any long.

    ``div`` truncates toward zero; a negative remainder moves the quotient
    down by one.
    """
    d = F.lit(divisor)
    truncated = F.call_function("div", value, d)
    return truncated - F.when(value % d < 0, F.lit(1)).otherwise(F.lit(0))


def map_level(name: Column, width: int = LEVEL_WIDTH) -> Column:
    """Difficulty level of a map from the number after its first ' - '.

    The second piece of the name split on the exact separator must be an
    optional sign and ASCII digits that fit 64 bits; the level is then
    ``floor((number - 1) / width)`` with no clamping. Anything else, a null
    name included, gives -1.
    """
    piece = F.get(F.split(name, LEVEL_SEPARATOR, -1), 1)
    number = F.when(piece.rlike(r"^[+-]?[0-9]+\z"), piece.try_cast("bigint"))
    # Exact floor division in decimal, so the smallest long cannot overflow.
    level = F.floor((number.cast("decimal(20,0)") - F.lit(1)) / F.lit(width)).cast("long")
    return F.coalesce(level, F.lit(-1).cast("long"))


def parse_iso_timestamp(text: Column) -> Column:
    """UTC instant of an ISO 8601 timestamp text, or null when it is not one.

    Impossible dates and times (February 30th, hour 24, second 60) are null,
    as is any text not in the accepted layout.
    """
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def playlist_uids_in_order(playlist: Column) -> Column:
    """The map uids of a playlist in position order."""
    return F.transform(F.array_sort(playlist), lambda e: e["mapUid"])


def trimmed_lower(name: Column) -> Column:
    """A name with surrounding white space removed and Unicode lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
