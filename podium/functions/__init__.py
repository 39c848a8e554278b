"""Column expressions used by the league operators."""

from podium.functions.columns import (floor_div, map_level, parse_iso_timestamp,
                                      playlist_uids_in_order, trimmed_lower)

__all__ = ["floor_div", "map_level", "parse_iso_timestamp", "playlist_uids_in_order",
           "trimmed_lower"]
