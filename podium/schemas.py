"""Declared schemas of the league's inputs and published tables.

Every scan uses one of these instead of schema inference, so an empty or
partial input still yields a table of the right shape.
"""

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

PLAYLIST_ENTRY = StructType([
    StructField("position", IntegerType()),
    StructField("mapUid", StringType()),
])

# Landed responses of the game's web service, one JSON document per line.
CAMPAIGN_LISTING = StructType([
    StructField("campaignList", ArrayType(StructType([
        StructField("name", StringType()),
        StructField("playlist", ArrayType(StructType([
            StructField("mapUid", StringType())]))),
    ]))),
])

CLUB_CAMPAIGN_LISTING = StructType([
    StructField("clubCampaignList", ArrayType(StructType([
        StructField("campaignId", LongType()),
        StructField("clubId", LongType()),
        StructField("campaign", StructType([
            StructField("name", StringType()),
            StructField("playlist", ArrayType(StructType([
                StructField("mapUid", StringType())]))),
        ])),
    ]))),
])

MAP_INFO_LISTING = StructType([
    StructField("mapList", ArrayType(StructType([
        StructField("name", StringType()),
        StructField("mapId", StringType()),
        StructField("uid", StringType()),
        StructField("author", StringType()),
        StructField("authorScore", LongType()),
        StructField("goldScore", LongType()),
        StructField("silverScore", LongType()),
        StructField("bronzeScore", LongType()),
    ]))),
])

FAVORITES_PAGE = StructType([
    StructField("mapList", ArrayType(StructType([
        StructField("name", StringType()),
        StructField("mapId", StringType()),
        StructField("uid", StringType()),
        StructField("author", StringType()),
    ]))),
])

# One element of a landed record response (a top-level JSON array).
RECORD = StructType([
    StructField("mapId", StringType()),
    StructField("accountId", StringType()),
    StructField("timestamp", StringType()),
    StructField("recordScore", StructType([
        StructField("time", LongType()),
        StructField("score", LongType()),
        StructField("respawnCount", IntegerType()),
    ])),
    StructField("medal", LongType()),
])

ROSTER = StructType([
    StructField("username", StringType()),
    StructField("team", StringType()),
])

CATALOG_CSV = StructType([
    StructField("campaign", StringType()),
    StructField("map_name", StringType()),
    StructField("map_id", StringType()),
    StructField("map_uid", StringType()),
])

PLAYER_DATA = StructType([
    StructField("username", StringType()),
    StructField("player_id", StringType()),
    StructField("team", StringType()),
])

CATALOG = StructType([
    StructField("campaign", StringType()),
    StructField("map_name", StringType()),
    StructField("map_id", StringType()),
    StructField("map_uid", StringType()),
    StructField("source", IntegerType()),
    StructField("campaign_pos", LongType()),
    StructField("map_pos", LongType()),
])

MAP_RECORDS = StructType([
    StructField("map_id", StringType()),
    StructField("map_level", LongType()),
    StructField("map_name", StringType()),
    StructField("player_id", StringType()),
    StructField("username", StringType()),
    StructField("team", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("record_time", LongType()),
    StructField("record_medal", LongType()),
    StructField("campaign", StringType()),
    StructField("points", LongType()),
])

MAP_STATS = StructType([
    StructField("map_name", StringType()),
    StructField("campaign", StringType()),
    StructField("username", StringType()),
    StructField("best_time", LongType()),
    StructField("record_medal", LongType()),
    StructField("points", LongType()),
    StructField("second_user", StringType()),
    StructField("gap", LongType()),
    StructField("multi_user", BooleanType()),
    StructField("untied", BooleanType()),
    StructField("points_str", StringType()),
])

CAMPAIGN_STATS = StructType([
    StructField("campaign", StringType()),
    StructField("team", StringType()),
    StructField("points", LongType()),
    StructField("mvp", StringType()),
    StructField("mvp_points", LongType()),
])

PUBLISHED = {
    "player_data": PLAYER_DATA,
    "map_records": MAP_RECORDS,
    "map_stats": MAP_STATS,
    "campaign_stats": CAMPAIGN_STATS,
}
