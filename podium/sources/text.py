"""Scans of CSV files and landed JSON responses, always with declared schemas.

Landed responses hold one JSON document per line, so a folder of responses is
split across tasks like any other text table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StructField, StructType

from podium import schemas

# CSV options that make values round-trip exactly: doubled quotes, no trimming,
# empty strings written as empty fields.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "mode": "FAILFAST",
}


def scan_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless two-column team sheet; nothing is trimmed.

    An empty team field reads as null. Each line is one entry, so large files
    are split between tasks.
    """
    return (spark.read.options(**CSV_OPTIONS).option("header", "false").option("multiLine", "false")
            .schema(schemas.ROSTER).csv(path))


def scan_csv(spark: SparkSession, path: str, schema=schemas.CATALOG_CSV,
             multi_line: bool = True) -> DataFrame:
    """Read a CSV table with a header line and the given declared schema.

    Without ``multi_line``, for tables whose texts hold no line breaks, large files are split.
    """
    return (spark.read.options(**CSV_OPTIONS).option("header", "true").option("multiLine", multi_line)
            .option("enforceSchema", "false").schema(schema).csv(path))


def scan_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Unnest landed official-campaign listings in list order.

    One row per element of ``campaignList``: its 0-based index, name as
    landed, and the playlist's map uids in order.
    """
    doc = spark.read.schema(schemas.CAMPAIGN_LISTING).json(path)
    return (doc.select(F.posexplode("campaignList").alias("campaign_pos", "c"))
            .select(F.col("campaign_pos").cast("long"),
                    F.col("c.name").alias("name"),
                    F.coalesce(F.col("c.playlist.mapUid"),
                               F.array().cast("array<string>")).alias("map_uids")))


def scan_club_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Unnest a landed club-campaign search response in result order."""
    doc = spark.read.schema(schemas.CLUB_CAMPAIGN_LISTING).json(path)
    return (doc.select(F.posexplode("clubCampaignList").alias("result_pos", "c"))
            .select(F.col("result_pos").cast("long"),
                    F.col("c.campaignId").alias("campaign_id"),
                    F.col("c.clubId").alias("club_id"),
                    F.col("c.campaign.name").alias("name"),
                    F.coalesce(F.col("c.campaign.playlist.mapUid"),
                               F.array().cast("array<string>")).alias("map_uids")))


def scan_map_info(spark: SparkSession, path: str) -> DataFrame:
    """Unnest landed map-metadata responses, one row per listed map."""
    doc = spark.read.schema(schemas.MAP_INFO_LISTING).json(path)
    return (doc.select(F.explode("mapList").alias("m"))
            .select("m.name", "m.mapId", "m.uid", "m.author", "m.authorScore"))


def scan_favorites(spark: SparkSession, path: str, page_size: int = 1000) -> DataFrame:
    """Unnest landed favorite-map pages with their authors.

    Pages are landed one folder per page, ``<path>/page=<n>/``, each holding
    ``{"mapList": [...]}`` documents; ``list_pos = page_size * n + index``
    within the page.
    """
    schema = StructType(list(schemas.FAVORITES_PAGE.fields) + [StructField("page", LongType())])
    doc = spark.read.schema(schema).json(path)
    return (doc.select("page", F.posexplode("mapList").alias("i", "m"))
            .select((F.col("page") * page_size + F.col("i")).alias("list_pos"),
                    "m.name", "m.mapId", "m.uid", "m.author"))


def scan_records(spark: SparkSession, paths) -> DataFrame:
    """Read landed record responses -- files each holding one JSON array.

    All files are read in one scan; every array element becomes a row with
    the timestamp kept as text. A file that was cut off or is no JSON stops the
    read with an error that names it, so its records are never silently lost.
    """
    raw = (spark.read.schema(schemas.RECORD).option("multiLine", "true")
           .option("mode", "FAILFAST").json(paths))
    return raw.select("mapId", "accountId", "timestamp",
                      F.col("recordScore.time").alias("record_time"), "medal")


def scan_player_id_text(spark: SparkSession, path: str) -> DataFrame:
    """Read landed name-lookup bodies, one JSON object text per line."""
    return spark.read.text(path).withColumnRenamed("value", "body")
