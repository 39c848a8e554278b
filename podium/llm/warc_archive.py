"""Web pages as WARC records in a content-addressed archive.

Every distinct payload is stored once, under its SHA-256 digest; the records' exact
header blocks are stored apart. Joining them gives back the original records. Among
records with the same large payload, one is the ``response`` and the others are
``revisit`` records that refer to it.

An archive is two Parquet tables: ``records`` (record number, digest, header block)
and ``payloads`` (digest, payload).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1_000
LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(number: Column) -> Column:
    """The record id of a page."""
    return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))


def header_block(record_type: Column, fields: list[tuple[str, Column]]) -> Column:
    """A WARC header block with its closing empty line; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), record_type),
                                *lines), F.lit(LINE + LINE))


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES,
                  written_at: dt.datetime | None = None) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into a new archive at ``path``.

    A null html is an empty payload; a null url has no target line, and line breaks in a url
    are percent-encoded. Of records with equal payloads of at least ``revisit_bytes``, the one
    with the largest page_id is the response. Rows that repeat a page_id and its payload are
    equal records; rows without a page_id are left out, as a record needs an id. All records
    carry the date ``written_at``, now if it is not given.
    """
    date = (written_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("size"))
    # The largest page_id of each digest answers for the payload; only ids are shuffled for it.
    holders = rows.groupBy("digest").agg(F.max("page_id").alias("holder"))
    records = rows.select("page_id", "url", "digest", "size", F.sha1("payload").alias("sha1")).join(
        holders, "digest")
    revisits = (F.col("size") >= revisit_bytes) & (F.col("page_id") != F.col("holder"))
    headers = header_block(F.when(revisits, "revisit").otherwise("response"), [
        ("WARC-Record-ID", record_uri(F.col("page_id"))),
        ("WARC-Date", F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisits, record_uri(F.col("holder")))),
        ("WARC-Profile", F.when(revisits, REVISIT_PROFILE)),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisits, "0").otherwise(F.col("size").cast("string")))])
    records.select("page_id", "digest", headers.alias("header")).write.parquet(f"{path}/records")
    holders = holders.select(F.col("holder").alias("page_id"), "digest")
    (rows.select("page_id", "digest", "payload").join(holders, ["page_id", "digest"], "left_semi")
     .dropDuplicates(["page_id", "digest"]).select("digest", "payload").write.parquet(f"{path}/payloads"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header field, or null where the block has none."""
    value = F.regexp_extract(header, rf"(?:^|\r\n){name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the records of an archive: one row per record.

    Returns page_id, record_type, refers_to (a page_id or null), target_uri, header, payload (of
    revisits too), payload_bytes, payload_digest (SHA-1 of the payload as read) and ``intact``,
    true if the payload matches both its address and the digest in the header.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("digest")).alias("matches"))
    records = spark.read.parquet(f"{path}/records").join(payloads, "digest")
    number = F.regexp_extract(header_field(F.col("header"), "WARC-Refers-To"), r"page:(-?\d+)>", 1)
    return records.select(
        "page_id", header_field(F.col("header"), "WARC-Type").alias("record_type"),
        number.cast("long").alias("refers_to"),
        header_field(F.col("header"), "WARC-Target-URI").alias("target_uri"),
        "header", "payload", "payload_bytes", "payload_digest",
        (F.col("matches") & (header_field(F.col("header"), "WARC-Payload-Digest")
                             == F.concat(F.lit("sha1:"), "payload_digest"))).alias("intact"))


def record_bytes(records: DataFrame) -> DataFrame:
    """The records as they stand in a WARC file: header block, payload unless a revisit, two line ends."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat(
        F.encode("header", "UTF-8"), body, F.lit((LINE + LINE).encode())).alias("record"))
