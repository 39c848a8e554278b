"""Landed records: validation, the current personal best, and league filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import map_level, parse_iso_timestamp

CURRENT_COLUMNS = ["map_id", "account_id", "record_time", "record_medal", "set_at",
                   "fetched_at"]
RECORD_COLUMNS = ["map_id", "map_level", "map_name", "player_id", "username", "team",
                  "timestamp", "record_time", "record_medal", "campaign"]
# Medal codes: 0 none, 1 bronze, 2 silver, 3 gold, 4 author.
MEDAL_MIN, MEDAL_MAX = 0, 4
# Begins the short form of an id that is no uuid; longer than the 16 bytes of one that is.
OTHER_ID = "another kind of id "


def parse_timestamps(record_feed: DataFrame) -> DataFrame:
    """Each distinct non-null timestamp text with the UTC instant it denotes."""
    return (record_feed.select(F.col("timestamp").alias("text")).where(F.col("text").isNotNull())
            .distinct()
            .select("text", parse_iso_timestamp(F.col("text")).alias("set_at")))


def validate_record_feed(record_feed: DataFrame) -> DataFrame:
    """Landed rows that fail a basic check, with the first failing check."""
    ts = F.col("timestamp")
    medal = F.col("medal")
    reason = (F.when(F.col("mapId").isNull(), "no_map")
              .when(F.col("accountId").isNull(), "no_account")
              .when(F.col("recordScore.time").isNull(), "no_time")
              .when(parse_iso_timestamp(ts).isNull(), "bad_timestamp")
              .when(medal.isNull() | (medal < MEDAL_MIN) | (medal > MEDAL_MAX), "bad_medal"))
    return (record_feed
            .select("batch_id", "fetched_at", "mapId", "accountId", "timestamp",
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def usable_records(record_feed: DataFrame) -> DataFrame:
    """Landed rows that name a map, an account and a time, in current-table columns."""
    return (record_feed
            .where(F.col("mapId").isNotNull() & F.col("accountId").isNotNull()
                   & F.col("recordScore.time").isNotNull())
            .select(F.col("mapId").alias("map_id"),
                    F.col("accountId").alias("account_id"),
                    F.col("recordScore.time").alias("record_time"),
                    F.col("medal").alias("record_medal"),
                    F.col("timestamp").alias("set_at_text"),
                    "fetched_at"))


def precedence(medal: bool = True, text: bool = True) -> F.Column:
    """Sort key whose smallest value is the row that wins for a (map, account).

    Latest fetch first, then the faster time, then the larger medal (missing
    last), then the smaller timestamp text (missing last). Bitwise negation
    reverses an order without overflow. The time of the winning row does not
    depend on ``medal`` and ``text``, nor its medal on ``text``: who needs
    neither can leave them out.
    """
    key = [F.bitwise_not(F.unix_micros("fetched_at")).alias("fetch"), F.col("record_time").alias("time")]
    if medal or text:
        key += [F.col("record_medal").isNull().alias("no_medal"), F.bitwise_not(F.col("record_medal")).alias("medal")]
    if text:
        key += [F.col("set_at_text").isNull().alias("no_text"), F.col("set_at_text").alias("text")]
    return F.struct(*key)


def merge_current(rows: DataFrame) -> DataFrame:
    """Reduce usable rows to one per (map_id, account_id).

    The winning row is picked by a minimum over a total order, so the merge is
    associative, commutative and idempotent: repeated rows change nothing and
    batches merge in any order or grouping. It plans as a partial aggregate,
    so a much-repeated (map, account) pair is reduced inside each task before
    the shuffle.
    """
    return winning_rows(rows.groupBy("map_id", "account_id").agg(F.min(precedence()).alias("best")))


def winning_rows(best: DataFrame) -> DataFrame:
    """The rows that smallest sort keys, in column ``best``, belong to.

    A sort key holds all of its row, so no second copy of the row has to travel with it.
    """
    return best.select("map_id", "account_id", F.col("best.time").alias("record_time"),
                       F.bitwise_not("best.medal").alias("record_medal"), F.col("best.text").alias("set_at_text"),
                       F.timestamp_micros(F.bitwise_not("best.fetch")).alias("fetched_at"))


def finish_current(merged: DataFrame) -> DataFrame:
    """Current-table columns, with the timestamp text parsed."""
    return merged.select("map_id", "account_id", "record_time", "record_medal",
                         parse_iso_timestamp(F.col("set_at_text")).alias("set_at"),
                         "fetched_at")


def upsert_records(record_feed: DataFrame) -> DataFrame:
    """The current personal best per (map_id, account_id) over the whole feed."""
    return finish_current(merge_current(usable_records(record_feed)))


def short_id(account: str) -> F.Column:
    """A key that is equal only for equal account ids, in 16 bytes for a uuid and not in 36."""
    uuid = F.col(account).rlike("^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
    other = F.concat(F.lit(OTHER_ID), F.col(account)).cast("binary")
    return F.when(uuid, F.unhex(F.replace(F.col(account), F.lit("-"), F.lit("")))).otherwise(other)


def long_id(key: str) -> F.Column:
    """The id that a :func:`short_id` was made from."""
    digits = F.lower(F.hex(key))
    uuid = F.concat_ws("-", *[F.substring(digits, start, length)
                              for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return F.when(F.octet_length(key) == 16, uuid).otherwise(
        F.substring(F.col(key).cast("string"), len(OTHER_ID) + 1, 2**31 - 1))


def current_with_players(record_feed: DataFrame, players: DataFrame) -> DataFrame:
    """:func:`upsert_records` with a column ``players``: username and team of each of the account's player rows.

    It is null for outsiders. The rows of an account are brought together once, for the merge and
    to meet its players, so that the records need not be sent again to be joined with them.
    """
    people = players.groupBy(short_id("player_id").alias("account_id")).agg(
        F.collect_list(F.struct("username", "team")).alias("players"))
    rows = (usable_records(record_feed).withColumns({"map_id": short_id("map_id"), "account_id": short_id("account_id")})
            .repartition("account_id"))
    merged = finish_current(merge_current(rows)).join(people, "account_id", "left")
    return merged.select(long_id("map_id").alias("map_id"), long_id("account_id").alias("account_id"),
                         *CURRENT_COLUMNS[2:], "players")


def numbered_maps(catalog: DataFrame) -> DataFrame:
    """Each map of the catalog with a number. Store the result: the numbers may differ when it is made again."""
    return (catalog.where("map_id is not null").select("map_id").distinct()
            .withColumn("map_number", F.monotonically_increasing_id()))


def league_rows(record_feed: DataFrame, players: DataFrame, maps: DataFrame) -> DataFrame:
    """Usable rows of league players on catalog maps, with short keys: map_number and account.

    All these rows have to be sent to meet the others of their player. Ids are most of a row, so
    they are sent as a number and a :func:`short_id`. ``maps`` are the stored :func:`numbered_maps`.
    """
    rows = (usable_records(record_feed).join(maps, "map_id")
            .select("map_number", short_id("account_id").alias("account"), "record_time", "record_medal",
                    "set_at_text", "fetched_at"))
    return rows.join(players.select(short_id("player_id").alias("account")), "account", "left_semi")


def league_records(record_feed: DataFrame, players: DataFrame, catalog: DataFrame, maps: DataFrame,
                   columns: list[str]) -> DataFrame:
    """The ``columns`` of :func:`project_records` for the current records of the league.

    Only what these columns need is sent: a time needs neither the medal nor the timestamp text.
    """
    medal, text = "record_medal" in columns, "timestamp" in columns
    best = (league_rows(record_feed, players, maps).groupBy("map_number", "account")
            .agg(F.min(precedence(medal, text)).alias("best")))
    current = best.select("map_number", "account", F.col("best.time").alias("record_time"),
                          *[F.bitwise_not("best.medal").alias("record_medal")] * medal,
                          *[parse_iso_timestamp(F.col("best.text")).alias("timestamp")] * text)
    people = players.select(short_id("player_id").alias("account"), "player_id", "username", "team")
    listings = catalog.withColumn("map_level", map_level(F.col("map_name")))
    return (current.join(people, "account").join(maps, "map_number").join(listings, "map_id").select(*columns))


def upsert_league_records(record_feed: DataFrame, players: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """The current personal best per (map_id, account_id) of league players, on the maps of ``catalog`` if given.

    Other maps and accounts are left out before the merge. Where there are too many players to send to
    every task, this sends the rows by account, and the merge and a join with the players
    find them in place.
    """
    accounts = players.select(F.col("player_id").alias("account_id"))
    rows = usable_records(record_feed)
    if catalog is not None:
        rows = rows.join(catalog.select("map_id"), "map_id", "left_semi")
    return finish_current(merge_current(rows.join(accounts, "account_id", "left_semi")))


def restrict_records(current: DataFrame, players: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current records of league players on catalog maps; each record once.

    Outsiders are removed before scoring so they never take a rank.
    """
    accounts = players.select(F.col("player_id").alias("account_id"))
    maps = catalog.select("map_id")
    return (current.join(accounts, "account_id", "left_semi")
            .join(maps, "map_id", "left_semi")
            .select(*CURRENT_COLUMNS))


def project_records(current: DataFrame, catalog: DataFrame, players: DataFrame | None,
                    keep_order: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every kept record with its catalog row and player row.

    Inner joins imply the league filter of :func:`restrict_records`; a map
    listed twice or a player on two teams gives one row per match. With
    ``keep_order`` the catalog order columns ride along for tie-breaking, as do
    the ``extra`` columns of ``current``. Without ``players``, ``current`` comes
    from :func:`current_with_players`.
    """
    maps = catalog.select("map_id", "map_name", "campaign", "source", "campaign_pos",
                          "map_pos", map_level(F.col("map_name")).alias("map_level"))
    if players is None:
        rows = current.select("*", F.inline("players"))
    else:
        rows = current.join(players.select(F.col("player_id").alias("account_id"), "username", "team"), "account_id")
    joined = rows.join(maps, "map_id", "inner")
    cols = [F.col("map_id"), F.col("map_level"), F.col("map_name"),
            F.col("account_id").alias("player_id"), F.col("username"), F.col("team"),
            F.col("set_at").alias("timestamp"), F.col("record_time"),
            F.col("record_medal"), F.col("campaign")]
    if keep_order:
        cols += [F.col("source"), F.col("campaign_pos"), F.col("map_pos")]
    return joined.select(*cols, *extra)


# Medal thresholds of a map, best medal first, with the medal code each earns.
MEDAL_THRESHOLDS = [("authorScore", 4), ("goldScore", 3), ("silverScore", 2),
                    ("bronzeScore", 1)]
MEDAL_CHECK_COLUMNS = ["map_id", "account_id", "record_time", "record_medal",
                       "earned_medal", "status"]


def map_thresholds(map_info: DataFrame, favorites: DataFrame) -> DataFrame:
    """One row of medal thresholds per map id, from map metadata and favorites.

    A map listed in both tables, or on two favorite pages, has repeated rows;
    the smallest threshold tuple is kept so the choice never depends on order.
    """
    names = [name for name, _ in MEDAL_THRESHOLDS]
    both = (map_info.select("mapId", *names)
            .unionByName(favorites.select("mapId", *names))
            .where(F.col("mapId").isNotNull()))
    best = both.groupBy(F.col("mapId").alias("map_id")).agg(
        F.min(F.struct(*names)).alias("t"))
    return best.select("map_id", *[F.col(f"t.{name}").alias(name) for name in names])


def earned_medal(time: F.Column) -> F.Column:
    """The medal code a race time earns: the best threshold it is at or below."""
    medal = None
    for name, code in MEDAL_THRESHOLDS:
        hit = time <= F.col(name)
        medal = F.when(hit, F.lit(code)) if medal is None else medal.when(hit, F.lit(code))
    return medal.otherwise(F.lit(0)).cast("long")


def check_medals(current: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Current records whose stored medal differs from the medal their time earns.

    ``status`` is ``below`` when the stored medal is lower than earned (a stale
    medal, e.g. fetched before the time improved), ``above`` when it is higher
    (thresholds changed or a wrong medal) and ``no_medal`` when none is stored.
    Records on maps without thresholds are not judged. The threshold side has
    one row per map, so the join keeps one row per record; its size is measured
    at run time and broadcast only under the session's size bound.
    """
    earned = earned_medal(F.col("record_time"))
    joined = current.join(thresholds, "map_id", "inner").withColumn("earned_medal", earned)
    status = (F.when(F.col("record_medal").isNull(), "no_medal")
              .when(F.col("record_medal") < F.col("earned_medal"), "below")
              .when(F.col("record_medal") > F.col("earned_medal"), "above"))
    return (joined.withColumn("status", status)
            .where(F.col("status").isNotNull())
            .select(*MEDAL_CHECK_COLUMNS))
