"""Players: the roster joined to the landed display-name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import trimmed_lower

INVALID_JSON = "invalid_json"
NOT_STRING_MAP = "not_string_map"
# Spellings further apart than this are taken for different names.
MOST_EDITS = 2


def _parse(body) -> F.Column:
    """The body as a variant, or null when it is not one JSON value and nothing else.

    The parser stops after the first value. Text behind it would break the body inside a
    list or an object, so the body must parse there too.
    """
    alone = [F.concat(F.lit(before), body, F.lit(after)) for before, after in ("[]", ('{"v":', "}"))]
    return F.when(F.try_parse_json(alone[0]).isNotNull() & F.try_parse_json(alone[1]).isNotNull(),
                  F.try_parse_json(body))


def _allow_repeated_keys(lookups: DataFrame) -> DataFrame:
    """Read objects that repeat a key, the last value counting, instead of rejecting them."""
    lookups.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lookups


def _problem_of(doc) -> F.Column:
    """Why a parsed body (a variant, null when unparseable) is unusable, or null."""
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    all_strings = F.forall(F.map_values(fields),
                           lambda v: F.schema_of_variant(v) == F.lit("STRING"))
    return (F.when(doc.isNull(), F.lit(INVALID_JSON))
            .when(fields.isNull() | ~all_strings, F.lit(NOT_STRING_MAP)))


def lookup_problem(body) -> F.Column:
    """Why a lookup body is unusable, or null when it is a JSON object of strings.

    ``invalid_json`` when the text does not parse or goes on after the object;
    ``not_string_map`` when it parses as anything but an object whose values
    are all strings. ``{}`` is a valid, empty lookup.
    """
    return _problem_of(_parse(body))


def quarantine_lookups(name_lookups: DataFrame) -> DataFrame:
    """Lookup responses whose body is not a usable JSON object, with the reason."""
    return (_allow_repeated_keys(name_lookups)
            .select("lookup_id", "requested_at", lookup_problem(F.col("body")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def scan_player_ids(name_lookups: DataFrame) -> DataFrame:
    """Distinct (username, player_id) pairs from every valid lookup body.

    Keys are decoded JSON strings, so an escaped and a raw spelling of the
    same name agree; a body landed twice adds nothing. Of a key repeated in
    one body, the last value counts.
    """
    parsed = _allow_repeated_keys(name_lookups).select(_parse(F.col("body")).alias("doc"))
    pairs = F.try_variant_get(F.col("doc"), "$", "map<string,string>")
    return (parsed.where(_problem_of(F.col("doc")).isNull())
            .select(F.explode(pairs).alias("username", "player_id"))
            .distinct())


def player_data(player_ids: DataFrame, roster: DataFrame) -> DataFrame:
    """Each looked-up account with its display name and team.

    Teams are joined on the exact username, never on position. A name listed
    on two teams gives two rows; a name no roster line carries gets a null
    team; repeated roster lines count once.
    """
    teams = roster.select("username", "team").distinct()
    return (player_ids.join(teams, "username", "left")
            .select("username", "player_id", "team"))


def unmatched_roster_names(roster: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Roster names no lookup resolved, with the likely intended spelling.

    ``near_match`` is the smallest looked-up name equal to the roster name
    once both are trimmed of white space and lower-cased.
    """
    lines = (roster.where(F.col("username").isNotNull())
             .groupBy("username").agg(F.count(F.lit(1)).alias("n_lines")))
    known = player_ids.select("username").distinct()
    unmatched = lines.join(known, "username", "left_anti")
    spellings = (known.groupBy(trimmed_lower(F.col("username")).alias("key"))
                 .agg(F.min("username").alias("near_match")))
    return (unmatched.withColumn("key", trimmed_lower(F.col("username")))
            .join(spellings, "key", "left")
            .select("username", "n_lines", "near_match"))


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Roster names listed on two or more distinct teams."""
    return (roster.groupBy("username")
            .agg(F.array_sort(F.collect_set("team")).alias("teams"),
                 F.count(F.lit(1)).alias("n_lines"))
            .where(F.size("teams") >= 2))


def _shortened(name: F.Column) -> F.Column:
    """Hashes of a name and of what is left of it without any one or two of its characters.

    Names that are at most two edits apart share one. Their number grows with the square of
    the name's length, about 200 for 20 characters.
    """
    length = F.length(name)

    def without(first, second):
        return F.hash(F.concat(F.substring(name, F.lit(1), first - 1),
                               F.substring(name, first + 1, second - first - 1),
                               F.substring(name, second + 1, length)))

    # A first place of 0 takes out the second one only.
    shorter = F.flatten(F.transform(F.sequence(F.lit(0), length - 1), lambda first: F.transform(
        F.sequence(first + 1, length), lambda second: without(first, second))))
    itself = F.array(F.hash(name))
    return F.when(length == 0, itself).otherwise(F.array_distinct(F.concat(itself, shorter)))


def likely_spellings(roster: DataFrame, player_ids: DataFrame) -> DataFrame:
    """The looked-up names that an unmatched roster name may have meant.

    Names are compared without surrounding white space and in lower case. ``edits``, at most
    2, counts characters to insert, delete or replace. ``on_roster`` marks names that the roster
    also has, which probably mean somebody else. A name without a near one has no row.

    Every looked-up name is sent once for each of its many shortened forms, so only hashes are
    sent. The few names that they lead to are then read and compared.
    """
    def keyed(names: DataFrame, name: str, *kept: str | F.Column) -> DataFrame:
        # The trimmed name is a column, so that it is worked out once and not for each form.
        return (names.withColumn("key", trimmed_lower(F.col(name)))
                .select(*kept, F.explode(_shortened(F.col("key"))).alias("shortened")))

    listed = roster.where("username is not null").select("username").distinct()
    known = player_ids.select("username").distinct()
    near = (keyed(listed.join(known, "username", "left_anti"), "username", "username")
            .join(keyed(known, "username", F.hash("username").alias("name_hash")), "shortened")
            .select("username", "name_hash").distinct())
    edits = F.levenshtein(trimmed_lower(F.col("username")), trimmed_lower(F.col("likely_name")), MOST_EDITS)
    meant = (near.join(known.select(F.col("username").alias("likely_name"), F.hash("username").alias("name_hash")),
                       "name_hash")
             .select("username", "likely_name", edits.alias("edits")).where("edits >= 0"))
    return (meant.join(listed.select(F.col("username").alias("likely_name"), F.lit(True).alias("listed")),
                       "likely_name", "left")
            .select("username", "likely_name", "edits", F.coalesce("listed", F.lit(False)).alias("on_roster")))
