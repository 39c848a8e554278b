"""Relational statements of the league queries, for DuckDB over the raw input tables.

Each constant is one self-contained statement over views named like the input
tables (``roster``, ``name_lookups``, ``official_campaigns``, ``club_campaigns``,
``map_info``, ``favorites``, ``record_feed``). It states what a query returns
in plain relational terms -- whole-group windows and sorts, no skew handling --
so the Spark plans can be checked against an independent formulation.
"""

from __future__ import annotations

# Accepted record timestamp text (see podium.functions.columns). Instants are
# returned as UTC wall-clock timestamps, like Spark's with a UTC session.
_ISO = (r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])T([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        r"(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def _parse(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_ISO}') "
            f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) END")


def _level(name: str) -> str:
    piece = f"string_split({name}, ' - ')[2]"
    a = f"(CAST({piece} AS HUGEINT) - 1)"
    return (f"CASE WHEN regexp_full_match({piece}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({piece} AS BIGINT) IS NOT NULL "
            f"THEN CAST(({a} - ((({a}) % 5) + 5) % 5) // 5 AS BIGINT) ELSE -1 END")


_LEADERBOARD = ("map_id, record_time, player_id, source, campaign_pos, map_pos, "
                "username NULLS LAST, team NULLS LAST")


def league_ctes(official_limit: int | None = None, club_limit: int | None = None,
                favorites_limit: int | None = None, max_maps: int | None = None,
                fetched_before: str | None = None) -> str:
    """The shared chain: players, catalog, current records, scored records."""
    landed = f"AND fetched_at < TIMESTAMPTZ '{fetched_before}'" if fetched_before else ""
    official_where = f"WHERE list_pos < {official_limit}" if official_limit is not None else ""
    club_where = f"AND result_pos < {club_limit}" if club_limit is not None else ""
    favorites_src = (f"(SELECT * FROM favorites ORDER BY list_pos LIMIT {favorites_limit})"
                     if favorites_limit is not None else "favorites")
    cap = (f"(SELECT * FROM full_catalog ORDER BY source, campaign_pos, map_pos LIMIT {max_maps})"
           if max_maps is not None else "full_catalog")
    return f"""
WITH lookup_docs AS (
  SELECT lookup_id, timezone('UTC', requested_at) AS requested_at, body,
         TRY_CAST(body AS JSON) AS doc,
         TRY_CAST(TRY_CAST(body AS JSON) AS MAP(VARCHAR, JSON)) AS fields
  FROM name_lookups
),
lookup_checked AS (
  SELECT *, CASE
    WHEN doc IS NULL THEN 'invalid_json'
    WHEN fields IS NULL THEN 'not_string_map'
    WHEN NOT coalesce(list_bool_and(list_transform(map_values(fields),
             lambda v: coalesce(json_type(v) = 'VARCHAR', false))), true) THEN 'not_string_map'
  END AS reason
  FROM lookup_docs
),
player_ids AS (
  SELECT DISTINCT e.key AS username, e.value ->> '$' AS player_id
  FROM (SELECT unnest(map_entries(fields)) AS e FROM lookup_checked WHERE reason IS NULL)
),
players AS (
  SELECT p.username, p.player_id, r.team
  FROM player_ids p LEFT JOIN (SELECT DISTINCT username, team FROM roster) r
    ON p.username = r.username
),
training AS (
  SELECT campaign_id, campaign FROM club_campaigns
  WHERE campaign_id = 3918 {club_where}
  ORDER BY result_pos LIMIT 1
),
campaigns AS (
  SELECT 0 AS source, CAST(list_pos AS BIGINT) AS campaign_pos, name,
         list_sort(playlist) AS playlist
  FROM official_campaigns {official_where}
  UNION ALL
  SELECT 1, CAST(0 AS BIGINT), 'Training', list_sort(campaign.playlist) FROM training
),
entries AS (
  SELECT source, campaign_pos, name AS campaign, CAST(e.position AS BIGINT) AS map_pos,
         e.mapUid AS map_uid
  FROM (SELECT source, campaign_pos, name, unnest(playlist) AS e FROM campaigns)
),
info AS (SELECT DISTINCT uid, mapId, name FROM map_info),
official AS (
  SELECT en.campaign, i.name AS map_name, i.mapId AS map_id, en.map_uid,
         en.source, en.campaign_pos, en.map_pos
  FROM entries en JOIN info i ON en.map_uid = i.uid
),
kept_favorites AS (
  SELECT list_pos, name, mapId, uid FROM {favorites_src} f
  WHERE EXISTS (SELECT 1 FROM players p WHERE p.player_id = f.author)
),
fav AS (
  SELECT 'Favorites' AS campaign, name AS map_name, mapId AS map_id, uid AS map_uid,
         2 AS source, CAST(0 AS BIGINT) AS campaign_pos, CAST(list_pos AS BIGINT) AS map_pos
  FROM kept_favorites
),
full_catalog AS (SELECT * FROM official UNION ALL SELECT * FROM fav),
catalog AS (SELECT * FROM {cap}),
usable AS (
  SELECT mapId AS map_id, accountId AS account_id, recordScore.time AS record_time,
         medal AS record_medal, "timestamp" AS ts_text, timezone('UTC', fetched_at) AS fetched_at
  FROM record_feed
  WHERE mapId IS NOT NULL AND accountId IS NOT NULL AND recordScore.time IS NOT NULL {landed}
),
current AS (
  SELECT map_id, account_id, record_time, record_medal, {_parse('ts_text')} AS set_at,
         fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY map_id, account_id
          ORDER BY fetched_at DESC, record_time ASC, record_medal DESC NULLS LAST,
                   ts_text ASC NULLS LAST) AS rn FROM usable)
  WHERE rn = 1
),
restricted AS (
  SELECT * FROM current r
  WHERE EXISTS (SELECT 1 FROM players p WHERE p.player_id = r.account_id)
    AND EXISTS (SELECT 1 FROM catalog c WHERE c.map_id = r.map_id)
),
projected AS (
  SELECT c.map_id, {_level('c.map_name')} AS map_level, c.map_name, p.player_id, p.username,
         p.team, r.set_at AS "timestamp", r.record_time, r.record_medal, c.campaign,
         c.source, c.campaign_pos, c.map_pos
  FROM current r JOIN catalog c ON r.map_id = c.map_id
  JOIN players p ON r.account_id = p.player_id
),
scored AS (
  SELECT *, CAST(greatest(least(count(*) OVER (PARTITION BY map_id), 3)
           - (rank() OVER (PARTITION BY map_id ORDER BY (record_time // 1000 - CASE WHEN record_time % 1000 < 0 THEN 1 ELSE 0 END)) - 1), 0)
           AS BIGINT) AS points
  FROM projected
),
rostered AS (
  SELECT DISTINCT team, username FROM players WHERE team IS NOT NULL AND username IS NOT NULL
),
campaign_list AS (SELECT DISTINCT campaign FROM catalog),
player_points AS (
  SELECT campaign, username, CAST(sum(points) AS BIGINT) AS points FROM scored
  WHERE username IS NOT NULL AND username <> '' GROUP BY campaign, username
),
grid AS (SELECT r.team, r.username, c.campaign FROM rostered r CROSS JOIN campaign_list c),
grid_points AS (
  SELECT g.campaign, g.team, g.username, coalesce(p.points, 0) AS points
  FROM grid g LEFT JOIN player_points p ON p.campaign = g.campaign AND p.username = g.username
),
team_stats AS (
  SELECT campaign, team, CAST(sum(points) AS BIGINT) AS points,
         max(CASE WHEN rn = 1 THEN username END) AS mvp,
         CAST(max(points) AS BIGINT) AS mvp_points
  FROM (SELECT *, row_number() OVER (PARTITION BY campaign, team
          ORDER BY points DESC, username ASC) AS rn FROM grid_points)
  GROUP BY campaign, team
)
"""


def _group_stats(key: str) -> str:
    """Per-group leading row, runner-up, flags and points list over ``scored``."""
    return f"""
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_LEADERBOARD}) AS rn,
         count(*) OVER (PARTITION BY {key}) AS n
  FROM scored
),
pts AS (
  SELECT {key}, string_agg(CAST(points AS VARCHAR), ',' ORDER BY {_LEADERBOARD}) AS points_str
  FROM scored GROUP BY {key}
),
group_stats AS (
  SELECT f.{key}, f.campaign, f.username, f.record_time AS best_time, f.record_medal,
         f.points, coalesce(s.username, '') AS second_user,
         s.record_time - f.record_time AS gap, f.n > 1 AS multi_user,
         coalesce(s.points, 0) < f.points AS untied, pts.points_str
  FROM ordered f LEFT JOIN ordered s ON s.{key} = f.{key} AND s.rn = 2
  JOIN pts ON pts.{key} = f.{key}
  WHERE f.rn = 1
)
"""


_STATS_OUT = ("coalesce(g.username, '') AS username, g.best_time, g.record_medal, g.points, "
              "coalesce(g.second_user, '') AS second_user, g.gap, g.multi_user, g.untied, "
              "coalesce(g.points_str, '') AS points_str")

_RECORD_COLS = ('map_id, map_level, map_name, player_id, username, team, "timestamp", '
                'record_time, record_medal, campaign')

_CATALOG_COLS = "campaign, map_name, map_id, map_uid, source, campaign_pos, map_pos"

PRELUDE = league_ctes()

SCAN_PLAYER_IDS_SQL = PRELUDE + "SELECT username, player_id FROM player_ids"
QUARANTINE_LOOKUPS_SQL = (PRELUDE + "SELECT lookup_id, requested_at, reason FROM lookup_checked "
                          "WHERE reason IS NOT NULL")
PLAYER_DATA_SQL = PRELUDE + "SELECT username, player_id, team FROM players"
UNMATCHED_ROSTER_NAMES_SQL = PRELUDE + r"""
, lines AS (SELECT username, count(*) AS n_lines FROM roster WHERE username IS NOT NULL
            GROUP BY username),
known AS (SELECT DISTINCT username FROM player_ids),
spellings AS (
  SELECT lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS k, min(username) AS near_match
  FROM known GROUP BY 1
)
SELECT l.username, l.n_lines, s.near_match
FROM lines l LEFT JOIN spellings s
  ON s.k = lower(regexp_replace(l.username, '^\s+|\s+$', '', 'g'))
WHERE l.username NOT IN (SELECT username FROM known)
"""
ROSTER_CONFLICTS_SQL = """
SELECT username, list_sort(list_distinct(list(team))) AS teams, count(*) AS n_lines
FROM roster GROUP BY username HAVING count(DISTINCT team) >= 2
"""

PICK_TRAINING_SQL = PRELUDE + """
SELECT campaign_id, 'Training' AS name,
       list_transform(list_sort(campaign.playlist), lambda e: e.mapUid) AS map_uids
FROM training"""
UNION_TRAINING_SQL = PRELUDE + """
SELECT source, campaign_pos, name, list_transform(playlist, lambda e: e.mapUid) AS map_uids
FROM campaigns"""
PLAYLIST_UIDS_SQL = PRELUDE + "SELECT source, campaign_pos, campaign, map_pos, map_uid FROM entries"
JOIN_PLAYLIST_MAPS_SQL = PRELUDE + f"SELECT {_CATALOG_COLS} FROM official"
OFFICIAL_MAPS_SQL = JOIN_PLAYLIST_MAPS_SQL
JOIN_FAVORITE_AUTHORS_SQL = PRELUDE + "SELECT list_pos, name, mapId, uid FROM kept_favorites"
FAVORITE_MAPS_SQL = PRELUDE + f"SELECT {_CATALOG_COLS} FROM fav"
MAP_CATALOG_SQL = PRELUDE + f"SELECT {_CATALOG_COLS} FROM catalog"
CAP_CATALOG_SQL = league_ctes(max_maps=1000) + f"SELECT {_CATALOG_COLS} FROM catalog"
LIMIT_LISTING_SQL = (league_ctes(official_limit=50, club_limit=10, favorites_limit=1000)
                     + f"SELECT {_CATALOG_COLS} FROM catalog")
MAP_LEVEL_SQL = f"""
SELECT map_name, {_level('map_name')} AS map_level
FROM (SELECT name AS map_name FROM map_info UNION SELECT name FROM favorites)
"""
CATALOG_CONFLICTS_SQL = PRELUDE + """
SELECT map_name, count(*) AS n_rows, count(DISTINCT map_id) AS n_maps,
       count(DISTINCT campaign) AS n_campaigns
FROM catalog GROUP BY map_name HAVING count(*) >= 2
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT text, {_parse('text')} AS set_at
FROM (SELECT DISTINCT "timestamp" AS text FROM record_feed WHERE "timestamp" IS NOT NULL)
"""
VALIDATE_RECORD_FEED_SQL = f"""
SELECT batch_id, timezone('UTC', fetched_at) AS fetched_at, mapId, accountId, "timestamp",
       reason FROM (
  SELECT *, CASE
    WHEN mapId IS NULL THEN 'no_map'
    WHEN accountId IS NULL THEN 'no_account'
    WHEN recordScore.time IS NULL THEN 'no_time'
    WHEN ({_parse('"timestamp"')}) IS NULL THEN 'bad_timestamp'
    WHEN medal IS NULL OR medal < 0 OR medal > 4 THEN 'bad_medal'
  END AS reason FROM record_feed)
WHERE reason IS NOT NULL
"""
UPSERT_RECORDS_SQL = PRELUDE + ("SELECT map_id, account_id, record_time, record_medal, set_at, "
                                "fetched_at FROM current")
RESTRICT_RECORDS_SQL = PRELUDE + ("SELECT map_id, account_id, record_time, record_medal, set_at, "
                                  "fetched_at FROM restricted")
MEDAL_CHECK_SQL = PRELUDE + """,
thresholds AS (
  SELECT mapId AS map_id, authorScore, goldScore, silverScore, bronzeScore FROM (
    SELECT *, row_number() OVER (PARTITION BY mapId ORDER BY authorScore NULLS FIRST,
             goldScore NULLS FIRST, silverScore NULLS FIRST, bronzeScore NULLS FIRST) AS rn
    FROM (SELECT mapId, authorScore, goldScore, silverScore, bronzeScore FROM map_info
          UNION ALL
          SELECT mapId, authorScore, goldScore, silverScore, bronzeScore FROM favorites)
    WHERE mapId IS NOT NULL)
  WHERE rn = 1
),
judged AS (
  SELECT r.map_id, r.account_id, r.record_time, r.record_medal,
         CAST(CASE WHEN r.record_time <= t.authorScore THEN 4
                   WHEN r.record_time <= t.goldScore THEN 3
                   WHEN r.record_time <= t.silverScore THEN 2
                   WHEN r.record_time <= t.bronzeScore THEN 1
                   ELSE 0 END AS BIGINT) AS earned_medal
  FROM current r JOIN thresholds t ON t.map_id = r.map_id
)
SELECT * FROM (
  SELECT *, CASE WHEN record_medal IS NULL THEN 'no_medal'
                 WHEN record_medal < earned_medal THEN 'below'
                 WHEN record_medal > earned_medal THEN 'above' END AS status
  FROM judged)
WHERE status IS NOT NULL
"""
PROJECT_RECORDS_SQL = PRELUDE + f"SELECT {_RECORD_COLS} FROM projected"

MAP_POINTS_SQL = PRELUDE + f"SELECT {_RECORD_COLS}, points FROM scored"
FIELD_SIZE_PENALTY_SQL = PRELUDE + """
SELECT map_id, count(*) AS n, CAST(greatest(3 - count(*), 0) AS BIGINT) AS penalty
FROM projected GROUP BY map_id
"""
RANK_BY_SECOND_SQL = PRELUDE + """
SELECT map_id, player_id, campaign, team, record_time,
       rank() OVER (PARTITION BY map_id ORDER BY (record_time // 1000 - CASE WHEN record_time % 1000 < 0 THEN 1 ELSE 0 END)) AS rank
FROM projected
"""
SORT_LEADERBOARD_SQL = PRELUDE + f"""
SELECT map_id, player_id, username, campaign, record_time, points,
       row_number() OVER (PARTITION BY map_id ORDER BY {_LEADERBOARD}) AS position
FROM scored
"""
MAP_BEST_RECORD_SQL = PRELUDE + _group_stats("map_name") + """
SELECT map_name, campaign, username, best_time, record_medal, points FROM group_stats
"""
MAP_POINTS_STR_SQL = PRELUDE + _group_stats("map_name") + "SELECT map_name, points_str FROM pts"
MAP_RUNNER_UP_SQL = PRELUDE + _group_stats("map_name") + """
SELECT map_name, multi_user, second_user, gap, untied FROM group_stats
"""
MAP_STATS_SQL = PRELUDE + _group_stats("map_name") + f"""
SELECT c.map_name, c.campaign, {_STATS_OUT}
FROM catalog c LEFT JOIN group_stats g ON g.map_name = c.map_name AND g.campaign = c.campaign
"""
MAP_STATS_BY_ID_SQL = PRELUDE + _group_stats("map_id") + f"""
SELECT c.map_id, c.map_name, c.campaign, {_STATS_OUT}
FROM catalog c LEFT JOIN group_stats g ON g.map_id = c.map_id
"""
RECORD_COUNT_SQL = PRELUDE + "SELECT count(*) AS records FROM scored"

CROSS_ROSTER_CAMPAIGNS_SQL = PRELUDE + "SELECT team, username, campaign FROM grid"
PLAYER_CAMPAIGN_POINTS_SQL = PRELUDE + "SELECT campaign, username, points FROM player_points"
JOIN_GRID_POINTS_SQL = PRELUDE + "SELECT campaign, team, username, points FROM grid_points"
TEAM_CAMPAIGN_POINTS_SQL = PRELUDE + "SELECT campaign, team, points FROM team_stats"
TEAM_MVP_SQL = PRELUDE + "SELECT campaign, team, mvp, mvp_points FROM team_stats"
CAMPAIGN_STATS_SQL = PRELUDE + """
SELECT campaign, team, points, CASE WHEN points = 0 THEN '' ELSE mvp END AS mvp, mvp_points
FROM team_stats ORDER BY campaign, team
"""
TEAM_POINTS_BY_LEVEL_SQL = PRELUDE + """
SELECT campaign, team, map_level, CAST(sum(points) AS BIGINT) AS points, count(*) AS records
FROM scored WHERE team IS NOT NULL GROUP BY campaign, team, map_level
"""
FIELD_SIZE_SUMMARY_SQL = PRELUDE + """
, sized AS (
  SELECT m.map_id, coalesce(r.n, 0) AS n
  FROM (SELECT DISTINCT map_id FROM catalog) m
  LEFT JOIN (SELECT map_id, count(*) AS n FROM restricted GROUP BY map_id) r ON r.map_id = m.map_id
),
classes AS (SELECT * FROM (VALUES ('0'), ('1'), ('2'), ('3+')) t(field))
SELECT c.field, count(s.map_id) AS maps, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS records
FROM classes c LEFT JOIN sized s
  ON c.field = CASE WHEN s.n >= 3 THEN '3+' ELSE CAST(s.n AS VARCHAR) END
GROUP BY c.field
"""

# A CSV round trip reads empty strings back as null.
SINK_CSV_SQL = PRELUDE + _group_stats("map_name") + f"""
SELECT c.map_name, c.campaign, NULLIF(coalesce(g.username, ''), '') AS username, g.best_time,
       g.record_medal, g.points, NULLIF(coalesce(g.second_user, ''), '') AS second_user, g.gap,
       g.multi_user, g.untied, NULLIF(coalesce(g.points_str, ''), '') AS points_str
FROM catalog c LEFT JOIN group_stats g ON g.map_name = c.map_name AND g.campaign = c.campaign
"""

RECORD_HISTORY_SQL = PRELUDE + f"""
, attempts AS (
  SELECT map_id, {_parse('ts_text')} AS set_at, record_time, account_id FROM usable u
  WHERE EXISTS (SELECT 1 FROM players p WHERE p.player_id = u.account_id)
    AND EXISTS (SELECT 1 FROM catalog c WHERE c.map_id = u.map_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY map_id, set_at ORDER BY record_time, account_id) AS place,
         min(record_time) OVER (PARTITION BY map_id ORDER BY set_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS to_beat
  FROM attempts WHERE set_at IS NOT NULL
)
SELECT map_id, set_at, account_id AS player_id, record_time, to_beat - record_time AS improvement,
       lead(set_at) OVER (PARTITION BY map_id ORDER BY set_at) AS held_until
FROM ranked WHERE place = 1 AND (to_beat IS NULL OR record_time < to_beat)"""

# A record's target is tried out: every second that holds a row of the map, against the other players' rows.
POINTS_IN_REACH_SQL = PRELUDE + """
, timed AS (
  SELECT map_id, player_id, record_time, points, CAST(floor(record_time / 1000) AS BIGINT) AS second
  FROM scored
),
sizes AS (SELECT map_id, least(count(*), 3) AS most FROM timed GROUP BY map_id),
seconds AS (SELECT map_id, second, count(*) AS in_second FROM timed GROUP BY map_id, second),
tries AS (SELECT s.map_id, s.second, coalesce(sum(o.in_second), 0) AS ahead
          FROM seconds s LEFT JOIN seconds o ON o.map_id = s.map_id AND o.second < s.second GROUP BY ALL)
SELECT t.map_id, t.player_id, t.record_time, t.points, CAST(max(r.second) * 1000 + 999 AS BIGINT) AS target_time,
       CAST(min(greatest(most - ahead, 0)) AS BIGINT) AS target_points
FROM (SELECT DISTINCT * FROM timed) t JOIN sizes z ON z.map_id = t.map_id
JOIN tries r ON r.map_id = t.map_id AND r.second < t.second AND greatest(most - ahead, 0) > t.points
GROUP BY ALL"""


OVERALL_STANDINGS_SQL = PRELUDE + """
, totals AS (
  SELECT CASE GROUPING(team, username) WHEN 0 THEN 'player' WHEN 1 THEN 'team' ELSE 'league' END AS level,
         team, username, CAST(sum(points) AS BIGINT) AS points
  FROM grid_points GROUP BY GROUPING SETS ((team, username), (team), ())
)
SELECT level, team, username, points, rank() OVER (PARTITION BY level ORDER BY points DESC) AS place
FROM totals WHERE points IS NOT NULL"""


TEAM_DUELS_SQL = PRELUDE + """
, sides AS (
  SELECT DISTINCT map_id, account_id, team, CAST(floor(record_time / 1000) AS BIGINT) AS second
  FROM restricted r JOIN players p ON p.player_id = r.account_id WHERE team IS NOT NULL
)
SELECT campaign, a.team, b.team AS rival, count(DISTINCT map_id) AS maps,
       count(*) FILTER (a.second < b.second) AS wins, count(*) FILTER (a.second = b.second) AS draws,
       count(*) FILTER (a.second > b.second) AS losses
FROM sides a JOIN sides b USING (map_id) JOIN (SELECT DISTINCT campaign, map_id FROM catalog) USING (map_id)
WHERE a.team <> b.team AND a.account_id <> b.account_id
GROUP BY ALL"""

CAMPAIGN_TURNOUT_SQL = PRELUDE + f"""
, seen AS (
  SELECT DISTINCT account_id, map_id, {_parse('ts_text')} AS set_at FROM usable
  WHERE account_id IN (SELECT player_id FROM player_ids)
),
runs AS (
  SELECT campaign_id, name, timezone('UTC', start_at) AS start_at, timezone('UTC', end_at) AS end_at,
         list_transform(playlist, lambda e: e.mapUid) AS uids
  FROM official_campaigns
),
judged AS (
  SELECT campaign_id, account_id, set_at >= start_at AND set_at < end_at AS in_time, set_at >= end_at AS late,
         EXISTS (SELECT 1 FROM map_info i WHERE i.mapId = s.map_id AND list_contains(r.uids, i.uid)) AS on_map
  FROM runs r JOIN seen s ON s.set_at >= r.start_at OR s.set_at >= r.end_at
),
drawn AS (
  SELECT campaign_id, account_id, bool_or(in_time) AS active, bool_or(in_time AND on_map) AS entered,
         bool_or(late AND on_map) AS came_late
  FROM judged GROUP BY ALL
)
SELECT campaign_id, name AS campaign, count(*) FILTER (active) AS active_players,
       count(*) FILTER (entered) AS entrants, count(*) FILTER (came_late AND NOT entered) AS late_entrants
FROM runs LEFT JOIN drawn USING (campaign_id) GROUP BY ALL"""


ACTIVE_SPELLS_SQL = PRELUDE + f"""
, seen AS (
  SELECT DISTINCT accountId AS player_id, mapId AS map_id, {_parse('"timestamp"')} AS set_at FROM record_feed
  WHERE mapId IS NOT NULL AND accountId IN (SELECT player_id FROM player_ids)
),
gaps AS (
  SELECT *, coalesce(set_at - lag(set_at) OVER (PARTITION BY player_id ORDER BY set_at) < INTERVAL 7 DAY, false)
         AS goes_on
  FROM seen WHERE set_at IS NOT NULL
),
spells AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY player_id ORDER BY set_at ROWS UNBOUNDED PRECEDING)
         AS spell
  FROM gaps
)
SELECT player_id, min(set_at) AS started_at, max(set_at) AS ended_at, count(*) AS records,
       count(DISTINCT map_id) AS maps
FROM spells GROUP BY player_id, spell"""


def run_changes_sql(fetched_before: str) -> str:
    """Changes from the run of the rows fetched before an instant to the run of all rows."""
    def records(chain: str) -> str:
        return f"({chain} SELECT DISTINCT map_id, player_id, record_time, points FROM scored)"

    return f"""
SELECT coalesce(o.map_id, n.map_id) AS map_id, coalesce(o.player_id, n.player_id) AS player_id,
       o.record_time AS old_time, n.record_time AS new_time, o.points AS old_points, n.points AS new_points
FROM {records(league_ctes(fetched_before=fetched_before))} o
FULL JOIN {records(PRELUDE)} n ON n.map_id = o.map_id AND n.player_id = o.player_id
WHERE o.record_time IS DISTINCT FROM n.record_time OR o.points IS DISTINCT FROM n.points"""
