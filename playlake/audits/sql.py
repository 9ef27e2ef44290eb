"""DuckDB SQL reference implementations of the audits, used to compute expected results in tests."""

from playlake.plans.sql import ARTISTS, INDEPENDENT_FACTS, PAIRED_FACTS, PLAYS, SONGS
from playlake.sources.sql import (
    CATALOG_RECORDS,
    LOG_OBJECTS,
    LOG_RECORDS,
    PARSED_LOG_LINES,
)

_ELIGIBLE_PLAYS = (
    f"{PLAYS} AND ts IS NOT NULL AND userid IS NOT NULL AND level IS NOT NULL"
)

_CANDIDATES = f"""
{_ELIGIBLE_PLAYS} QUALIFY row_number() OVER (
    PARTITION BY ts, userid ORDER BY sessionid, song, artist, level, location, useragent, firstname, lastname, gender
) = 1
"""

_TRACK_JOIN_CONDITION = "song = title AND artist = artist_name"

CANDIDATE_ROW_COUNTS = (
    f"SELECT ts, userid, count(*) AS copies FROM ({_ELIGIBLE_PLAYS}) GROUP BY ALL"
)

MATCHED_CANDIDATES = f"SELECT ts, userid, song, artist FROM ({_CANDIDATES}) SEMI JOIN song_catalog ON {_TRACK_JOIN_CONDITION}"

UNMATCHED_CANDIDATES = f"SELECT ts, userid, song, artist FROM ({_CANDIDATES}) ANTI JOIN song_catalog ON {_TRACK_JOIN_CONDITION}"

TIMESTAMP_COUNT = f"SELECT count(DISTINCT ts) AS instants FROM ({_CANDIDATES})"

SHARED_TIMESTAMPS = (
    f"SELECT ts, count(*) AS users FROM ({_CANDIDATES}) GROUP BY ts HAVING count(*) > 1"
)

USER_COUNT = f"SELECT count(DISTINCT (userid, firstname, lastname, gender)) AS users FROM ({_CANDIDATES})"

MATCHED_USERS = f"""
SELECT DISTINCT userid, firstname, lastname, gender FROM ({_CANDIDATES}) SEMI JOIN song_catalog ON {_TRACK_JOIN_CONDITION}
"""

SONG_COUNT = "SELECT count(DISTINCT song_id) AS songs FROM song_catalog"

PLAYED_SONGS = f"SELECT DISTINCT song_id FROM song_catalog SEMI JOIN ({_CANDIDATES}) ON {_TRACK_JOIN_CONDITION}"

ARTIST_NAME_COUNT = """
SELECT count(DISTINCT (artist_id, artist_name)) AS artists FROM song_catalog WHERE artist_id IS NOT NULL
"""

PLAYED_ARTISTS = f"""
SELECT artist_id, count(ts) > 0 AS played FROM song_catalog LEFT JOIN ({_CANDIDATES}) ON {_TRACK_JOIN_CONDITION} GROUP BY 1
"""

MULTINAME_ARTISTS = """
SELECT artist_id, count(DISTINCT artist_name) AS names FROM song_catalog GROUP BY 1 HAVING names > 1
"""

TOP_ARTISTS_BY_NAME_COUNT = f"""
SELECT (row_number() OVER (ORDER BY names DESC, artist_id))::INT AS place, * FROM ({MULTINAME_ARTISTS})
QUALIFY place <= 10
"""

ARTIST_ALIASES = f"""
SELECT DISTINCT artist_id, artist_name FROM song_catalog JOIN ({MULTINAME_ARTISTS}) USING (artist_id)
"""

STAGING_SUMMARY = f"""
SELECT 'log_rows' AS metric, count(*) AS n FROM activity_log
UNION ALL SELECT 'catalog_rows', count(*) FROM song_catalog
UNION ALL SELECT 'candidates', count(*) FROM ({_CANDIDATES})
UNION ALL SELECT 'unmatched', count(*) FROM ({UNMATCHED_CANDIDATES})
UNION ALL SELECT 'instants', * FROM ({TIMESTAMP_COUNT})
UNION ALL SELECT 'shared_instants', count(*) FROM ({SHARED_TIMESTAMPS})
UNION ALL SELECT 'users', * FROM ({USER_COUNT})
UNION ALL SELECT 'matched_users', count(*) FROM ({MATCHED_USERS})
UNION ALL SELECT 'songs', * FROM ({SONG_COUNT})
UNION ALL SELECT 'played_songs', count(*) FROM ({PLAYED_SONGS})
UNION ALL SELECT 'artists', * FROM ({ARTIST_NAME_COUNT})
UNION ALL SELECT 'multiname_artists', count(*) FROM ({MULTINAME_ARTISTS})
UNION ALL SELECT 'played_artists', count(*) FROM ({PLAYED_ARTISTS}) WHERE played
"""

RAW_FILES_SUMMARY = f"WITH song_catalog AS ({CATALOG_RECORDS}), activity_log AS ({LOG_RECORDS}) {STAGING_SUMMARY}"

KEY_CONFLICTS = f"""
SELECT * FROM (
    SELECT 'songs' AS dimension, song_id AS id, NULL::VARCHAR AS name,
           count(DISTINCT (title, artist_id, year, duration)) AS versions, count(*) AS source_rows
    FROM song_catalog GROUP BY song_id
    UNION ALL
    SELECT 'artists', artist_id, artist_name, count(DISTINCT (artist_location, artist_latitude, artist_longitude)),
           count(*)
    FROM song_catalog GROUP BY artist_id, artist_name
    UNION ALL
    SELECT 'users', userid, NULL, count(DISTINCT (firstname, lastname, gender, level)), count(*)
    FROM ({PLAYS}) GROUP BY userid
) WHERE versions > 1
"""

JOIN_FANOUT = f"""
WITH played AS (
    SELECT song, artist, count(*) AS play_rows,
           (SELECT count(*) FROM ({SONGS}) WHERE title = song) AS songs,
           (SELECT count(DISTINCT [artist_id]) FROM song_catalog WHERE artist_name = artist) AS artists
    FROM ({PLAYS}) GROUP BY song, artist
), sized AS (
    SELECT *, play_rows * songs * artists AS joined_rows, NOT EXISTS (FROM song_catalog WHERE {_TRACK_JOIN_CONDITION}) AS crossed
    FROM played
)
SELECT * FROM sized WHERE joined_rows > 0 AND (crossed OR joined_rows > play_rows)
"""

_CHANGE_COUNTS = """
count(*) FILTER (was.key IS NULL) AS added, count(*) FILTER (now.key IS NULL) AS removed,
count(*) FILTER (was.contents <> now.contents) AS changed, count(*) FILTER (was.contents = now.contents) AS unchanged
"""

_FACT_VERSION = """
json_array(start_time, user_id, session_id) AS key,
json_array(level, song_id, artist_id, location, user_agent) AS contents
"""

PAIRED_MATCHING_IMPACT = f"""
SELECT coalesce(was.year, now.year) AS year, coalesce(was.month, now.month) AS month, {_CHANGE_COUNTS}
FROM (SELECT year, month, {_FACT_VERSION} FROM ({INDEPENDENT_FACTS})) was
FULL JOIN (SELECT year, month, {_FACT_VERSION} FROM ({PAIRED_FACTS})) now ON was.key = now.key GROUP BY 1, 2
"""

_TABLE_VERSIONS = f"""
SELECT 'songplays' AS table_name, {_FACT_VERSION} FROM ({INDEPENDENT_FACTS})
UNION ALL SELECT 'songs', json_array(song_id), json_array(title, artist_id, year, duration + 0) FROM ({SONGS})
UNION ALL SELECT 'artists', json_array(artist_id, name), json_array(location, latitude + 0, longitude + 0)
FROM ({ARTISTS})
"""

UPDATE_IMPACT = f"""
WITH latest AS (
    SELECT * EXCLUDE (track_id, delivered_at) FROM catalog_updates WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered_at DESC, track_id DESC) = 1
), revised AS (SELECT * FROM song_catalog ANTI JOIN latest USING (song_id) UNION ALL SELECT * FROM latest)
SELECT table_name, {_CHANGE_COUNTS}
FROM ({_TABLE_VERSIONS}) was
FULL JOIN (WITH song_catalog AS (SELECT * FROM revised) {_TABLE_VERSIONS}) now USING (table_name, key) GROUP BY 1
"""

LATE_ARRIVALS = """
SELECT file_date, (file_date - epoch_ms(ts)::DATE)::INT AS days_late, count(*) AS log_rows,
       count(*) FILTER (file_date > first_date) AS resent_rows
FROM (
    SELECT *, min(file_date) OVER (
        PARTITION BY userid, ts, sessionid, page, song, artist, level, firstname, lastname, gender, location,
                     useragent, iteminsession, length
    ) AS first_date
    FROM activity_log
) GROUP BY 1, 2
"""

RECONCILIATION = f"""
WITH classified AS (
    SELECT *, CASE WHEN page IS DISTINCT FROM 'NextSong' THEN 'not_plays'
                   WHEN NOT EXISTS (FROM ({SONGS}) WHERE title = song) THEN 'no_title'
                   WHEN NOT EXISTS (FROM song_catalog WHERE artist_name = artist) THEN 'no_artist'
                   ELSE 'kept' END AS outcome
    FROM activity_log
)
SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month, count(*) AS log_rows,
       count(*) FILTER (outcome = 'not_plays') AS not_plays, count(*) FILTER (outcome = 'no_title') AS no_title,
       count(*) FILTER (outcome = 'no_artist') AS no_artist,
       count(*) FILTER (outcome = 'kept')
       - count(DISTINCT (ts, userid, sessionid)) FILTER (outcome = 'kept') AS repeats,
       count(DISTINCT (ts, userid, sessionid)) FILTER (outcome = 'kept') AS facts
FROM classified GROUP BY 1, 2
"""

_UNPIVOT_TEMPLATE = """
SELECT '{table}' AS table_name, column_name, value
FROM (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = '-0.0' THEN '0.0'
                ELSE COLUMNS(*)::VARCHAR END
    FROM {table}
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
"""

COLUMN_PROFILE = f"""
WITH counts AS (
    SELECT *, count(*) AS n
    FROM ({_UNPIVOT_TEMPLATE.format(table="activity_log")} UNION ALL {_UNPIVOT_TEMPLATE.format(table="song_catalog")}) GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS total_rows,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows, coalesce(max(n) FILTER (value = ''), 0) AS empty_rows,
       count(value) AS distinct_values, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts GROUP BY table_name, column_name
"""

FIELD_PROFILE = f"""
WITH seen AS (
    SELECT field, nullif(json_type(j, '/' || field), 'NULL') AS type
    FROM (SELECT j, unnest(list_distinct(json_keys(j))) AS field FROM ({LOG_OBJECTS}))
)
SELECT field,
       CASE WHEN bool_and(type IN ('BIGINT', 'UBIGINT')) THEN 'long'
            WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(type = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(type = 'OBJECT') THEN 'struct'
            WHEN bool_and(type = 'ARRAY') THEN 'array'
            ELSE 'string' END AS kind,
       count(type) AS filled
FROM seen GROUP BY field
"""

FILE_PROFILE = f"""
SELECT file_path, count(*) AS records, count(*) FILTER (broken) AS broken, count(*) FILTER (page = 'NextSong') AS plays,
       epoch_ms(min(ts)) AS first_time, epoch_ms(max(ts)) AS last_time
FROM ({PARSED_LOG_LINES}) GROUP BY file_path
"""
