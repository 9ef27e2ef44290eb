"""DuckDB reference queries that give the tests the expected output and reports of the lake jobs."""

from playlake.plans.sql import (
    ARTISTS,
    INDEPENDENT_FACTS,
    PLAY_DETAILS,
    PLAYS,
    SONGS,
    TIME,
    USERS,
)
from playlake.sources.sql import CATALOG_RECORDS, LOG_RECORDS, PARSED_LOG_LINES

_TABLE_CTES = f"""
songs AS ({SONGS}), artists AS ({ARTISTS}), users AS ({USERS}), instants AS ({TIME}), songplays AS ({INDEPENDENT_FACTS})
"""

_STAGED_LAKE = f"WITH {_TABLE_CTES}"

# Alias the raw files as the staging tables so that the same queries work on both.
_RAW_LAKE = f"WITH song_catalog AS ({CATALOG_RECORDS}), activity_log AS ({LOG_RECORDS}), {_TABLE_CTES}"

_TABLE_ROW_COUNTS = """
SELECT 'songs' AS item, count(*) AS n FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'time', count(*) FROM instants
UNION ALL SELECT 'songplays', count(*) FROM songplays
"""

_MONTHLY_ROW_COUNTS = """
SELECT *, count(*) AS n FROM (
    SELECT 'songplays' AS table_name, year, month FROM songplays
    UNION ALL SELECT 'time', year, month FROM instants
    UNION ALL SELECT 'songs', NULL, NULL FROM songs
    UNION ALL SELECT 'artists', NULL, NULL FROM artists
    UNION ALL SELECT 'users', NULL, NULL FROM users
) GROUP BY ALL
"""

REFRESH_COUNTS = f"""
{_RAW_LAKE} {_TABLE_ROW_COUNTS}
UNION ALL SELECT 'catalog_records', count(*) FROM song_catalog
UNION ALL SELECT 'plays', count(*) FROM ({PLAYS})
"""

CATALOG_STAGE_ROWS = f"""
{_RAW_LAKE}
SELECT 'songs' AS table_name, song_id AS id, title AS name FROM songs
UNION ALL SELECT 'artists', artist_id, name FROM artists
"""

LOG_STAGE_FACTS = f"{_RAW_LAKE} SELECT * EXCLUDE (songplay_id) FROM songplays"

TRIAL_COUNTS = f"{_RAW_LAKE} SELECT item AS table_name, n AS full_rows, least(n, 5) AS written_rows FROM ({_TABLE_ROW_COUNTS})"

STAGED_LAKE_ROW_COUNTS = f"{_STAGED_LAKE} {_MONTHLY_ROW_COUNTS}"

RAW_LAKE_ROW_COUNTS = f"{_RAW_LAKE} {_MONTHLY_ROW_COUNTS}"

_ORPHAN_COUNT_TEMPLATE = "(SELECT count(*) FROM songplays f ANTI JOIN {0} d ON f.{1} IS NOT DISTINCT FROM d.{1})"
_UNUSED_COUNT_TEMPLATE = "(SELECT count(*) FROM {0} d ANTI JOIN songplays f ON f.{1} IS NOT DISTINCT FROM d.{1})"

INTEGRITY_REPORT = f"""
{_STAGED_LAKE}
SELECT 'songs' AS table_name, count(*) AS total_rows, count(*) - count(song_id) AS null_keys,
       0::BIGINT AS repeated_keys, {_ORPHAN_COUNT_TEMPLATE.format("songs", "song_id")} AS orphans, NULL::BIGINT AS unused_rows
FROM songs
UNION ALL SELECT 'artists', count(*), count(*) - count(artist_id || name), 0,
       {_ORPHAN_COUNT_TEMPLATE.format("artists", "artist_id")}, NULL FROM artists
UNION ALL SELECT 'users', count(*), count(*) - count(user_id), 0,
       {_ORPHAN_COUNT_TEMPLATE.format("users", "user_id")}, {_UNUSED_COUNT_TEMPLATE.format("users", "user_id")} FROM users
UNION ALL SELECT 'time', count(*), count(*) - count(start_time), 0,
       {_ORPHAN_COUNT_TEMPLATE.format("instants", "start_time")}, {_UNUSED_COUNT_TEMPLATE.format("instants", "start_time")} FROM instants
UNION ALL SELECT 'songplays', count(*), count(*) FILTER (start_time IS NULL OR user_id IS NULL OR session_id IS NULL),
       0, 0, NULL FROM songplays
"""

REJECTED_LINES = f"""
SELECT file_path, line_no,
       CASE WHEN broken THEN 'malformed' WHEN page IS DISTINCT FROM 'NextSong' THEN NULL WHEN ts IS NULL THEN 'no_ts'
            WHEN userid IS NULL THEN 'no_user' WHEN level IS NULL THEN 'no_level' END AS reason
FROM ({PARSED_LOG_LINES}) WHERE reason IS NOT NULL
"""

FACTS_BY_LOAD = f"""
SELECT epoch_ms(ts) AS start_time, userid AS user_id, sessionid AS session_id, level, song_id, artist_id,
       row_number() OVER (ORDER BY load_month, ts, userid, sessionid) - 1 AS songplay_id, load_month,
       year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month
FROM (
    SELECT *, date_trunc('month', file_date)::DATE AS load_month
    FROM ({PLAYS}) JOIN song_catalog ON song = title AND artist = artist_name
    QUALIFY row_number() OVER (PARTITION BY ts, userid, sessionid ORDER BY load_month, level, song_id, artist_id) = 1
)
"""

UPDATED_SONGS = f"""
WITH latest AS (
    SELECT song_id, title, artist_id, year, duration FROM catalog_updates WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered_at DESC, track_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM ({SONGS}) ANTI JOIN latest USING (song_id) WHERE song_id IS NOT NULL
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN song_catalog USING (song_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN song_catalog USING (song_id)
"""

PENDING_PLAY_OUTCOMES = f"""
WITH tested AS (
    SELECT *, EXISTS (FROM song_catalog WHERE song = title AND artist = artist_name) AS found FROM ({PLAY_DETAILS})
), parked AS (
    SELECT * FROM tested QUALIFY NOT bool_or(found) OVER (PARTITION BY start_time, user_id, session_id)
)
SELECT start_time, user_id, session_id, song_id, artist_id, make_timestamp(epoch_us(delivered_at)) AS resolved_at
FROM parked LEFT JOIN catalog_updates ON song = title AND artist = artist_name
QUALIFY row_number() OVER (PARTITION BY start_time, user_id, session_id ORDER BY delivered_at, track_id) = 1
"""

SONGS_PER_YEAR = f"""
SELECT year, count(*) AS songs, count(DISTINCT nullif(artist_id, '')) AS artists FROM ({SONGS}) GROUP BY year
"""

ERASED_ROWS = f"""
{_STAGED_LAKE}, dormant AS (
    SELECT userid AS erased FROM activity_log WHERE userid <> ''
    GROUP BY userid HAVING max(file_date) + 28 <= (SELECT max(file_date) FROM activity_log)
)
SELECT table_name, year, month, count(*) AS rows_before, count(*) - count(erased) AS rows_after,
       count(DISTINCT erased) AS erased_users
FROM (
    SELECT 'songplays' AS table_name, year, month, user_id FROM songplays
    UNION ALL SELECT 'users', NULL, NULL, user_id FROM users
) LEFT JOIN dormant ON user_id = erased GROUP BY ALL
"""

SONG_VERSIONS = f"""
WITH versions AS (
    SELECT song_id, (row_number() OVER in_time)::INT AS version, title, artist_name, valid_from,
           lead(valid_from) OVER in_time AS valid_to
    FROM (
        SELECT song_id, title, artist_name, NULL AS valid_from FROM song_catalog
        QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_name) = 1
        UNION ALL
        SELECT song_id, title, artist_name, delivered_at FROM catalog_updates
        QUALIFY row_number() OVER (PARTITION BY song_id, delivered_at ORDER BY track_id DESC) = 1
    )
    WHERE song_id IS NOT NULL WINDOW in_time AS (PARTITION BY song_id ORDER BY valid_from NULLS FIRST)
), credited AS (
    SELECT song_id, version, ts FROM ({PLAYS}) JOIN versions ON song = title AND artist = artist_name
    WHERE ts >= coalesce(epoch_us(valid_from) / 1000, ts) AND (valid_to IS NULL OR ts < epoch_us(valid_to) / 1000)
    QUALIFY row_number() OVER (PARTITION BY ts, userid, sessionid, song, artist ORDER BY song_id) = 1
)
SELECT versions.*, count(ts) AS plays FROM versions LEFT JOIN credited USING (song_id, version) GROUP BY ALL
"""
