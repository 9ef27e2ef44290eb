"""DuckDB batch queries that give the expected final contents of each streaming table in tests."""

from playlake.plans.sql import PLAYS
from playlake.sources.sql import LOG_RECORDS

_IS_ON_TIME = "coalesce(file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 2, false)"
_ON_TIME_PLAYS = f"{PLAYS} AND {_IS_ON_TIME}"
_FACT_KEY = "epoch_ms(ts) AS start_time, userid AS user_id, sessionid AS session_id"
_YEAR_AND_MONTH = "year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month"

INGESTED_PLAYS = f"SELECT {_FACT_KEY}, song, artist, level, {_YEAR_AND_MONTH} FROM ({LOG_RECORDS}) WHERE page = 'NextSong'"

# The stream deduplicates these rows by key, keeping the first to arrive.
CANDIDATE_FACTS = f"""
SELECT {_FACT_KEY}, level, song_id, artist_id, location, useragent AS user_agent, {_YEAR_AND_MONTH}
FROM ({_ON_TIME_PLAYS}) JOIN song_catalog ON song = title AND artist = artist_name
"""

LATE_PLAYS = f"{PLAYS} AND NOT {_IS_ON_TIME}"

HOURLY_PLAYS = f"""
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(DISTINCT (ts, userid, sessionid)) AS plays,
       count(DISTINCT nullif(userid, '')) AS listeners
FROM ({_ON_TIME_PLAYS}) GROUP BY 1
"""

TRENDING_SONGS = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, epoch_ms(ts)) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({_ON_TIME_PLAYS}) WHERE song IS NOT NULL AND artist IS NOT NULL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, song, artist))::INT AS place,
       song, artist, plays
FROM (SELECT window_start, song, artist, count(DISTINCT (ts, userid, sessionid)) AS plays FROM windowed GROUP BY ALL)
QUALIFY place <= 10
"""

LISTENING_SPELLS = f"""
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS gap
    FROM (SELECT DISTINCT userid, ts FROM ({_ON_TIME_PLAYS}) WHERE userid <> '')
)
SELECT userid AS user_id, epoch_ms(min(ts)) AS first_time, epoch_ms(max(ts)) AS last_time, count(*) AS plays
FROM (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM gaps)
GROUP BY userid, spell
"""

SHARED_ACCOUNTS = f"""
WITH located AS (
    SELECT DISTINCT userid, ts, sessionid, location FROM ({_ON_TIME_PLAYS})
    WHERE userid <> '' AND location <> '' AND sessionid IS NOT NULL
)
SELECT userid AS user_id, epoch_ms(ts)::DATE AS play_date, count(*) AS flagged_plays
FROM located play
WHERE EXISTS (
    FROM located other
    WHERE other.userid = play.userid AND other.sessionid <> play.sessionid AND other.location <> play.location
      AND other.ts BETWEEN play.ts - 300000 AND play.ts
) GROUP BY 1, 2
"""
