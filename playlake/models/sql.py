"""Brute-force DuckDB SQL for the exact parts of the models, used as a reference in tests."""

from playlake.plans.sql import LISTENER_PLAYS, PLAYS, SESSION_PLAYS

IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.artist_id AS one, b.artist_id AS other
    FROM song_catalog a JOIN song_catalog b USING (artist_name)
    WHERE artist_name <> '' AND a.artist_id <> b.artist_id
), reachable (artist_id, member) AS (
    SELECT artist_id, artist_id FROM song_catalog WHERE artist_id IS NOT NULL
    UNION SELECT artist_id, other FROM reachable JOIN links ON member = one
)
SELECT artist_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY artist_id
"""

ARTIST_COOCCURRENCE = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT userid, sessionid, artist_id FROM ({SESSION_PLAYS}) WHERE artist_id IS NOT NULL)
), pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM members a JOIN members b USING (userid, sessionid) WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions HAVING count(*) >= 3
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, other_artist_id))::INT AS place,
       other_artist_id, shared_sessions, jaccard
FROM pairs QUALIFY place <= 10
"""

# One row per play with the next artist played, which is null at the end of a session.
ARTIST_TRANSITIONS = f"""
SELECT artist_id, lead(artist_id) OVER (PARTITION BY userid, sessionid ORDER BY ts, artist_id) AS next_artist_id
FROM ({SESSION_PLAYS}) WHERE artist_id IS NOT NULL
"""

EXACT_SIMILAR_USER_PAIRS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS songs
    FROM (SELECT DISTINCT userid, song, artist FROM ({PLAYS}) WHERE userid <> '' AND song || artist IS NOT NULL)
    QUALIFY songs >= 10
)
SELECT a.userid AS user_a, b.userid AS user_b, count(*) AS shared_songs,
       count(*) / (a.songs + b.songs - count(*)) AS jaccard
FROM members a JOIN members b USING (song, artist) WHERE a.userid < b.userid
GROUP BY a.userid, b.userid, a.songs, b.songs HAVING jaccard >= 0.7
"""

DAY_PART_SHARES = f"""
SELECT userid AS user_id, avg((part = 0)::INT) AS night, avg((part = 1)::INT) AS morning,
       avg((part = 2)::INT) AS afternoon, avg((part = 3)::INT) AS evening
FROM (SELECT DISTINCT userid, ts, hour(epoch_ms(ts)) // 6 AS part FROM ({LISTENER_PLAYS})) GROUP BY userid
"""

_LAST_DAY_MS = "(SELECT epoch_ms(max(file_date)::TIMESTAMP) FROM activity_log)"

CHURN_LABELS = f"""
SELECT userid AS user_id, NOT bool_or(ts >= cutoff AND ts < cutoff + 28::BIGINT * 86400000) AS lapsed
FROM (SELECT *, {_LAST_DAY_MS} - 27::BIGINT * 86400000 AS cutoff FROM ({LISTENER_PLAYS}))
GROUP BY userid HAVING bool_or(ts < cutoff)
"""

LAST_WEEK_HOURLY_PLAYS = f"""
SELECT epoch_ms(hour_ms) AS hour_start, count(ts) AS actual
FROM (SELECT {_LAST_DAY_MS} + unnest(range(-144, 24)) * 3600000 AS hour_ms)
LEFT JOIN (SELECT DISTINCT ts, userid, sessionid FROM ({PLAYS})) ON ts >= hour_ms AND ts < hour_ms + 3600000
GROUP BY hour_ms
"""
