"""DuckDB SQL reference queries for the reports, used to compute expected results in tests."""

from playlake.plans.sql import (
    LISTENER_PLAYS,
    PLAYS,
    SESSION_PLAYS,
    TRACK_IDS,
    TRACK_PLAYS,
)

_DATE = "epoch_ms(ts)::DATE"
_WEEK = "date_trunc('week', epoch_ms(ts))::DATE"
_MONTH = "date_trunc('month', epoch_ms(ts))::DATE"
_LISTENER_COUNT = "count(DISTINCT nullif(userid, '')) AS listeners"

WEEKLY_SONG_CHART = f"""
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS place
    FROM (
        SELECT {_WEEK} AS week_start, song_id, count(*) AS plays, {_LISTENER_COUNT}
        FROM ({TRACK_PLAYS}) WHERE song_id IS NOT NULL GROUP BY ALL
    )
)
SELECT this.week_start, this.place, this.song_id, this.plays, this.listeners, earlier.place AS previous_place
FROM ranked this LEFT JOIN ranked earlier ON earlier.song_id = this.song_id AND earlier.week_start = this.week_start - 7
WHERE this.place <= 40
"""

TOP_ARTISTS_BY_LOCATION = f"""
WITH heard AS (
    SELECT *, count(DISTINCT userid) OVER (PARTITION BY location) AS audience
    FROM ({PLAYS}) JOIN ({TRACK_IDS}) USING (song, artist) WHERE userid <> '' AND artist_id IS NOT NULL
)
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, artist_id))::INT AS place,
       artist_id, listeners, listeners / audience AS reach
FROM (SELECT location, artist_id, audience, {_LISTENER_COUNT} FROM heard GROUP BY ALL) QUALIFY place <= 5
"""

ARTIST_MONTHLY_SHARE = f"""
WITH monthly AS (
    SELECT artist_id, {_MONTH} AS month_start, count(*) AS plays, {_LISTENER_COUNT}
    FROM ({TRACK_PLAYS}) WHERE artist_id IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.plays / sum(this.plays) OVER (PARTITION BY this.month_start) AS play_share,
       this.plays - coalesce(earlier.plays, 0) AS plays_change
FROM monthly this LEFT JOIN monthly earlier
  ON earlier.artist_id = this.artist_id AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
"""

USE_BY_RELEASE_DECADE = f"""
WITH songs AS (
    SELECT song_id, (min(year) FILTER (year > 0) // 10 * 10)::INT AS decade,
           coalesce(max(duration) FILTER (duration > 0 AND duration <= 86400), 0) AS duration
    FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id
)
SELECT decade, count(DISTINCT song_id) AS songs, count(DISTINCT song_id) FILTER (ts IS NOT NULL) AS played_songs,
       count(ts) AS plays, coalesce(sum(duration) FILTER (ts IS NOT NULL), 0) / 3600 AS hours
FROM songs LEFT JOIN ({TRACK_PLAYS}) USING (song_id) GROUP BY decade
"""

USE_BY_ARTIST_ORIGIN = f"""
WITH homes AS (
    SELECT artist_id, (floor(artist_latitude / 10) * 10)::INT AS cell_latitude,
           (floor(artist_longitude / 10) * 10)::INT AS cell_longitude
    FROM song_catalog WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude) = 1
)
SELECT cell_latitude, cell_longitude, count(DISTINCT artist_id) AS artists,
       count(DISTINCT artist_id) FILTER (ts IS NOT NULL) AS played_artists, count(ts) AS plays
FROM (SELECT DISTINCT artist_id FROM song_catalog WHERE artist_id IS NOT NULL)
LEFT JOIN homes USING (artist_id) LEFT JOIN ({TRACK_PLAYS}) USING (artist_id) GROUP BY ALL
"""

TRAFFIC_BY_WEEKDAY_AND_HOUR = f"""
SELECT *, plays / sum(plays) OVER (PARTITION BY level) AS play_share
FROM (
    SELECT level, strftime(epoch_ms(ts), '%a') AS weekday, hour(epoch_ms(ts))::INT AS hour,
           count(DISTINCT (ts, userid, sessionid)) AS plays, {_LISTENER_COUNT}
    FROM ({PLAYS}) WHERE ts IS NOT NULL GROUP BY ALL
)
"""

TRAFFIC_ROLLUP = f"""
SELECT grouping(month_start, level, gender)::INT AS rolled_up, month_start, level, gender,
       count(DISTINCT (ts, userid, sessionid)) AS plays, count(DISTINCT (userid, sessionid)) AS sessions, {_LISTENER_COUNT}
FROM (SELECT *, {_MONTH} AS month_start FROM ({PLAYS}) WHERE ts IS NOT NULL)
GROUP BY CUBE (month_start, level, gender) HAVING count(*) > 0
"""

DAILY_PEAKS = f"""
WITH runs AS (
    SELECT ts, ts + floor(max(length))::BIGINT * 1000 AS finish FROM ({PLAYS})
    WHERE ts IS NOT NULL AND length BETWEEN 1 AND 86400 GROUP BY ts, userid, sessionid
), loads AS (
    SELECT starts.ts, starts.n, count(*) AS running
    FROM (SELECT ts, count(*) AS n FROM runs GROUP BY ts) starts
    JOIN runs ON runs.ts <= starts.ts AND starts.ts < finish GROUP BY ALL
)
SELECT {_DATE} AS play_date, sum(n)::BIGINT AS plays, max(running) AS peak,
       epoch_ms(first(ts ORDER BY running DESC, ts)) AS peak_time
FROM loads GROUP BY 1
"""

ACTIVE_LISTENERS = f"""
WITH visits AS (
    SELECT DISTINCT userid, {_DATE} AS visit, min({_DATE}) OVER (PARTITION BY userid) AS first_visit
    FROM ({LISTENER_PLAYS})
)
SELECT play_date, count(DISTINCT userid) FILTER (visit = play_date) AS daily,
       count(DISTINCT userid) FILTER (visit >= play_date - 6) AS weekly, count(DISTINCT userid) AS monthly,
       count(DISTINCT userid) FILTER (first_visit = play_date) AS newcomers
FROM (SELECT DISTINCT visit AS play_date FROM visits) JOIN visits ON visit BETWEEN play_date - 27 AND play_date
GROUP BY play_date
"""

LISTENING_PROFILES = f"""
WITH heard AS (SELECT *, {_DATE} AS visit FROM ({TRACK_PLAYS}) WHERE userid <> ''), streaks AS (
    SELECT *, count(DISTINCT visit) OVER (PARTITION BY userid, streak) AS streak_days
    FROM (
        SELECT *, visit - (dense_rank() OVER (PARTITION BY userid ORDER BY visit))::INT AS streak,
               count(artist) OVER (PARTITION BY userid, artist) AS artist_plays
        FROM heard
    )
)
SELECT userid AS user_id, count(*) AS plays, min(visit) AS first_date, max(visit) AS last_date,
       count(DISTINCT visit) AS active_days, max(streak_days) AS longest_streak, count(DISTINCT artist) AS artists,
       first(artist ORDER BY artist_plays DESC, artist) AS top_artist
FROM streaks GROUP BY userid
"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT userid, {_WEEK} AS week_start, min({_WEEK}) OVER (PARTITION BY userid) AS cohort_week
    FROM ({LISTENER_PLAYS})
), sizes AS (SELECT cohort_week, count(DISTINCT userid) AS cohort_size FROM weeks GROUP BY 1)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later, count(*) AS listeners, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week) GROUP BY 1, 2, 4
"""

UPGRADE_FUNNEL = """
WITH used AS (SELECT * FROM activity_log WHERE ts IS NOT NULL AND userid <> ''),
s1 AS (SELECT userid, min(ts) AS t1 FROM used WHERE page = 'NextSong' AND level = 'free' GROUP BY 1),
s2 AS (SELECT userid, min(ts) AS t2 FROM used JOIN s1 USING (userid) WHERE page = 'Upgrade' AND ts > t1 GROUP BY 1),
s3 AS (
    SELECT userid, min(ts) AS t3 FROM used JOIN s2 USING (userid) WHERE page = 'SubmitUpgrade' AND ts > t2 GROUP BY 1
), s4 AS (
    SELECT userid, min(ts) AS t4 FROM used JOIN s3 USING (userid)
    WHERE page = 'NextSong' AND level = 'paid' AND ts > t3 GROUP BY 1
)
SELECT date_trunc('month', epoch_ms(t1))::DATE AS month_start, count(t1) AS free_listeners, count(t2) AS viewed,
       count(t3) AS submitted, count(t4) AS paid_listeners, median((t3 - t1) / 3600000) AS median_hours
FROM s1 LEFT JOIN s2 USING (userid) LEFT JOIN s3 USING (userid) LEFT JOIN s4 USING (userid) GROUP BY 1
"""

SESSION_SUMMARIES = """
SELECT userid AS user_id, sessionid AS session_id, epoch_ms(min(ts)) AS first_time, epoch_ms(max(ts)) AS last_time,
       max(ts) - min(ts) AS span_ms, count(DISTINCT (ts, page)) AS events,
       count(DISTINCT ts) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artists, first(page ORDER BY ts DESC, page) AS exit_page
FROM activity_log WHERE ts IS NOT NULL AND userid IS NOT NULL AND sessionid IS NOT NULL GROUP BY userid, sessionid
"""

NEXT_SONGS = f"""
WITH steps AS (
    SELECT song_id, lead(song_id) OVER (PARTITION BY userid, sessionid ORDER BY ts, song_id) AS next_song_id
    FROM ({SESSION_PLAYS}) WHERE song_id IS NOT NULL
)
SELECT song_id, (row_number() OVER (PARTITION BY song_id ORDER BY transitions DESC, next_song_id))::INT AS place,
       next_song_id, transitions, transitions / sum(transitions) OVER (PARTITION BY song_id) AS probability
FROM (SELECT *, count(*) AS transitions FROM steps WHERE song_id <> next_song_id GROUP BY ALL) QUALIFY place <= 3
"""

SKIP_RATES = f"""
WITH gaps AS (
    SELECT song_id, min(ts) OVER (
        PARTITION BY userid, sessionid ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) - ts AS gap
    FROM ({SESSION_PLAYS})
)
SELECT song_id, count(*) AS judged_plays, count(*) FILTER (gap < 30000) AS skipped_plays,
       skipped_plays / judged_plays AS skip_rate
FROM gaps WHERE gap IS NOT NULL AND song_id IS NOT NULL GROUP BY song_id
"""

# Exact results used to validate the approximate reports.

EXACT_TABLE_SIZES = f"""
SELECT 'songs' AS item, count(DISTINCT [song_id]) AS n FROM song_catalog
UNION ALL SELECT 'artists', count(DISTINCT (artist_id, artist_name)) FROM song_catalog
UNION ALL SELECT 'users', count(DISTINCT [userid]) FROM ({PLAYS})
UNION ALL SELECT 'time', count(DISTINCT [ts]) FROM ({PLAYS})
UNION ALL SELECT 'plays', count(DISTINCT (ts, userid, sessionid)) FROM ({PLAYS})
"""

EXACT_ARTIST_LISTENERS = f"""
SELECT artist_id, month_start, {_LISTENER_COUNT}
FROM (SELECT *, {_MONTH} AS month_start FROM ({TRACK_PLAYS}) WHERE userid <> '' AND artist_id IS NOT NULL)
GROUP BY artist_id, ROLLUP (month_start)
"""

EXACT_SESSION_SPANS = f"""
SELECT min({_MONTH}) AS month_start, max(ts) - min(ts) AS span_ms
FROM ({LISTENER_PLAYS}) WHERE sessionid IS NOT NULL GROUP BY userid, sessionid
"""

EXACT_TRACK_COUNTS = f"SELECT song, artist, count(*) AS n FROM ({PLAYS}) WHERE song || artist IS NOT NULL GROUP BY ALL"

SONG_FEEDBACK = f"""
WITH events AS (SELECT * FROM activity_log WHERE ts IS NOT NULL AND sessionid IS NOT NULL AND userid <> ''),
started AS (
    SELECT userid, sessionid, ts AS started_at, song_id
    FROM events LEFT JOIN ({TRACK_IDS}) USING (song, artist) WHERE page = 'NextSong'
), reactions AS (
    SELECT userid, song_id, ts, page FROM events JOIN started USING (userid, sessionid)
    WHERE page IN ('Like', 'Dislike') AND started_at <= ts
    QUALIFY row_number() OVER (PARTITION BY userid, sessionid, ts, page ORDER BY started_at DESC, song_id) = 1
), verdicts AS (
    SELECT * FROM reactions WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, song_id ORDER BY ts DESC, page = 'Like') = 1
)
SELECT song_id, count(*) FILTER (page = 'Like') AS likes, count(*) FILTER (page = 'Dislike') AS dislikes,
       likes / count(*) AS like_share
FROM verdicts GROUP BY song_id
"""

_AGENT_TOKEN_PATTERN = '[^ /;"()]+'

DEVICE_USAGE = rf"""
SELECT nullif(agent.app, '') AS app, nullif(agent.device, '') AS device, nullif(agent.os, '') AS os,
       count(DISTINCT (userid, sessionid)) AS sessions,
       count(DISTINCT (ts, userid, sessionid)) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT (ts, userid, sessionid)) FILTER (page = 'Error') AS errors,
       count(DISTINCT nullif(userid, '')) FILTER (page = 'NextSong') AS listeners
FROM (
    SELECT *, regexp_extract(
        useragent, '^"?({_AGENT_TOKEN_PATTERN})/{_AGENT_TOKEN_PATTERN} \(({_AGENT_TOKEN_PATTERN}); ({_AGENT_TOKEN_PATTERN}) {_AGENT_TOKEN_PATTERN}\)',
        ['app', 'device', 'os']
    ) AS agent
    FROM activity_log
) GROUP BY ALL
"""
