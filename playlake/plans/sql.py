"""Reference DuckDB SQL for the star schema and catalog matching queries, used by tests to verify results."""

PLAYS = "SELECT * FROM activity_log WHERE page = 'NextSong'"

LISTENER_PLAYS = f"{PLAYS} AND ts IS NOT NULL AND userid <> ''"

TRACK_IDS = """
SELECT title AS song, artist_name AS artist, min(song_id) AS song_id, min(artist_id) AS artist_id
FROM song_catalog GROUP BY ALL
"""

TRACK_PLAYS = f"""
SELECT * FROM (SELECT DISTINCT ts, userid, sessionid, song, artist FROM ({PLAYS}) WHERE ts IS NOT NULL)
LEFT JOIN ({TRACK_IDS}) USING (song, artist)
"""

SESSION_PLAYS = f"{TRACK_PLAYS} WHERE userid <> '' AND sessionid IS NOT NULL AND song || artist IS NOT NULL"

PLAY_DETAILS = f"""
SELECT epoch_ms(ts) AS start_time, userid AS user_id, sessionid AS session_id, level, location,
       useragent AS user_agent, song, artist
FROM ({PLAYS})
"""

SONGS = """
SELECT song_id, title, artist_id, year, duration FROM song_catalog
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
"""

ARTISTS = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_catalog
QUALIFY row_number() OVER (
    PARTITION BY artist_id, artist_name ORDER BY artist_location, artist_latitude, artist_longitude
) = 1
"""

USERS_WITH_LAST_PLAYED = f"""
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, epoch_ms(ts) AS last_played
FROM ({PLAYS})
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC NULLS LAST, firstname, lastname, gender, level) = 1
"""

USERS = f"SELECT * EXCLUDE (last_played) FROM ({USERS_WITH_LAST_PLAYED})"

TIME = f"""
SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
       month(start_time)::INT AS month, year(start_time)::INT AS year, strftime(start_time, '%a') AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM ({PLAYS}))
"""

CANONICAL_ARTISTS = """
SELECT artist_id,
       (SELECT artist_name FROM song_catalog o WHERE o.artist_id = c.artist_id AND artist_name <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS name,
       (SELECT artist_location FROM song_catalog o WHERE o.artist_id = c.artist_id AND artist_location <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS location,
       count(DISTINCT nullif(artist_name, '')) AS names, count(DISTINCT song_id) AS songs
FROM song_catalog c WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

LEVEL_HISTORY = """
WITH levels AS (
    SELECT userid, ts, max(level) AS level FROM activity_log
    WHERE ts IS NOT NULL AND level IS NOT NULL AND userid <> '' GROUP BY userid, ts
), changes AS (
    SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid AS user_id, (row_number() OVER w)::INT AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER w) AS valid_to
FROM changes WINDOW w AS (PARTITION BY userid ORDER BY ts)
"""

_NUMBERED_FACTS_OF_MATCHES = """
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       row_number() OVER (ORDER BY start_time, user_id, session_id) - 1 AS songplay_id,
       month(start_time)::INT AS month, year(start_time)::INT AS year
FROM (
    SELECT * FROM matches QUALIFY row_number() OVER (
        PARTITION BY start_time, user_id, session_id ORDER BY level, song_id, artist_id, location, user_agent
    ) = 1
)
"""

PAIRED_FACTS = f"""
WITH matches AS (
    SELECT p.*, song_id, artist_id FROM ({PLAY_DETAILS}) p JOIN song_catalog ON song = title AND artist = artist_name
) {_NUMBERED_FACTS_OF_MATCHES}
"""

INDEPENDENT_FACTS = f"""
WITH matches AS (
    SELECT p.*, s.song_id, a.artist_id
    FROM ({PLAY_DETAILS}) p JOIN ({SONGS}) s ON song = title JOIN ({ARTISTS}) a ON artist = name
) {_NUMBERED_FACTS_OF_MATCHES}
"""

DENSE_PLAY_IDS = f"""
SELECT *, row_number() OVER (ORDER BY start_time, user_id, session_id) - 1 AS songplay_id
FROM (SELECT DISTINCT start_time, user_id, session_id FROM ({PLAY_DETAILS}))
"""

ENRICHED_PLAYS = f"""
WITH used AS ({LISTENER_PLAYS}), usual_names AS (
    SELECT artist_id, artist_name FROM song_catalog WHERE artist_name IS NOT NULL GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
), levels AS (
    SELECT userid, level AS current_level FROM used
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC, level) = 1
), matches AS (
    SELECT ts, userid, sessionid, song_id, artist_id, title, year, duration
    FROM used JOIN song_catalog ON song = title AND artist = artist_name
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ts, userid, sessionid ORDER BY song_id, artist_id, title, year, duration
    ) = 1
)
SELECT epoch_ms(ts) AS start_time, userid AS user_id, sessionid AS session_id, song_id, artist_id, title,
       year AS release_year, duration, artist_name, current_level, hour(epoch_ms(ts))::INT AS hour,
       strftime(epoch_ms(ts), '%a') AS weekday
FROM matches JOIN usual_names USING (artist_id) JOIN levels USING (userid)
"""

UNMATCHED_PLAYS = f"""
SELECT * FROM ({PLAYS}) ANTI JOIN song_catalog ON song = title AND artist = artist_name
WHERE song IS NOT NULL AND artist IS NOT NULL
"""

MISSING_SONGS = f"""
SELECT song, artist, count(DISTINCT (ts, userid, sessionid)) AS plays, count(DISTINCT nullif(userid, '')) AS listeners,
       EXISTS (FROM song_catalog WHERE title = song) AS title_known,
       EXISTS (FROM song_catalog WHERE artist_name = artist) AS artist_known
FROM ({UNMATCHED_PLAYS}) GROUP BY song, artist
"""

_NORMALIZE_TEMPLATE = (
    "regexp_replace(trim(lower(nfc_normalize({})), ' '), ' +', ' ', 'g')"
)

NORMALIZED_MATCHES = f"""
SELECT song, artist, min(song_id) AS song_id, count(DISTINCT song_id) AS choices
FROM ({UNMATCHED_PLAYS}) JOIN song_catalog
  ON {_NORMALIZE_TEMPLATE.format("song")} = {_NORMALIZE_TEMPLATE.format("title")} AND {_NORMALIZE_TEMPLATE.format("artist")} = {_NORMALIZE_TEMPLATE.format("artist_name")}
WHERE song_id IS NOT NULL GROUP BY song, artist
"""
