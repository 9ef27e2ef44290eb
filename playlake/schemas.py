"""Schemas for the inputs and the five lake tables, as Spark DDL strings."""

# The ten fields of a catalog record.
CATALOG = (
    "song_id string, artist_id string, artist_name string, artist_location string, "
    "artist_latitude double, artist_longitude double, duration double, num_songs int, "
    "title string, year int"
)

# A catalog update: the full record plus its source file name (track_id) and delivery timestamp.
CATALOG_UPDATE = f"track_id string, delivered_at timestamp, {CATALOG}"

# Raw log fields, with the casing used by the app.
LOG_LINE = (
    "userId string, ts bigint, sessionId bigint, page string, song string, artist string, "
    "level string, firstName string, lastName string, gender string, location string, "
    "userAgent string, itemInSession bigint, length double"
)

# Staged events have the same fields in lowercase, plus the date of the source file.
ACTIVITY_LOG = f"{LOG_LINE.lower()}, file_date date"

SONGS = "song_id string, title string, artist_id string, year int, duration double"

ARTISTS = (
    "artist_id string, name string, location string, latitude double, longitude double"
)

USERS = (
    "user_id string, first_name string, last_name string, gender string, level string"
)

TIME = "start_time timestamp, hour int, day int, week int, month int, year int, weekday string"

SONGPLAYS = (
    "start_time timestamp, user_id string, level string, song_id string, artist_id string, "
    "session_id bigint, location string, user_agent string, songplay_id bigint, "
    "month int, year int"
)
