"""DuckDB SQL reference queries over the archive tables, used to compute expected reader output in tests."""

_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"
_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_JSON_OBJECT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"

CATALOG_RECORDS = rf"""
SELECT j ->> 'song_id' AS song_id, j ->> 'artist_id' AS artist_id, j ->> 'artist_name' AS artist_name,
       j ->> 'artist_location' AS artist_location,
       CASE WHEN json_type(j, 'artist_latitude') IN {_NUMERIC_TYPES} THEN (j ->> 'artist_latitude')::DOUBLE
       END AS artist_latitude,
       CASE WHEN json_type(j, 'artist_longitude') IN {_NUMERIC_TYPES} THEN (j ->> 'artist_longitude')::DOUBLE
       END AS artist_longitude,
       CASE WHEN json_type(j, 'duration') IN {_NUMERIC_TYPES} THEN (j ->> 'duration')::DOUBLE END AS duration,
       CASE WHEN json_type(j, 'num_songs') IN {_INTEGER_TYPES} THEN TRY_CAST(j ->> 'num_songs' AS INT) END AS num_songs,
       j ->> 'title' AS title,
       CASE WHEN json_type(j, 'year') IN {_INTEGER_TYPES} THEN TRY_CAST(j ->> 'year' AS INT) END AS year
FROM (
    SELECT {_JSON_OBJECT} AS j FROM song_files
    WHERE regexp_full_match(file_path, 'song_data/[^/]*/[^/]*/[^/]*/[^/]*\.json') AND regexp_matches(body, '\S')
)
"""

LOG_OBJECTS = rf"""
SELECT file_path, line_no, {_JSON_OBJECT} AS j FROM log_lines
WHERE regexp_full_match(file_path, 'log_data/[^/]*/[^/]*/[^/]*\.json') AND regexp_matches(body, '\S')
"""

PARSED_LOG_LINES = f"""
SELECT file_path, line_no, j IS NULL AS broken, j ->> 'userId' AS userid,
       CASE WHEN json_type(j, 'ts') IN {_INTEGER_TYPES} THEN TRY_CAST(j ->> 'ts' AS BIGINT) END AS ts,
       CASE WHEN json_type(j, 'sessionId') IN {_INTEGER_TYPES} THEN TRY_CAST(j ->> 'sessionId' AS BIGINT) END AS sessionid,
       j ->> 'page' AS page, j ->> 'song' AS song, j ->> 'artist' AS artist, j ->> 'level' AS level,
       j ->> 'firstName' AS firstname, j ->> 'lastName' AS lastname, j ->> 'gender' AS gender,
       j ->> 'location' AS location, j ->> 'userAgent' AS useragent,
       CASE WHEN json_type(j, 'itemInSession') IN {_INTEGER_TYPES} THEN TRY_CAST(j ->> 'itemInSession' AS BIGINT)
       END AS iteminsession,
       CASE WHEN json_type(j, 'length') IN {_NUMERIC_TYPES} THEN (j ->> 'length')::DOUBLE END AS length
FROM ({LOG_OBJECTS})
"""

LOG_RECORDS = f"SELECT * EXCLUDE (file_path, line_no, broken) FROM ({PARSED_LOG_LINES})"
