"""Readers for JSON Lines files matching a glob on any file system supported by Spark."""

from __future__ import annotations

import itertools
import posixpath
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from playlake import schemas
from playlake.functions import epoch
from playlake.functions.json_records import STRICT_JSON, parse_object
from playlake.functions.text import is_non_blank
from playlake.session import configured
from playlake.storage import files

# Input layout relative to the root: songs are partitioned by three letters of the track ID, logs by
# year and month.
CATALOG_GLOB = "song_data/*/*/*/*.json"
LOG_GLOB = "log_data/*/*/*.json"

# Maximum files per micro-batch, so a failure reprocesses only one batch rather than the whole backlog.
FILES_PER_BATCH = 10_000

# By default, a file stream silently skips files over a week older than the newest one, such as backfilled files.
NO_FILE_AGE_LIMIT = {"maxFileAge": "365000d"}

CORRUPT_RECORD_COLUMN = "_corrupt_record"

_SCHEME_AND_HOST = r"^[^:/]+:(?://[^/]*+)?"


def read_lines(spark: SparkSession, glob: str, streaming: bool = False) -> DataFrame:
    """Read each line of the matching files as ``body``, with ``file_path``, ``modified_at`` and ``split_start``.

    ``file_path`` is absolute and has no scheme; ``split_start`` is the byte offset at which the
    line's input split begins.

    Only the directory part of the glob is expanded up front. Passing the full glob would make Spark
    check and list every file individually, which dominates the runtime when there is one file per song.
    """
    dir_glob, file_glob = posixpath.split(glob)
    reader = spark.read
    if streaming:
        reader = spark.readStream.options(
            maxFilesPerTrigger=FILES_PER_BATCH, **NO_FILE_AGE_LIMIT
        )
    raw_lines = reader.text(
        dir_glob or ".",
        lineSep="\n",
        pathGlobFilter=file_glob,
        recursiveFileLookup=True,
    )
    depth = files.depth(spark, re.sub(r"\{([^,}]*)[^}]*\}", r"\1", glob))
    at_glob_depth = F.col("_metadata.file_path").rlike(
        f"{_SCHEME_AND_HOST}(?:/[^/]++){{{depth}}}$"
    )
    encoded_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    return raw_lines.where(at_glob_depth).select(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("body"),
    )


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return ``file_path`` relative to ``root``."""
    prefix = re.sub(_SCHEME_AND_HOST, "", files.qualify_path(spark, root)).rstrip("/")
    return F.substr("file_path", F.lit(len(prefix) + 2))


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Drop blank lines and parse the rest into a ``record`` struct, which is null for malformed lines."""
    return lines.where(is_non_blank("body")).withColumn(
        "record", parse_object("body", StructType.fromDDL(schema))
    )


def record_fields(parsed: DataFrame) -> list[Column]:
    """Return the fields of ``record`` as columns, with lowercase names to match the staging tables."""
    return [
        F.col("record")[name].alias(name.lower())
        for name in parsed.schema["record"].dataType.names
    ]


def read_records(
    spark: SparkSession, glob: str, schema: str, streaming: bool = False
) -> DataFrame:
    """Read JSON files with an explicit schema, without failing on malformed records.

    Missing fields and mistyped numbers become null, undeclared fields are dropped, numbers in string
    fields are cast to strings, and a line that is not a single JSON object produces a row of nulls.
    """
    parsed = parse_lines(read_lines(spark, glob, streaming), schema)
    return parsed.select(*record_fields(parsed))


def read_catalog(spark: SparkSession, glob: str) -> DataFrame:
    return read_records(spark, glob, schemas.CATALOG)


def read_log(spark: SparkSession, glob: str, streaming: bool = False) -> DataFrame:
    return read_records(spark, glob, schemas.LOG_LINE, streaming)


def read_dated_log(spark: SparkSession, glob: str) -> DataFrame:
    """Read the log and add ``file_date`` from each file's name, falling back to its UTC modification date."""
    date_from_name = F.regexp_extract(
        "file_path", r"(\d{4}-\d\d-\d\d)[^/]*$", 1
    ).try_cast("date")
    file_date = F.coalesce(date_from_name, epoch.date(F.unix_millis("modified_at")))
    parsed = parse_lines(read_lines(spark, glob), schemas.LOG_LINE)
    return parsed.select(*record_fields(parsed), file_date.alias("file_date"))


def read_inferred(spark: SparkSession, glob: str) -> DataFrame:
    """Read JSON files with schema inference, which requires an extra pass over the data.

    Field names that differ only in case are disambiguated: in code point order, later ones get the suffix ``_2``,
    ``_3`` and so on. Malformed lines are kept in ``_corrupt_record``, which is the only column for empty input.
    """
    lines = read_lines(spark, glob).where(is_non_blank("body"))
    # Spark reports malformed lines in an extra field. Use a name absent from the data so that it stays null.
    placeholder_col = f"spare_{uuid.uuid4().hex}"
    inferred_fields = []
    if not lines.isEmpty():
        with configured(spark, {"spark.sql.caseSensitive": "true"}):
            inferred_fields = (
                spark.read.options(**STRICT_JSON)
                .json(glob, columnNameOfCorruptRecord=placeholder_col)
                .drop(placeholder_col)
                .schema
            )
    schema = StructType(list(inferred_fields)).add(placeholder_col, "string")
    record = F.col("record").cast(
        _disambiguate_field_names(schema, CORRUPT_RECORD_COLUMN)
    )
    parsed = lines.withColumn("record", parse_object("body", schema)).withColumn(
        "record", record
    )
    return parsed.select(
        F.when(F.col("record").isNull(), F.col("body")).alias(CORRUPT_RECORD_COLUMN),
        "record.*",
    ).drop(placeholder_col)


def _disambiguate_field_names(data_type: DataType, *reserved: str) -> DataType:
    """Recursively add numeric suffixes to field names that collide under Spark's case-insensitive resolution."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    result = StructType()
    used_names = set(reserved)
    original_names = {name.lower() for name in data_type.names}
    for field in data_type:
        name = field.name
        if name.lower() in used_names:
            candidates = (f"{field.name}_{suffix}" for suffix in itertools.count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names | original_names
            )
        used_names.add(name.lower())
        result.add(name, _disambiguate_field_names(field.dataType))
    return result
