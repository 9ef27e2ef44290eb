"""Archive raw input files as tables with one row per line, and restore them to directory trees.

Millions of small files are expensive to store and list, so old input files are archived as rows of
``file_path``, ``line_no`` and ``body``. Restoring an archive lets the file-based jobs reprocess it.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName
from playlake.operators.sequences import with_running_total
from playlake.sources import json_files
from playlake.storage import files
from playlake.storage.workspace import new_scratch_path

LINES_PER_CHUNK = 1_000_000

_DIR_PATTERN = r"^(.*/)?"
_CHUNK_MARKER = "~piece~"


def matches_glob(path: ColumnOrName, glob: str) -> Column:
    """Match archived paths against a glob. The only supported wildcard is ``*``, which does not match ``/``."""
    pattern = "[^/]*".join(re.escape(part) for part in glob.split("*"))
    return F.regexp_like(path, F.lit(rf"\A{pattern}\z"))


def read_numbered_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Read each line of the matching files with its absolute ``file_path`` and 1-based ``line_no``."""
    lines = json_files.read_lines(spark, glob).withColumn(
        "read_order", F.monotonically_increasing_id()
    )
    numbered_lines = with_running_total(
        lines, ["file_path"], "split_start", ["read_order"], F.lit(1), "line_no"
    )
    return numbered_lines.select("file_path", "line_no", "body")


def archive_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Read the files matching ``glob`` under ``root`` as archive rows, with paths relative to ``root``."""
    return read_numbered_lines(spark, f"{root}/{glob}").withColumn(
        "file_path", json_files.relative_path(spark, root)
    )


def restore_logs(archive: DataFrame, lines_per_piece: int = LINES_PER_CHUNK) -> str:
    """Restore archived log files to a new scratch directory and return its path.

    Large files are split into chunks in the same directory, so that no single task has to write all of one.
    ``original_path`` maps a chunk's path back to its source file.
    """
    chunk_index = F.floor((F.col("line_no") - 1) / lines_per_piece)
    chunk_path = F.regexp_replace(
        "file_path",
        F.lit(_DIR_PATTERN),
        F.concat(F.lit(f"$1{_CHUNK_MARKER}"), chunk_index, F.lit("~")),
    )
    lines = archive.withColumn(
        "target", F.when(chunk_index == 0, F.col("file_path")).otherwise(chunk_path)
    )
    sorted_lines = lines.repartition("target").sortWithinPartitions("target", "line_no")
    return _write_tree(sorted_lines, json_files.LOG_GLOB)


def original_path(path: ColumnOrName) -> Column:
    return F.regexp_replace(path, rf"{_CHUNK_MARKER}-?\d+~", "")


def restore_catalog(archive: DataFrame) -> str:
    """Restore archived catalog files to a new scratch directory and return its path.

    Each record keeps its directory and file extension, so a glob selects the same records as before.
    The single-line files in each directory are compacted, since nothing depends on their names.
    """
    with_path_parts = archive.select(
        F.regexp_extract("file_path", _DIR_PATTERN, 1).alias("folder"),
        F.regexp_extract("file_path", r"(\.[^./]*)$", 1).alias("extension"),
        "body",
    )
    compacted_path = F.concat(
        "folder", F.lit("bundle-"), F.spark_partition_id(), "extension"
    )
    lines = with_path_parts.hint("rebalance", "folder").withColumn(
        "target", compacted_path
    )
    return _write_tree(lines.sortWithinPartitions("target"), json_files.CATALOG_GLOB)


def _write_tree(lines: DataFrame, glob: str) -> str:
    """Write consecutive rows with the same ``target`` to that path under a new scratch root, and return the root.

    Spark's writers cannot set file names, so tasks write through Arrow's file system API. Each file is written
    to a temporary path and renamed once complete, so failed or duplicate task attempts expose no partial output.
    """
    spark = lines.sparkSession
    root = new_scratch_path(spark, "delivery")
    # Create a placeholder directory so that an empty archive reads as zero rows instead of a missing path.
    files.make_dir(spark, f"{root}/{posixpath.dirname(glob).replace('*', 'empty')}")
    root_uri = re.sub(r"^s3[an]:", "s3:", files.qualify_path(spark, root)).replace(
        " ", "%20"
    )

    def concat_lines_by_target(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            targets = pc.run_end_encode(batch["target"])
            grouped = pa.ListArray.from_arrays(
                [0, *targets.run_ends.to_pylist()], batch["line"].cast(pa.binary())
            )
            contents = (joined.as_buffer() for joined in pc.binary_join(grouped, b""))
            yield from zip(targets.values.to_pylist(), contents, strict=True)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for target, parts in groupby(
            concat_lines_by_target(batches), key=lambda part: part[0]
        ):
            if ".." in target.split("/"):
                raise ValueError(f"Archived path leaves its tree: {target}")
            parent_dir = posixpath.dirname(f"{base_path}/{target}")
            file_system.create_dir(parent_dir)
            temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as out:
                for _, content in parts:
                    out.write(content)
            file_system.move(temp_path, f"{base_path}/{target}")
        return iter(())

    terminated_lines = lines.select(
        "target", F.concat_ws("", "body", F.lit("\n")).alias("line")
    )
    terminated_lines.mapInArrow(write_files, "unused int").write.format("noop").mode(
        "append"
    ).save()
    return root
