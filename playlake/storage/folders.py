"""Hive-style partition paths, and I/O for heavily partitioned tables on a mounted file system.

On such file systems, Hadoop without its native library spawns a process to set permissions on every
directory, file and checksum it creates, which takes far longer than writing a small file. Tasks
therefore read and write these files with Arrow. The layout matches Spark's, so any reader can open it.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import sys
import tempfile
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.operators.frames import create_literal_df, get_shuffle_partitions

# Pickle by value: tasks call this module's helpers, and executors may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's partition name for null or empty values, and the characters it escapes in other values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"}

_FILES_PER_SCAN = 1000
_ROWS_PER_BATCH = 10_000


def format_partition_path(columns: Sequence[str], values: Sequence[str | None]) -> str:
    """Return the relative path for the given partition values, using Spark's escaping rules."""
    escaped = (
        _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION
        )
        for value in values
    )
    return "/".join(
        f"{name}={value}" for name, value in zip(columns, escaped, strict=True)
    )


def write_partitions(df: DataFrame, root: str, partition_by: Sequence[str]) -> int:
    """Write ``df`` to the empty directory ``root``, one file per task and partition, and return the row count.

    Each file is renamed only once complete, and its final name is the same in every attempt, so
    failed or duplicate task attempts are safe. Output stays in a staging directory until all tasks finish.
    """
    job_id = uuid.uuid4().hex
    data_columns = [name for name in df.columns if name not in partition_by]
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec").lower()
    options = {
        "compression": _ARROW_CODECS.get(codec, codec),
        "store_schema": False,
        "write_page_checksum": True,
    }

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            keys, data = pc.run_end_encode(batch["_folder"]), batch.select(data_columns)
            spans = itertools.pairwise([0, *keys.run_ends.to_pylist()])
            yield from zip(
                keys.values.to_pylist(),
                (data[start:end] for start, end in spans),
                strict=True,
            )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_id = TaskContext.get().partitionId()
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        row_count = 0
        for file_index, (key, chunks) in enumerate(
            itertools.groupby(split_by_partition(batches), key=lambda item: item[0])
        ):
            _, first_chunk = next(chunks)
            with pa.OSFile(temp_path, "wb") as sink, pq.ParquetWriter(
                sink, first_chunk.schema, **options
            ) as writer:
                for chunk in itertools.chain(
                    [first_chunk], (chunk for _, chunk in chunks)
                ):
                    writer.write_batch(chunk)
                    row_count += len(chunk)
            partition_dir = f"{staged_table_dir}/{format_partition_path(partition_by, json.loads(key))}"
            os.makedirs(partition_dir, exist_ok=True)
            os.replace(
                temp_path,
                f"{partition_dir}/part-{task_id:05d}-{job_id}-c{file_index:03d}.parquet",
            )
        yield pa.record_batch({"written": [row_count]})

    partition_key = F.to_json(
        F.array(
            *(F.nullif(F.col(name).cast("string"), F.lit("")) for name in partition_by)
        )
    )
    sorted_df = df.select(
        *data_columns, partition_key.alias("_folder")
    ).sortWithinPartitions("_folder")
    with tempfile.TemporaryDirectory(
        prefix="_temporary-", dir=root, ignore_cleanup_errors=True
    ) as staging_dir:
        os.chmod(staging_dir, os.stat(root).st_mode)
        os.mkdir(staged_table_dir := f"{staging_dir}/tree")
        task_counts = sorted_df.mapInArrow(write_files, "written bigint").collect()
        for name in os.listdir(staged_table_dir):
            os.rename(f"{staged_table_dir}/{name}", f"{root}/{name}")
    return sum(row.written for row in task_counts)


def read_partitions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read all rows under ``root``, adding a ``_file`` column. The driver lists only the top level."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in _iter_paths(batches):
            yield pa.record_batch(
                {
                    "path": pa.array(
                        _list_entries(path) if os.path.isdir(path) else [path],
                        pa.string(),
                    )
                }
            )

    def scan_files(paths: Iterator[str]) -> Iterator[pa.RecordBatch]:
        parquet_format = ds.ParquetFileFormat(
            pre_buffer=False, page_checksum_verification=True
        )
        options = {
            "partitioning": ds.HivePartitioning(
                arrow_schema, null_fallback=_NULL_PARTITION
            ),
            "partition_base_dir": root,
        }
        while scan_paths := list(itertools.islice(paths, _FILES_PER_SCAN)):
            dataset = ds.dataset(scan_paths, arrow_schema, parquet_format, **options)
            yield from dataset.to_batches(
                columns=[*arrow_schema.names, "__filename"], use_threads=False
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in scan_files(
            file for path in _iter_paths(batches) for file in _iter_data_files(path)
        ):
            buffer.append(batch)
            if (row_count := row_count + len(batch)) >= _ROWS_PER_BATCH:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, row_count = [], 0
        if row_count:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()

    top_paths_df = create_literal_df(
        spark, [(path,) for path in _list_entries(root)], "path string"
    )
    child_paths_df = top_paths_df.mapInArrow(
        list_children, top_paths_df.schema
    ).repartition(get_shuffle_partitions(top_paths_df), "path")
    return child_paths_df.mapInArrow(
        read_files, f"{schema}, __filename string"
    ).withColumnRenamed("__filename", "_file")


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _list_entries(directory: str) -> list[str]:
    """List the paths in a directory, excluding markers, checksums and temporary output."""
    names = (name for name in os.listdir(directory) if not name.startswith("."))
    return [
        f"{directory}/{name}"
        for name in names
        if "=" in name or not name.startswith("_")
    ]


def _iter_data_files(path: str) -> Iterator[str]:
    if os.path.isdir(path):
        for entry in _list_entries(path):
            yield from _iter_data_files(entry)
    else:
        yield path
