"""Scratch storage that is shared by all executors and survives executor loss.

Each application creates its own directory under ``spark.checkpoint.dir``. A job releases the
intermediate tables it no longer needs. Tables that a lazy result still depends on are kept until the
application exits, or until the caller's enclosing ``scratch_scope`` ends.
"""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playlake.session import configured
from playlake.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not reread once the result is materialized, so cleanup need not wait for garbage collection.
_EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_Arguments = ParamSpec("_Arguments")

_scratch_dirs: dict[tuple[str, str], TemporaryFolder] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[set[str]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path in this application's scratch directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_dirs:
        _scratch_dirs[cache_key] = TemporaryFolder(spark, checkpoint_dir)
    path = _scratch_dirs[cache_key].new_path(prefix)
    _current_scope.get(set()).add(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage as ``checkpoint()`` does. Unlike a checkpoint, it allows column
    pruning downstream and gives Spark accurate size statistics for broadcast decisions.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _table_paths:
            _release_path(_table_paths.pop(df))


@contextmanager
def scratch_scope() -> Iterator[set[str]]:
    """Track the scratch paths this thread allocates within the block and delete them on exit."""
    allocated_paths: set[str] = set()
    token = _current_scope.set(allocated_paths)
    try:
        yield allocated_paths
    finally:
        _current_scope.reset(token)
        for path in allocated_paths:
            _release_path(path)


def materialized(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a multi-step job to materialize its result and delete its intermediate scratch data."""

    @functools.wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        spark = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ).sparkSession
        with configured(
            spark, _EAGER_SHUFFLE_CLEANUP
        ), scratch_scope() as allocated_paths:
            result_df = job(*args, **kwargs)
            if _table_paths.get(result_df) not in allocated_paths:
                result_df = materialize(result_df)
            allocated_paths.remove(_table_paths[result_df])
        _current_scope.get(set()).add(_table_paths[result_df])
        return result_df

    return wrapper


def _release_path(path: str) -> None:
    for scratch_dir in list(_scratch_dirs.values()):
        scratch_dir.take_back(path)
