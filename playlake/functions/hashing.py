"""Row-level and aggregate hash expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, as_column


def row_hash(*columns: ColumnOrName, seed: int = 0) -> Column:
    """Return a null-safe 64-bit hash of the columns.

    Spark's built-in hashes skip nulls, so null flags are added to distinguish ``(null, x)`` from ``(x, null)``.
    """
    values = [as_column(column) for column in columns]
    return F.xxhash64(F.lit(seed), *(value.isNull() for value in values), *values)


def hash_bucket(column: ColumnOrName, num_buckets: int, seed: int = 0) -> Column:
    """Assign each value a deterministic bucket in ``[0, num_buckets)``."""
    return F.pmod(row_hash(column, seed=seed), num_buckets).cast("int")


def set_fingerprint(*columns: ColumnOrName) -> Column:
    """Aggregate a group's rows into an order-independent fingerprint.

    Summing each of two independent 64-bit hashes allows partial aggregation and avoids collecting rows.
    """
    hash_sums = [
        F.sum(row_hash(*columns, seed=seed).cast("decimal(28, 0)")) for seed in (1, 2)
    ]
    return F.md5(F.concat_ws(":", *hash_sums))
