"""Helpers for building column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from a single JSON string, since ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def to_sort_keys(*columns: ColumnOrName) -> list[Column]:
    """Convert column names to ascending, nulls-last sort keys, leaving Column expressions unchanged."""
    return [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in columns
    ]


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the uncompressed row size: the byte length of the values as strings plus 8 bytes per column."""
    return F.octet_length(F.concat_ws("", *columns)) + 8 * len(columns)


def zero_if_null(column: ColumnOrName) -> Column:
    return F.coalesce(as_column(column), F.lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))
