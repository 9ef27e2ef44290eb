"""Predicates and normalization for string columns."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, as_column


def is_non_empty(column: ColumnOrName) -> Column:
    """Return true if the string is neither null nor empty."""
    return as_column(column).isNotNull() & (as_column(column) != "")


def is_non_blank(column: ColumnOrName) -> Column:
    """Return true if the string contains a non-whitespace character."""
    return as_column(column).rlike(r"\S")


def normalize_text(column: ColumnOrName) -> Column:
    """Normalize to Unicode NFC, lowercase, trim and collapse repeated spaces."""

    # Spark has no built-in Unicode normalization, so this step uses a pandas UDF on Arrow batches.
    @F.pandas_udf("string")
    def to_lowercase_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return F.regexp_replace(F.trim(to_lowercase_nfc(as_column(column))), " {2,}", " ")
