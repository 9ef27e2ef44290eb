"""Column expressions and join helpers shared by all corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.hashing import row_hash
from playlake.operators.joins import lookup
from playlake.operators.ranking import keep_first

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<hash: bigint, crc: bigint>"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced by U+FFFD, since Python and Arrow reject them."""
    return F.make_valid_utf8(text_or_empty())


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_key(*columns: str) -> Column:
    """Return a 96-bit fingerprint of a row's text and the given columns."""
    return F.struct(
        row_hash(*columns, text_or_empty()).alias("hash"),
        F.crc32(text_or_empty()).alias("crc"),
    )


def row_key() -> Column:
    """Return a key that identifies a document in intermediate results, even if its ID is null or duplicated."""
    return content_key("doc_id")


def alias_columns_by_position(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns and rename the existing ones by position to avoid name collisions."""
    return df.select("*", *temp_columns.values()).toDF(
        *_positional_names(df), *temp_columns
    )


def restore_columns(
    aliased_df: DataFrame, original_df: DataFrame, result_columns: Sequence[str] = ()
) -> DataFrame:
    """Undo ``alias_columns_by_position``, with ``result_columns`` replacing original columns of the same name."""
    name_pairs = zip(_positional_names(original_df), original_df.columns, strict=True)
    return aliased_df.select(
        *(
            F.col(alias).alias(name)
            for alias, name in name_pairs
            if name.lower() not in result_columns
        ),
        *result_columns,
    )


def join_annotations(
    df: DataFrame, join_key: Column, annotations_df: DataFrame
) -> DataFrame:
    """Left join ``annotations_df``, which must have at most one row per ``key``. Unmatched rows get nulls."""
    joined_df = lookup(
        alias_columns_by_position(df, key=join_key), annotations_df, ["key"], "left"
    )
    return restore_columns(joined_df, df, annotations_df.drop("key").columns)


def select_unique_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` in the unique ``key`` column of ``keys_df``. Text is shuffled only once."""
    deduplicated_df = keep_first(
        alias_columns_by_position(docs, key=row_key()), ["key"]
    )
    # Use an inner join because Spark would push a semi join below the deduplication.
    return restore_columns(deduplicated_df.join(keys_df.select("key"), "key"), docs)


def _positional_names(df: DataFrame) -> list[str]:
    return [f"_{position}" for position in range(len(df.columns))]
