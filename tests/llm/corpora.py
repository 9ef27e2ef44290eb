"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with operators' output or temporary columns, plus some that are awkward to quote.
CONFLICTING_COLUMNS = (
    "key size Score label count hash node class part tie result sizes matches kept copies shard license verdict "
    "contaminated n_words digest _0 _1 _lookup _lookup_key _place a.b"
).split()


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough that different seeds share no passage."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bcdfghkmnprstaeou", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with sequential IDs from 0, spread across a few partitions."""
    return create_literal_df(
        spark, [(n, text, "web") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    ).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, blank texts, a huge text and word, duplicate rows and a duplicate ID."""
    duplicate_text = " ".join(generate_words("twice", 60))
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "web"),
        (4, duplicate_text, "web"),
        (4, duplicate_text, "web"),
        (5, " ".join(generate_words("first", 50)), "books"),
        (5, " ".join(generate_words("second", 70)), "books"),
        (None, " ".join(generate_words("no id", 40)), None),
        (None, None, None),
        (6, " ".join(generate_words("long", 250_000)), "web"),
        (7, "x" * 100_000 + " Ж\u00a0\U0001f3b5 \x00 İ", ""),
    ]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_literal_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_rows_pass_through(
    result: DataFrame, source: DataFrame, added_columns: Sequence[str]
) -> list[dict]:
    """Assert that each source row appears once, unchanged apart from ``added_columns``. Return the result rows."""
    preserved_columns = [
        name for name in source.columns if name.lower() not in added_columns
    ]
    assert result.columns == [*preserved_columns, *added_columns]
    source_rows = source.toArrow().to_pylist()
    result_rows = result.toArrow().to_pylist()
    before, after = (
        Counter(tuple(row[name] for name in preserved_columns) for row in rows)
        for rows in (source_rows, result_rows)
    )
    assert after == before
    return result_rows


def collect_by_doc_id(result: DataFrame, column: str) -> dict:
    return dict(result.select("doc_id", column).collect())


def run_sql_on_documents(statement: str, docs: DataFrame) -> pa.Table:
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return pa.table(connection.sql(statement))
