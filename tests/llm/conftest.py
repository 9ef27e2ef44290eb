from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from playlake.operators.frames import create_literal_df
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    corpora.make_edge_case_corpus(spark).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def empty(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, [], corpora.DOCUMENT_SCHEMA)
