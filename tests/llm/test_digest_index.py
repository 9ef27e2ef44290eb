import hashlib

import pyarrow.parquet as pq
import pytest

from playlake.llm import queries, sql
from playlake.llm.corpus import read_table
from playlake.llm.digest_index import DigestIndex, digests
from playlake.operators.frames import create_literal_df
from tests.compare import assert_results_equal, get_executed_plan, collect_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, make_corpus, run_sql_on_documents


@pytest.fixture
def index(tmp_path):
    return DigestIndex(str(tmp_path / "it's an index"), buckets=4)


def delivery(spark, texts_by_id):
    return create_literal_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in texts_by_id.items()],
        DOCUMENT_SCHEMA,
    )


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in collect_rows(df.select("doc_id"))]


def test_deduplicates_across_batches_idempotently(spark, index):
    assert collect_doc_ids(
        index.deduplicate(
            delivery(spark, {1: "Rain", 2: "rAIN", 3: "É", 4: "é", 5: "rain "})
        )
    ) == [2, 3, 4, 5]
    second_batch_df = delivery(spark, {9: "RAIN", 7: "sun", 8: "Sun"})
    for _ in range(2):
        assert collect_doc_ids(index.deduplicate(second_batch_df)) == [8]
        assert index.read(spark).count() == 5
    assert (hashlib.sha256(b"rain").digest(), 2) in collect_rows(index.read(spark))


def test_index_state_is_recovered_from_its_directory(spark, index, tmp_path):
    index.append(digests(make_corpus(spark, map(str, range(200)))))
    for table in spark.catalog.listTables(pattern="playlake_digests_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert collect_doc_ids(
        index.deduplicate(delivery(spark, {300: "7", 301: "new"}))
    ) == [301]
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 201 and all(
        values == sorted(values) for values in digests_per_file
    )
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(index.path, buckets=8).read(spark)


def test_anti_join_does_not_shuffle_index(spark, index):
    index.append(digests(make_corpus(spark, map(str, range(50)))))
    plan = get_executed_plan(
        index.unseen(digests(make_corpus(spark, map(str, range(100)))))
    )
    index_side = plan[plan.rindex("Sort [") :]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Bucketed: true" in index_side and "Exchange" not in index_side


def test_copy_compacts_to_one_file_per_bucket_and_preserves_digests(
    spark, index, tmp_path
):
    for start in (0, 100, 200):
        index.append(
            digests(delivery(spark, {n: str(n) for n in range(start, start + 100)}))
        )
    target_index = DigestIndex(str(tmp_path / "copy"), buckets=6)
    for _ in range(2):
        index.copy_into(spark, target_index)
        assert len(target_index.read(spark).inputFiles()) == 6
    assert len(index.read(spark).inputFiles()) == 12
    assert_results_equal(target_index.read(spark), index.read(spark))
    assert collect_doc_ids(
        target_index.deduplicate(delivery(spark, {900: "150", 901: "new"}))
    ) == [901]


def test_handles_edge_case_rows(odd, index):
    deduplicated_df = index.deduplicate(odd)
    assert deduplicated_df.columns == odd.columns
    assert collect_doc_ids(deduplicated_df) == [2, 3, 4, 5, 5, 6, 7, None]


def test_handles_empty_input(empty, index):
    assert_results_equal(index.deduplicate(empty), empty)


def test_exact_duplicates_query_matches_sql(spark, sample_dir, odd, empty, tmp_path):
    for name, docs in {"odd": odd, "empty": empty}.items():
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    for data_dir in (sample_dir, f"{tmp_path}/odd", f"{tmp_path}/empty"):
        expected_df = run_sql_on_documents(
            sql.EXACT_DUPLICATES, read_table(spark, data_dir, "documents")
        )
        assert_results_equal(queries.exact_duplicates(spark, data_dir), expected_df)
