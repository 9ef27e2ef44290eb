from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlake.llm.corpus import read_table
from playlake.operators.frames import create_literal_df
from playlake.storage.workspace import materialize
from tests.llm.corpora import collect_by_doc_id


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    columns = docs.columns
    texts = collect_by_doc_id(docs, "text")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    toxicity_labels = collect_by_doc_id(
        read_table(spark, sample_dir, "labels"), "toxic"
    )
    dropped_by_label = Counter(
        label
        for doc_id, label in toxicity_labels.items()
        if doc_id not in id_counts["toxicity"]
    )
    assert dropped_by_label[1] > sum(toxicity_labels.values()) / 2 and dropped_by_label[
        0
    ] < 0.01 * len(toxicity_labels)
    assert id_counts["near_dedup"] < id_counts["toxicity"]
    assert (
        len({texts[doc_id] for doc_id in id_counts["near_dedup"]})
        == id_counts["near_dedup"].total()
    )
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        set(id_counts["decontamination"])
        == set(id_counts["near_dedup"]) - contaminated_ids
    )
    assert set(id_counts["mixing"]) < set(id_counts["decontamination"]) and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert (
        id_counts["sharding"] == id_counts["mixing"]
        and docs.select("shard").distinct().count() == 24
    )


@pytest.mark.parametrize(
    ("table", "expected"), [("odd", {4, 5, 6, 7, None}), ("empty", set())]
)
def test_handles_edge_case_rows_and_empty_inputs(
    spark, tmp_path, request, table, expected
):
    # Deliberately corrupt one document with invalid UTF-8 bytes.
    corrupted_text = F.when(
        F.col("doc_id") == 7, F.concat("text", F.expr("string(X'FF20C3')"))
    ).otherwise(F.col("text"))
    request.getfixturevalue(table).withColumn("text", corrupted_text).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_literal_df(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_literal_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result_df.columns[-3:] == ["size", "shard", "slot"]
    assert {row.doc_id for row in result_df.select("doc_id").collect()} == expected
