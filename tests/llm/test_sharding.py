import itertools
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.llm import queries
from playlake.llm.corpus import read_table
from playlake.llm.sharding import (
    assign_shards,
    content_sort_key,
    find_splitters,
    write_shards,
)
from playlake.operators.frames import create_literal_df
from playlake.storage.workspace import materialize
from tests.compare import get_executed_plan, collect_rows
from tests.llm.corpora import assert_rows_pass_through, collect_by_doc_id, make_corpus

RESULT_COLUMNS = ["size", "shard", "slot"]


def validate_and_group_shards(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def assert_balanced(rows, num_shards):
    shard_sizes = [
        sum(row.size for row in shard)
        for shard in validate_and_group_shards(rows).values()
    ]
    target_size = sum(shard_sizes) / num_shards
    assert shard_sizes == pytest.approx(
        [target_size] * num_shards,
        abs=max(0.002 * target_size, *(row.size for row in rows)),
    )


@pytest.mark.parametrize("tolerance", [0, 0.05])
def test_splitters_are_within_tolerance_on_clustered_keys(spark, tolerance):
    keys = sorted([-(2**63), 2**63 - 1, *range(1500), *range(2**40, 2**40 + 498)])
    key_sizes_df = create_literal_df(
        spark, [(key, 1) for key in keys], "key bigint, size bigint"
    )
    splitters = find_splitters(key_sizes_df, 8, tolerance)
    assert [splitter.rows_below for splitter in splitters] == pytest.approx(
        range(250, 2000, 250), abs=250 * tolerance
    )
    assert all(splitter.key == keys[splitter.rows_below] for splitter in splitters)


def test_range_partitions_by_key_with_single_shuffle(spark, configure):
    rng = random.Random(2)
    docs = materialize(
        make_corpus(spark, ["é" * rng.choice([1, 5, 300]) for _ in range(2000)])
    )
    sharded_df = assign_shards(docs, 3, key=F.col("doc_id"))
    assert get_executed_plan(sharded_df).count("Exchange ") == 1
    rows = sharded_df.collect()
    assert_balanced(rows, 3)
    assert [
        row.doc_id
        for shard in validate_and_group_shards(rows).values()
        for row in shard
    ] == list(range(2000))
    assert sharded_df.select(F.spark_partition_id()).distinct().count() == 9


def test_splits_large_duplicate_group_independently_of_input_partitioning(spark):
    docs = make_corpus(
        spark, ["the same text"] * 700 + [f"text number {n}" for n in range(1400)]
    )
    sharded_df = assign_shards(docs, 8, content_sort_key())
    assert_balanced(sharded_df.collect(), 8)
    assert (
        sharded_df.where("text = 'the same text'").select("shard").distinct().count()
        <= 4
    )
    assert collect_rows(
        assign_shards(docs.repartition(7), 8, content_sort_key())
    ) == collect_rows(sharded_df)


def test_duplicate_rows_are_rarely_adjacent_in_shuffled_shards(spark):
    unique_docs = make_corpus(spark, [f"text number {n}" for n in range(1000)])
    docs = materialize(unique_docs.union(unique_docs))
    sharded_df = assign_shards(docs, 4)
    assert get_executed_plan(sharded_df).count("Exchange ") == 1
    shards = validate_and_group_shards(sharded_df.collect()).values()
    assert (
        sum(
            row.doc_id == next_row.doc_id
            for shard in shards
            for row, next_row in itertools.pairwise(shard)
        )
        < 30
    )
    assert collect_rows(assign_shards(docs.repartition(7), 4)) == collect_rows(
        sharded_df
    )


def test_handles_edge_case_rows_with_more_shards_than_rows(odd):
    rows = assert_rows_pass_through(assign_shards(odd, 24), odd, RESULT_COLUMNS)
    assert set(validate_and_group_shards(rows)) <= set(range(24))
    assert all(row["size"] == len((row["text"] or "").encode()) + 8 for row in rows)
    assert len({row["shard"] for row in rows if row["doc_id"] == 4}) == 1


def test_handles_empty_input(empty, tmp_path):
    assert_rows_pass_through(assign_shards(empty, 4), empty, RESULT_COLUMNS)
    assert write_shards(assign_shards(empty, 4), str(tmp_path / "shards")).count() == 0


def test_each_file_contains_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus(spark, map(str, range(500))), 2),
        str(tmp_path / "shards"),
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_balanced_shards_query_round_trips_every_text(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    assert_balanced(rows, 24)
