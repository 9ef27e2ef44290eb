import math
import random
from collections import Counter, defaultdict

import pytest

from playlake.llm import queries
from playlake.llm.mixing import assign_cyclic_weights, mix, plan_mix
from playlake.operators.frames import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_rows_pass_through,
    collect_by_doc_id,
)

RESULT_COLUMNS = ["size", "source_size", "target", "copies"]


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    sources = (
        ["big"] * 600 + ["mid"] * 250 + ["tiny"] * 20 + [None] * 120 + ["unlisted"] * 10
    )
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture
def weights(spark):
    rows = [("big", 1), ("mid", 1), ("tiny", 6), (None, 1), ("absent", 9)]
    return create_literal_df(spark, rows, "source string, weight int")


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_redistributes_excess_budget_from_capped_sources_and_meets_targets(
    docs, weights
):
    rows = plan_mix(docs, weights, budget=1.0, max_epochs=2).collect()
    sizes, targets = (
        {row.source: row[name] for row in rows} for name in ("source_size", "target")
    )
    capped_targets = {source: 2 * sizes[source] for source in ("tiny", None)}
    uncapped_target = (sum(sizes.values()) - sum(capped_targets.values())) / 2
    assert targets == pytest.approx(
        {
            "big": uncapped_target,
            "mid": uncapped_target,
            "unlisted": 0,
            **capped_targets,
        }
    )
    assert_near_targets(rows)


def test_sampling_depends_on_seed_but_not_partitioning(docs, weights, configure):
    planned_copies = collect_by_doc_id(plan_mix(docs, weights), "copies")
    assert (
        collect_by_doc_id(plan_mix(docs, weights, seed=1), "copies") != planned_copies
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    mixed_df = mix(docs.repartition(5), weights)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(planned_copies)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "\U0001f3b5", "Z", "Ａ", "b"]
    docs = create_literal_df(
        spark, [(0, "", source) for source in sources], DOCUMENT_SCHEMA
    )
    assert collect_rows(assign_cyclic_weights(docs, (3, 1, 2))) == [
        ("Z", 3),
        ("b", 1),
        ("Ａ", 2),
        ("\U0001f3b5", 3),
        (None, 1),
    ]


def test_handles_edge_case_rows_when_all_sources_reach_epoch_cap(odd):
    rows = assert_rows_pass_through(
        plan_mix(odd, assign_cyclic_weights(odd, [1]), budget=5), odd, RESULT_COLUMNS
    )
    assert sorted(row["size"] for row in rows) == [
        0,
        0,
        0,
        0,
        4,
        40,
        50,
        60,
        60,
        70,
        250_000,
    ]
    assert all(
        row["copies"] == (2 if row["size"] else 0)
        and row["target"] == 2 * row["source_size"]
        for row in rows
    )
    assert {row["source_size"] for row in rows if row["source"] == "web"} == {250_120}


def test_handles_empty_input(empty, weights):
    assert_rows_pass_through(plan_mix(empty, weights), empty, RESULT_COLUMNS)


def test_source_mix_query_allocates_150_percent_of_word_count(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
    assert_near_targets(rows)
