"""Test the generic operators against single-partition or brute-force reference implementations."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlake.operators import cooccurrence
from playlake.operators.cooccurrence import find_top_cooccurrences
from playlake.operators.edit_distance import edit_distance_join
from playlake.operators.frames import digest, create_literal_df
from playlake.operators.joins import lookup, tiled_join
from playlake.operators.numbering import number_rows
from playlake.operators.ranking import (
    keep_first,
    deduplicate_by_partition,
    top_per_group,
)
from playlake.operators.sequences import exact_median, with_lead_lag, with_running_total
from playlake.operators.set_similarity import find_similar_sets
from playlake.storage.workspace import materialize
from tests.brute_force import edit_distance, jaccard_pairs
from tests.compare import (
    assert_results_equal,
    get_executed_plan,
    sort_rows,
    collect_rows,
)


@pytest.fixture
def series(spark):
    """Return ordered groups, including a hot key and a null key, split into buckets of one or more rows."""
    rng = random.Random(1)
    positions = rng.sample(range(-300, 300), 400)
    group_keys = ["hot"] * 6 + ["b", "c", None]
    rows = [
        (rng.choice(group_keys), position // 10, position, rng.choice([None, 1, 2, -5]))
        for position in positions
    ]
    return create_literal_df(
        spark, rows, "owner string, section int, at int, value int"
    )


def test_keep_first_keeps_whole_rows_and_sorts_nulls_last(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "a", 9),
        (None, "z", 1),
        (None, "z", None),
    ]
    deduplicated_df = keep_first(
        create_literal_df(spark, rows, "key string, title string, n int").repartition(
            3
        ),
        ["key"],
    )
    assert collect_rows(deduplicated_df) == [("k", "a", 9), (None, "z", 1)]


def test_top_per_group_applies_partial_limit_before_shuffle(series):
    plan = get_executed_plan(top_per_group(series, ["owner"], ["at"], 3))
    assert "Partial" in plan.split("Exchange hashpartitioning")[1]


def test_top_per_group_rejects_limit_above_pushdown_threshold(series):
    with pytest.raises(ValueError, match="between 1 and 1000"):
        top_per_group(series, ["owner"], ["at"], 1001)


@pytest.mark.parametrize(
    "offsets", [{"a": 1}, {"a": -1}, {"a": 1, "b": 2, "c": 3, "d": -2}]
)
def test_lead_lag_matches_window_functions(series, offsets):
    window = Window.partitionBy("owner").orderBy("at")
    expected = series.withColumns(
        {name: F.lead("value", offset).over(window) for name, offset in offsets.items()}
    )
    assert_results_equal(
        with_lead_lag(series, ["owner"], "section", ["at"], "value", offsets), expected
    )


def test_running_total_matches_window_sum(series):
    total = F.zeroifnull(F.sum("value").over(Window.partitionBy("owner").orderBy("at")))
    assert_results_equal(
        with_running_total(series, ["owner"], "section", ["at"], "value", "t"),
        series.withColumn("t", total),
    )


@pytest.mark.parametrize("column", ["at", "value"])
def test_exact_median_matches_builtin_median(series, column):
    df = series.withColumn("part", F.col("at") % 5)
    expected = (
        df.groupBy("owner", "part").agg(F.median(column).alias("m")).dropna(subset="m")
    )
    assert_results_equal(exact_median(df, ["owner", "part"], column, 4, "m"), expected)


def test_number_rows_matches_global_row_number_with_skewed_sort_key(series, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_num = (
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("owner"), "at"))
        .cast("long")
        + 99
    )
    assert_results_equal(
        number_rows(series.repartition(5), ["owner", "at"], "n", start=100),
        series.withColumn("n", row_num),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_matches_builtin_join(spark, series, how, nulls_match):
    lookup_df = create_literal_df(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "key string, extra int"
    )
    join_condition = (
        series.owner.eqNullSafe(lookup_df.key)
        if nulls_match
        else series.owner == lookup_df.key
    )
    actual = lookup(
        series, lookup_df.toDF("owner", "extra"), ["owner"], how, nulls_match
    )
    assert_results_equal(
        actual, series.join(lookup_df, join_condition, how).drop("key")
    )


def test_lookup_on_large_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0), F.rand(1)
    )
    lookup_df = spark.range(60_000).groupBy((F.col("id") % 50_000).alias("key")).count()
    assert "skew=true" in get_executed_plan(
        lookup(skewed_df.toDF("key", "payload"), lookup_df, ["key"])
    )


def test_lookup_never_broadcasts_left_side(spark):
    large_lookup_df = spark.range(3_000_000).withColumn("extra", F.lit(1))
    assert "Broadcast" not in get_executed_plan(
        lookup(spark.range(10), large_lookup_df, ["id"])
    )


def test_tiled_join_matches_builtin_join(series):
    left = series.select("owner", "at")
    right = series.where("at % 9 = 0").select("owner", "value")
    assert_results_equal(
        tiled_join(left, right, ["owner"], tile_rows=7), left.join(right, "owner")
    )


def test_inner_lookup_pushes_down_null_key_filter(spark, series):
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("b", 2)], "owner string, extra int"
    )
    joined_df = lookup(materialize(series), lookup_df, ["owner"])
    assert "IsNotNull(owner)" in get_executed_plan(joined_df)
    assert_results_equal(joined_df, series.join(lookup_df, "owner"))


def test_digest_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_fingerprint(*rows):
        return digest(create_literal_df(spark, rows, "a string, b string")).fingerprint

    assert compute_fingerprint(("x", None), ("y", "z")) == compute_fingerprint(
        ("y", "z"), ("x", None)
    )
    assert (
        len(
            {
                compute_fingerprint(("x", None)),
                compute_fingerprint((None, "x")),
                compute_fingerprint(("x", None), ("x", None)),
                compute_fingerprint(),
            }
        )
        == 4
    )


@pytest.mark.parametrize("crowd", [1000, 3])
def test_edit_distance_join_finds_every_pair(spark, crowd):
    rng = random.Random(2)
    words = {
        "".join(rng.choices("ab\U0001f3b5", k=rng.randrange(10))) for _ in range(250)
    }
    long_text = "".join(rng.choices("abcdefgh ", k=400))
    words |= {
        long_text,
        long_text[1:-1],
        f"x{long_text[:200]}y{long_text[200:]}",
        f"{long_text[:50]}{long_text[53:]}",
    }
    texts_df = create_literal_df(
        spark, [("same", word) for word in words], "artist string, a string"
    )
    other_artist_df = texts_df.withColumn("artist", F.lit("other"))
    actual = edit_distance_join(
        texts_df,
        "a",
        texts_df.union(other_artist_df).toDF("artist", "b"),
        "b",
        ["artist"],
        crowd,
    )
    candidate_pairs = (
        (a, b)
        for a, b in itertools.product(words, repeat=2)
        if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert collect_rows(actual.select("a", "b", "distance")) == sort_rows(expected)


@pytest.mark.parametrize(("short_basket", "min_shared"), [(1000, 3), (8, 3), (3, 1)])
def test_top_cooccurrences_are_exact_for_any_basket_size_threshold(
    spark, short_basket, min_shared
):
    rng = random.Random(3)
    baskets = [rng.sample(range(40), rng.randrange(1, 7)) for _ in range(150)]
    baskets += [
        range(70),
        range(70),
        range(10, 65),
        *(rng.sample(range(70), 30) for _ in range(2)),
    ]
    members = [(node, basket) for basket, nodes in enumerate(baskets) for node in nodes]
    actual = find_top_cooccurrences(
        create_literal_df(spark, members * 2, "node int, basket int"),
        3,
        min_shared,
        short_basket,
    )
    pairs = sorted(
        (a, -jaccard, b, shared)
        for a, b, shared, jaccard in jaccard_pairs(members)
        if shared >= min_shared
    )
    expected = [
        (a, b, shared, -neg_jaccard, rank)
        for _, node_pairs in itertools.groupby(pairs, key=lambda pair: pair[0])
        for rank, (a, neg_jaccard, b, shared) in enumerate(
            itertools.islice(node_pairs, 3), start=1
        )
    ]
    assert collect_rows(actual) == sort_rows(expected)


def test_similar_sets_include_all_exact_duplicates_and_no_false_positives(spark):
    rng = random.Random(4)
    sets = [rng.sample(range(300), rng.randrange(5, 40)) for _ in range(60)]
    sets += (
        [[*elements[2:], 999] for elements in sets[:30]]
        + [range(12)] * 25
        + [range(13)] * 3
        + [range(2000)]
    )
    members = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    actual = set(
        collect_rows(
            find_similar_sets(
                create_literal_df(spark, members * 2, "owner int, element int"),
                0.7,
                min_size=10,
            )
        )
    )
    eligible_members = [
        (set_id, element) for set_id, element in members if len(sets[set_id]) >= 10
    ]
    expected = {
        pair
        for pair in jaccard_pairs(eligible_members)
        if pair[0] < pair[1] and pair[3] >= 0.7
    }
    assert {pair for pair in expected if pair[3] == 1} <= actual <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_pairs_outside_large_baskets_do_not_cause_null_key_skew(spark, monkeypatch):
    null_key_counts = []

    def lookup_spy(rows, table, on, *args):
        if on == ["fewer", "more"]:
            null_key_counts.append(rows.where("fewer IS NULL").count())
        return lookup(rows, table, on, *args)

    monkeypatch.setattr(cooccurrence, "lookup", lookup_spy)
    members = [
        (node, basket)
        for basket, nodes in enumerate([(0, 1, 2), (0, 1), (7, 8)])
        for node in nodes
    ]
    actual = find_top_cooccurrences(
        create_literal_df(spark, members, "node int, basket int"), 1, 1, short_basket=2
    )
    assert collect_rows(actual.select("src", "dst", "shared")) == [
        (0, 1, 2),
        (1, 0, 2),
        (2, 0, 1),
        (7, 8, 1),
        (8, 7, 1),
    ]
    assert null_key_counts == [0]


def create_partitioned_df(spark, key_expr):
    return (
        spark.range(3000)
        .selectExpr("id", f"{key_expr} AS key")
        .withColumn("folder", F.expr("IF(key > 99, 1, NULL)"))
    )


def test_deduplication_shuffles_once_and_splits_only_large_partition(spark):
    df = create_partitioned_df(spark, "nullif(id % 1500, 0)")
    deduplicated_df = deduplicate_by_partition(
        df, ["key"], ["id"], ["folder"], df, task_rows=(400, 400)
    )
    assert collect_rows(deduplicated_df) == collect_rows(
        keep_first(df, ["key"], ["id"])
    )
    assert get_executed_plan(deduplicated_df).count(" Exchange ") == 1
    task_sizes = (
        deduplicated_df.groupBy(F.spark_partition_id().alias("task"), "folder")
        .count()
        .collect()
    )
    assert len({row.task for row in task_sizes}) == len(task_sizes) == 8
    assert [row.folder for row in task_sizes].count(None) == 1 and max(
        row["count"] for row in task_sizes
    ) < 300


@pytest.mark.parametrize("counted", ["id < 0", "id < 50", "id > 2000"])
def test_deduplication_is_correct_with_inaccurate_partition_size_estimates(
    spark, counted
):
    df = create_partitioned_df(spark, "id % 1500")
    deduplicated_df = deduplicate_by_partition(
        df, ["key"], ["id"], ["folder"], df.where(counted), task_rows=(400, 400)
    )
    assert collect_rows(deduplicated_df) == collect_rows(df.where("id < 1500"))


def test_hot_key_is_deduplicated_before_repartitioning(spark, monkeypatch):
    df = create_partitioned_df(spark, "least(id, 999)")
    monkeypatch.setattr(type(df), "repartitionById", None)
    deduplicated_df = deduplicate_by_partition(
        df, ["key"], ["id"], ["folder"], df, task_rows=(400, 400)
    )
    assert collect_rows(deduplicated_df) == collect_rows(df.where("id < 1000"))
