"""Approximate aggregates using mergeable sketches, which shuffle bounded-size summaries instead of rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.functions.hashing import row_hash
from playlake.operators.frames import union_all
from playlake.plans.matching import with_catalog_id
from playlake.plans.plays import (
    PLAY_KEY,
    SESSION_KEY,
    TRACK_KEY,
    has_track,
    filter_listener_plays,
    plays,
)
from playlake.storage.tables import Table

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# Table-wide sketches are merged in two stages, so that no single task receives one sketch per input split.
_MERGE_GROUPS = 256


def estimate_table_sizes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the number of distinct keys for each lake table, scanning each input once."""
    catalog_estimates = _estimate_distinct_counts(
        catalog, {"songs": ["song_id"], "artists": ["artist_id", "artist_name"]}
    )
    log_estimates = _estimate_distinct_counts(
        plays(log), {"users": ["userid"], "time": ["ts"], "plays": PLAY_KEY}
    )
    return catalog_estimates.unionByName(log_estimates)


def _estimate_distinct_counts(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    sketches = (
        F.hll_sketch_agg(row_hash(*key), SKETCH_BITS).alias(name)
        for name, key in keys.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in keys
    )
    return (
        _group_for_merge(df)
        .agg(*sketches)
        .agg(*estimates)
        .unpivot([], list(keys), "item", "estimate")
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn(
        "_merge_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_merge_group")


def listener_sketch_table(path: str) -> Table:
    return Table(
        path, "artist_id string, sketch binary, month_start date", ("month_start",)
    )


def listener_sketches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per artist and month. Any set of months can be merged later."""
    matched_plays = with_catalog_id(
        filter_listener_plays(log).select("userid", "ts", *TRACK_KEY),
        catalog,
        "artist_id",
    )
    by_artist_month = matched_plays.groupBy(
        "artist_id", epoch.month_start("ts").alias("month_start")
    )
    return by_artist_month.agg(F.hll_sketch_agg("userid", SKETCH_BITS).alias("sketch"))


def estimate_listeners_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's listeners per month and overall. Overall rows have a null ``month_start``."""
    overall_sketches = sketches.groupBy("artist_id").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    estimate = F.hll_sketch_estimate("sketch").alias("listeners")
    return union_all([sketches, overall_sketches]).select(
        "artist_id", "month_start", estimate
    )


def estimate_session_length_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session duration (first play to last play) by session start month.

    Each value is an actual session's duration, with a relative rank error of at most about 1/10,000.
    """
    session_durations = (
        filter_listener_plays(log)
        .where(F.col("sessionid").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            epoch.month_start(F.min("ts")).alias("month_start"),
            (F.max("ts") - F.min("ts")).alias("span"),
        )
    )
    quantiles = F.percentile_approx(
        "span", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        session_durations.groupBy("month_start")
        .agg(
            F.count("*").alias("sessions"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "month_start", "sessions", F.explode("quantiles").alias("pct", "span_ms")
        )
        .select("month_start", "pct", "sessions", "span_ms")
    )


def find_frequent_tracks(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tracks with at least ``min_share`` of all play rows in one scan, using a frequent-items sketch.

    Regardless of row order, there are no false negatives and no track below half that share is returned:
    the sketch is sized so that the frequency error is at most a quarter of ``min_share``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    threshold = 0.75 * min_share
    items = (
        plays(log)
        .where(has_track())
        .select(F.to_json(F.struct(*TRACK_KEY)).alias("item"))
    )
    partial_sketches = _group_for_merge(items).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that an empty log yields no rows instead of an unreadable sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        merged_sketch.select("total_rows", F.inline(top_items))
        .where(F.col("count") >= threshold * F.col("total_rows"))
        .withColumn("track", F.from_json("item", "song string, artist string"))
        .select("track.*", F.col("count").alias("estimate"), "total_rows")
    )
