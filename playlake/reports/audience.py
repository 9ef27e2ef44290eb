"""Audience reports: active listeners, engagement, retention and paid conversion.

Per-user windows process only one row per day or week, so very active users do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.functions.columns import sum_if
from playlake.operators.joins import lookup
from playlake.operators.sequences import exact_median
from playlake.plans.plays import (
    deduplicate_track_plays,
    has_listener,
    has_timestamp,
    filter_listener_plays,
)
from playlake.storage.workspace import materialize

# Lookback window in calendar days for each active listener metric, including the current day.
ACTIVE_WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 28}


def active_listeners(log: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active listeners, and new listeners, for each day with a play.

    Each visit covers the days until the user's next visit, so a user is counted exactly once per
    day. This turns the rolling distinct counts into sums over a small table of visit counts by gap.
    """
    visits = (
        filter_listener_plays(log)
        .select("userid", epoch.date("ts").alias("visit"))
        .distinct()
    )
    user_window = Window.partitionBy("userid").orderBy("visit")
    gap_days = F.datediff(F.lead("visit").over(user_window), "visit")
    visit_intervals = visits.select(
        "visit",
        F.least(gap_days, F.lit(max(ACTIVE_WINDOW_DAYS.values()))).alias(
            "days_covered"
        ),
        F.lag("visit").over(user_window).isNull().alias("is_first"),
    )
    days_since_visit = F.col("age")
    return (
        visit_intervals.groupBy(*visit_intervals.columns)
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1)))
        .groupBy(F.date_add("visit", days_since_visit).alias("play_date"))
        .agg(
            *(
                sum_if(days_since_visit < days, "count").alias(name)
                for name, days in ACTIVE_WINDOW_DAYS.items()
            ),
            sum_if((days_since_visit == 0) & F.col("is_first"), "count").alias(
                "newcomers"
            ),
        )
        .where(F.col("daily") > 0)
    )


def listening_profiles(log: DataFrame) -> DataFrame:
    """Compute each user's play count, active days, longest daily streak and most played artist."""
    user_plays = deduplicate_track_plays(filter_listener_plays(log)).withColumnRenamed(
        "userid", "user_id"
    )
    daily_counts = user_plays.groupBy("user_id", epoch.date("ts").alias("day")).count()
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    activity_stats = (
        daily_counts.withColumn("streak", streak_key)
        .withColumn(
            "streak_days", F.count("*").over(Window.partitionBy("user_id", "streak"))
        )
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("active_days"),
            F.max("streak_days").alias("longest_streak"),
        )
    )
    sort_key = F.when(F.col("artist").isNotNull(), F.struct(-F.col("count"), "artist"))
    artist_stats = (
        user_plays.groupBy("user_id", "artist")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("artist").alias("artists"),
            F.min(sort_key)["artist"].alias("top_artist"),
        )
    )
    return activity_stats.join(artist_stats, "user_id")


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by the week of their first play."""
    active_weeks = (
        filter_listener_plays(log)
        .select("userid", epoch.week_start("ts").alias("week"))
        .distinct()
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("listeners"))
        .withColumn(
            "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("listeners") / F.col("cohort_size"))
    )


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Count users who viewed the upgrade page, submitted it and played as paid, by month of first free play.

    Each step must occur strictly after the previous one. ``median_hours`` is the median time from
    the first free play to the submission.
    """
    free_listeners = (
        filter_listener_plays(log)
        .groupBy("userid")
        .agg(
            F.min(F.when(F.col("level") == "free", F.col("ts"))).alias("free_at"),
            F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias("last_paid_at"),
        )
        .where(F.col("free_at").isNotNull())
    )
    started = materialize(free_listeners)
    viewed = _first_visit_after(log, "Upgrade", started, "free_at", "viewed_at")
    submitted = _first_visit_after(
        log, "SubmitUpgrade", viewed, "viewed_at", "submitted_at"
    )
    user_funnel = materialize(
        started.join(viewed, "userid", "left")
        .join(submitted, "userid", "left")
        .withColumns(
            {
                "month_start": epoch.month_start("free_at"),
                "wait": F.col("submitted_at") - F.col("free_at"),
            }
        )
    )
    step_counts = user_funnel.groupBy("month_start").agg(
        F.count("*").alias("free_listeners"),
        F.count("viewed_at").alias("viewed"),
        F.count("submitted_at").alias("submitted"),
        F.count_if(F.col("last_paid_at") > F.col("submitted_at")).alias(
            "paid_listeners"
        ),
    )
    median_ms = exact_median(
        user_funnel, ["month_start"], "wait", epoch.HOUR_MS, "median_ms"
    )
    median_hours = median_ms.select(
        "month_start", (F.col("median_ms") / epoch.HOUR_MS).alias("median_hours")
    )
    return step_counts.join(median_hours, "month_start", "left")


def _first_visit_after(
    log: DataFrame, page: str, users: DataFrame, after_column: str, output_column: str
) -> DataFrame:
    visits = log.where(
        (F.col("page") == page) & has_timestamp() & has_listener()
    ).select("userid", "ts")
    later_visits = lookup(
        visits, users.select("userid", after_column), ["userid"]
    ).where(F.col("ts") > F.col(after_column))
    return later_visits.groupBy("userid").agg(F.min("ts").alias(output_column))
