"""Hourly play forecasting based on weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.functions.columns import zero_if_null
from playlake.plans.plays import PLAY_KEY, filter_dated_plays
from playlake.storage.workspace import materialize

FORECAST_DAYS = 7


def forecast_hourly_plays(
    log: DataFrame,
    cutoff_ms: int,
    days: int = FORECAST_DAYS,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` plays for each hour starting at ``cutoff_ms`` (a midnight).

    The forecast is the weekday's average volume times the hour's average share of plays, computed
    separately for working days and weekends. Both are exponentially weighted over the days before
    the cutoff, with a half-life of ``half_life_days``. Pooling days smooths out spikes caused by
    individual sessions. Days with no plays are treated as outages rather than zeros.
    """
    calendar_columns = {
        "day": epoch.period("hour_ms", epoch.DAY_MS),
        "weekday": epoch.weekday("hour_ms"),
        "weekend": epoch.weekday("hour_ms").isin("Sat", "Sun"),
        "hour": epoch.hour("hour_ms"),
    }
    hour_ms = epoch.period_start("ts", epoch.HOUR_MS).alias("hour_ms")
    hourly_counts = materialize(
        filter_dated_plays(log).select(*PLAY_KEY).distinct().groupBy(hour_ms).count()
    )

    history = hourly_counts.where(F.col("hour_ms") < cutoff_ms).withColumns(
        calendar_columns
    )
    weight = F.pow(0.5, (cutoff_ms // epoch.DAY_MS - F.col("day")) / half_life_days)
    weekday_volumes = (
        history.groupBy("day", "weekday")
        .agg(F.sum("count").alias("count"))
        .groupBy("weekday")
        .agg(
            F.try_divide(F.sum(weight * F.col("count")), F.sum(weight)).alias("volume")
        )
    )
    hourly_shares = (
        history.groupBy("weekend", "hour")
        .agg(F.sum(weight * F.col("count")).alias("mass"))
        .withColumn(
            "share",
            F.try_divide("mass", F.sum("mass").over(Window.partitionBy("weekend"))),
        )
    )
    forecast_hours = log.sparkSession.range(
        cutoff_ms, cutoff_ms + days * epoch.DAY_MS, epoch.HOUR_MS, 1
    ).toDF("hour_ms")
    return (
        forecast_hours.withColumns(calendar_columns)
        .join(weekday_volumes, "weekday", "left")
        .join(hourly_shares, ["weekend", "hour"], "left")
        .join(hourly_counts, "hour_ms", "left")
        .select(
            epoch.epoch_ms_to_timestamp("hour_ms").alias("hour_start"),
            zero_if_null("count").alias("actual"),
            zero_if_null(F.col("volume") * F.col("share")).alias("forecast"),
        )
    )
