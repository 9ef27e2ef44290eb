"""Usage metrics by app, device and operating system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.plans.plays import PLAY_PAGE, SESSION_KEY, has_listener, is_play

ERROR_PAGE = "Error"

_PLATFORM_COLUMNS = ("app", "device", "os")

# A parseable user agent starts with APP/VERSION (DEVICE; OS RELEASE), with an optional leading quote.
_TOKEN_PATTERN = '[^ /;"()]++'
_USER_AGENT_PATTERN = rf'\A"?({_TOKEN_PATTERN})/{_TOKEN_PATTERN} \(({_TOKEN_PATTERN}); ({_TOKEN_PATTERN}) {_TOKEN_PATTERN}\)'


def device_usage(log: DataFrame) -> DataFrame:
    """Count sessions, plays, errors and listeners by app, device and OS (all null if the user agent is unparseable).

    Events are rolled up by session and then by user, so the four distinct counts share one pass
    and the long user agent strings are never shuffled.
    """
    platform_columns = [
        F.nullif(
            F.regexp_extract("useragent", _USER_AGENT_PATTERN, group), F.lit("")
        ).alias(name)
        for group, name in enumerate(_PLATFORM_COLUMNS, start=1)
    ]
    event_columns = (
        F.when(F.col("page").isin(PLAY_PAGE, ERROR_PAGE), F.col(name)).alias(name)
        for name in ("page", "ts")
    )
    totals = [F.sum(name).alias(name) for name in ("plays", "errors")]
    listener_count = F.count_if(has_listener() & (F.col("plays") > 0)).alias(
        "listeners"
    )
    return (
        log.select(*platform_columns, *SESSION_KEY, *event_columns)
        .distinct()
        .groupBy(*_PLATFORM_COLUMNS, *SESSION_KEY)
        .agg(
            F.count_if(is_play()).alias("plays"),
            F.count_if(F.col("page") == ERROR_PAGE).alias("errors"),
        )
        .groupBy(*_PLATFORM_COLUMNS, "userid")
        .agg(F.count("*").alias("sessions"), *totals)
        .groupBy(*_PLATFORM_COLUMNS)
        .agg(F.sum("sessions").alias("sessions"), *totals, listener_count)
    )
