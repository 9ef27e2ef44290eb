"""Lapse (churn) prediction: identify listeners who will have no plays in the coming weeks."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.functions.columns import sum_if
from playlake.plans.plays import filter_listener_plays
from playlake.storage.workspace import materialize

HORIZON_DAYS = 28


def predict_lapse(
    log: DataFrame, cutoff_ms: int, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the ``probability`` of no plays in the horizon for each listener seen before ``cutoff_ms`` (a midnight).

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are known by
    the cutoff, so no future data leaks into the model. ``lapsed`` is the actual outcome. If the
    training data has only one class, the probability simply increases with days of inactivity.
    """
    daily_activity = materialize(
        filter_listener_plays(log)
        .groupBy(
            F.col("userid").alias("user_id"),
            epoch.period("ts", epoch.DAY_MS).alias("day"),
        )
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
            F.max("ts").alias("last_ts"),
        )
    )
    cutoff_day = cutoff_ms // epoch.DAY_MS
    examples = materialize(
        _build_listener_examples(
            daily_activity, cutoff_day - horizon_days, horizon_days
        )
    )
    if examples.select("lapsed").distinct().count() == 2:
        probability = _fit_lapse_model(examples)
    else:
        probability = F.col("silent_days") / (F.col("silent_days") + horizon_days)
    return _build_listener_examples(daily_activity, cutoff_day, horizon_days).select(
        "user_id", "lapsed", probability.alias("probability")
    )


def _fit_lapse_model(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression over ``features``, so scoring needs no model object."""
    labelled = examples.select(
        array_to_vector(F.col("features")), F.col("lapsed").cast("int")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(
        labelled.toDF("features", "label")
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        F.col("features")[index] * weight for index, weight in enumerate(weights)
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_listener_examples(
    daily_activity: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build each listener's features as of the start of ``as_of_day``, labelled by whether they then lapsed."""
    days_ago = as_of_day - F.col("day")
    is_past = days_ago > 0

    def count_active_days(lookback_days: int) -> Column:
        return F.count_if(days_ago.between(1, lookback_days))

    inactive_days = as_of_day - F.max(F.when(is_past, F.col("last_ts"))) / epoch.DAY_MS
    features = F.array(
        # Cap inactivity at two horizons: longer gaps add no signal, and clock skew would distort the fit.
        F.log1p(F.least(inactive_days, F.lit(2 * horizon_days))),
        F.log1p(count_active_days(7)),
        F.log1p(count_active_days(horizon_days)),
        F.log1p(count_active_days(2 * horizon_days)),
        F.log1p(sum_if(days_ago.between(1, horizon_days), "plays")),
        F.try_divide(sum_if(is_past, "paid_plays"), sum_if(is_past, "plays")),
    )
    return (
        daily_activity.groupBy("user_id")
        .agg(
            inactive_days.alias("silent_days"),
            features.alias("features"),
            (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
        )
        .where(F.col("silent_days").isNotNull())
    )
