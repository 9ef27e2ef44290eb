"""Shared classifier utilities: bounded sampling of labelled texts and calibration of raw scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.corpus import valid_utf8_text
from playlake.operators.ranking import keep_first
from playlake.storage.workspace import materialized

# Bounds the broadcast of sampled ids and labels, which take 16 bytes per row.
MAX_SAMPLE_ROWS = 1_000_000

_RIDGE_PENALTY = 0.1


@materialized
def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``rows`` documents, sampled by id hash.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and
    conflicting labels resolve to 1. If an id has several texts, the first in sort order is kept.
    """
    if not 1 <= rows <= MAX_SAMPLE_ROWS:
        raise ValueError(
            f"a sample must have between 1 and {MAX_SAMPLE_ROWS} rows, not {rows}"
        )
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .where(F.col("label").isin(0, 1))
    )
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    sampled_docs = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(ordered_labels.limit(rows)), "doc_id"
    )
    return keep_first(sampled_docs, ["doc_id"])


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few text features to the probability of label 1."""

    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(cls, sample: DataFrame, features: Sequence[Column]) -> Calibration:
        """Fit Platt scaling on a bounded sample with a ``label`` column. An empty sample gives a constant 0.5."""
        table = sample.select(
            "label", *(feature.alias(f"_{i}") for i, feature in enumerate(features))
        ).toArrow()
        if not table.num_rows:
            return cls(0.0, (0.0,) * len(features))
        data = np.column_stack([column.to_numpy() for column in table.columns]).astype(
            float
        )
        # Sort the rows so that the floating-point sums, and therefore the fit, are deterministic.
        data = data[np.lexsort(data.T)]
        labels, values = data[:, 0], data[:, 1:]
        num_positives = labels.sum()
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        mean = values.mean(0)
        scale = np.where(np.ptp(values, axis=0) > 0, values.std(0), 1.0)
        weights = _fit_logistic_regression(
            np.column_stack([np.ones(len(values)), (values - mean) / scale]), targets
        )
        slopes = weights[1:] / scale
        return cls(float(weights[0] - slopes @ mean), tuple(slopes.tolist()))

    def probability(self, features: Sequence[Column]) -> Column:
        terms = (
            slope * feature
            for slope, feature in zip(self.slopes, features, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _fit_logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit ridge-penalized logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + _RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return weights - step
        weights -= step
