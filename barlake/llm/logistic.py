"""A small logistic regression for calibrating scores, from an array or from the rows of a table."""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Logistic(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        x = (features - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, truth: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> Logistic:
    """Fit by Newton steps on standardised features; ``truth`` may hold probabilities."""
    weight = np.ones(len(features)) if weight is None else weight
    centre, scale = features.mean(0), features.std(0)
    scale = np.where(scale > 0, scale, 1.0)
    x = np.column_stack([(features - centre) / scale, np.ones(len(features))])
    w, penalty = np.zeros(x.shape[1]), ridge * np.append(np.ones(x.shape[1] - 1), 1e-6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - truth)) + penalty * w
        step = np.linalg.solve((x.T * (weight * (p * (1 - p) + 1e-6))) @ x + np.diag(penalty), slope)
        w = w - np.clip(step, -5, 5)
    return Logistic(centre, scale, w)


def fit_logistic_rows(rows: DataFrame, truth: str, features: list[str], ridge: float = 1.0) -> Logistic:
    """``fit_logistic`` over all rows of a table; each Newton step is one aggregate over them."""
    stats = rows.agg(*[F.avg(c) for c in features], *[F.stddev_pop(c) for c in features]).first()
    centre, scale = np.array(stats[: len(features)]), np.array(stats[len(features) :])
    scale = np.where(scale > 0, scale, 1.0)
    x = [F.col(f"x{i}") for i in range(len(features))] + [F.lit(1.0)]
    rows = rows.select(F.col(truth).alias("y"), *[((F.col(c) - m) / d).alias(f"x{i}") for i, (c, m, d) in enumerate(zip(features, centre.tolist(), scale.tolist()))])
    w, penalty = np.zeros(len(x)), ridge * np.append(np.ones(len(features)), 1e-6)
    pairs = list(combinations_with_replacement(range(len(x)), 2))
    p = F.col("p")
    for _ in range(30):
        margin = sum((a * b for a, b in zip(x, w.tolist())), F.lit(0.0))
        scored = rows.withColumn("p", 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), margin)))))
        found = scored.agg(*[F.sum(a * (p - F.col("y"))) for a in x], *[F.sum(x[i] * x[j] * (p * (1 - p) + 1e-6)) for i, j in pairs]).first()
        curve = np.diag(penalty)
        for (i, j), value in zip(pairs, found[len(x) :]):
            curve[i, j] += value
            curve[j, i] = curve[i, j]
        step = np.clip(np.linalg.solve(curve, np.array(found[: len(x)]) + penalty * w), -5, 5)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(centre, scale, w)
