"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share 1 / FOLDS of the documents, by a checksum of the id, is never used for fitting.
FOLDS = 5


def held_out(id_col: str) -> Column:
    """Whether a document is left out of fitting; a null id is not."""
    text = F.col(f"`{id_col}`").cast("string").cast("binary")
    return F.coalesce(F.crc32(text) % FOLDS == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> tuple[DataFrame, float]:
    """Texts of up to ``rows_per_class`` documents of each label, and label 1's true share.

    Held-out documents, null ids and null labels are never taken. The choice follows a hash
    of the id, so it is the same in every run. Returns ``id``, ``text`` and ``label``.
    """
    usable = labels.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")
    ).where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out("id")).distinct()
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    chosen = [
        usable.where(F.col("label") == k).orderBy(F.xxhash64("id")).limit(rows_per_class)
        for k in (0, 1)
    ]
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    # At most 2 * rows_per_class ids.
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")
    return sample, counts.get(1, 0) / max(1, sum(counts.values()))


def logistic_fit(x, y, weight, rounds: int = 30):
    """Slope and intercept of P(y = 1) = 1 / (1 + exp(-(a * x + b))), by Newton's method."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(beta[0]), float(beta[1])
