"""Bounded training samples and calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, y) of at most ``rows`` labelled documents, picked by a hash of the id.

    The sample's ids are few enough to broadcast, so the texts don't shuffle.
    """
    picked = (labels.where(learn_from & F.col(label).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("id"), "id", "y").limit(rows))
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(picked), "id"))


def isotonic_fit(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the rising step curve closest to the labels, as points to interpolate."""
    order = np.argsort(scores, kind="stable")
    x, means, weights, lows = scores[order], [], [], []
    for value, label in zip(x, y[order].astype(float), strict=True):
        means.append(label)
        weights.append(1.0)
        lows.append([value, value])
        while len(means) > 1 and means[-2] >= means[-1]:
            m, w, (_, high) = means.pop(), weights.pop(), lows.pop()
            means[-1] = (means[-1] * weights[-1] + m * w) / (weights[-1] + w)
            weights[-1] += w
            lows[-1][1] = high
    return np.array(lows).ravel(), np.repeat(means, 2)
