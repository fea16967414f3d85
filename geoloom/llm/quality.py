"""Quality scores of documents: random Fourier features, ridge regression, isotonic calibration.

The Gaussian kernel over standardised document statistics is approximated by
cosines of random projections.  Ridge regression on them needs only two sums
(features by features, features by label), which every partition forms on its
own.  Isotonic regression on rows that the ridge didn't see turns its output
into a probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import textbytes as tb
from geoloom.llm.labelled import isotonic_fit, remainder, training_sample
from geoloom.llm.membership import without
from geoloom.llm.text_stats import STATISTICS, statistics
from geoloom.llm.settings import configure_texts
from geoloom.session import cut, ship_package

# Labelled rows to learn from at most; the share of them that calibrates; cosines; kernel width; ridge penalty.
TRAINING_ROWS, CALIBRATION, COSINES, WIDTH, RIDGE = 20_000, 0.3, 384, 4.0, 1.0
ACCEPT = 0.7
_CHUNK = 1 << 20


class Model(NamedTuple):
    """Everything that scoring needs; its size doesn't depend on the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    levels: np.ndarray

    def cosines(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.column_stack((np.ones(len(z)), np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)))

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.cosines(stats) @ self.weights, self.points, self.levels)


def _batches(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray]]:
    data, off = tb.utf8(batch.column(column))
    for a, z in tb.runs(off, _CHUNK):
        yield a, z, statistics(data[off[a]:off[z]], off[a:z + 1] - off[a])


def _sums(model: Model | None):
    """Per partition: moments of the statistics, or the normal equations and the rows for calibration."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = None, []
        for batch in batches:
            y, late = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            for a, z, stats in _batches(batch, 0):
                if model is None:
                    part = [np.array(float(z - a)), stats.sum(0), (stats**2).sum(0)]
                else:
                    c, fit = model.cosines(stats), ~late[a:z].astype(bool)
                    part = [c[fit].T @ c[fit], c[fit].T @ y[a:z][fit]]
                    held.append(np.column_stack((stats, y[a:z]))[~fit])
                total = part if total is None else [p + q for p, q in zip(total, part, strict=True)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((total, np.concatenate(held) if held else None))])], ["sums"])
    return run


def fit_quality(sample: DataFrame) -> Model:
    """Learn from (id, text, y); without rows of both labels every score is the share of good rows, or 0."""
    rows = sample.select("text", "y", (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1000)) < 1000 * CALIBRATION).alias("late")).coalesce(8).persist()

    def collect(model):
        parts = [pickle.loads(r["sums"]) for r in rows.mapInArrow(_sums(model), "sums binary").toLocalIterator()]
        totals = [sum(p) for p in zip(*(t for t, _ in parts), strict=True)] if parts else None
        return totals, [h for _, h in parts if h is not None]

    draw = np.random.default_rng(17)
    width = len(STATISTICS)
    (moments, _), blank = collect(None), np.zeros(COSINES + 1)
    n, s, q = moments or (1.0, np.zeros(width), np.ones(width))
    mean = s / n
    model = Model(mean, np.sqrt(np.maximum(q / n - mean**2, 1e-9)), draw.normal(0, 1 / WIDTH, (width, COSINES)),
                  draw.uniform(0, 2 * np.pi, COSINES), blank, np.zeros(1), np.zeros(1))
    if moments:
        (gram, label), held = collect(model)
        model = model._replace(weights=np.linalg.solve(gram + RIDGE * np.eye(len(gram)), label))
        late = np.concatenate(held)
        if len(late):
            points, levels = isotonic_fit(model.cosines(late[:, :-1]) @ model.weights, late[:, -1])
            model = model._replace(points=points, levels=levels)
    rows.unpersist()
    return model


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every document: the probability that it is good; null and empty texts are scored too."""
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(stats) for _, _, stats in _batches(batch, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["id", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, score, predicted): labels of held-out documents (fold 2 of 4) are never learned from."""
    ship_package(docs.sparkSession)
    held_out = remainder(id_col, 4) == 2
    model = fit_quality(training_sample(docs, labels, "quality", ~held_out, TRAINING_ROWS, id_col, text_col))
    return score_quality(docs, model, id_col, text_col).select(
        id_col, held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the classifier accepts, with the columns of ``docs``."""
    bad = classify_quality(docs, labels, id_col, text_col).where("predicted = 0").select(id_col)
    return without(docs, id_col, cut(bad))


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    configure_texts(spark)
    return classify_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
