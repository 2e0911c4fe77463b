"""Text quality by pairwise ranking.

A Bradley-Terry model gives every document a worth such that the chance of one
document being preferred to another is the logistic function of the difference
of their worths. It is fitted on pairs of a good and a bad document, and the
worth at the bad documents' share of the labelled rows is where rejection begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.llm import tables
from tripzones.llm.words import text_chunks, word_hashes

# Kinds of bytes whose shares describe a text.
_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",", b"!", b"?",
    b"|", b"#$%&*", b"'\"`", b"()[]{}", b"<>=/\\", b"-_+~^", b":;@",
]
_KIND = np.full(256, len(_KINDS), np.int64)
for _k, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _k
_WIDTH = len(_KINDS) + 1


def text_features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of kinds of bytes, repeated words, word length, text length."""
    parts = [np.empty((0, _WIDTH + 5))]
    for _, data, offsets in text_chunks(column):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        kinds = np.bincount(np.repeat(np.arange(n) * _WIDTH, sizes) + _KIND[data], minlength=n * _WIDTH).reshape(n, _WIDTH)
        words, rows = word_hashes(data, offsets)
        counts = np.diff(rows)
        owner = np.repeat(np.arange(n), counts)
        repeats = []
        for lag in (1, 2):
            same = (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])
            repeats.append(np.bincount(owner[lag:][same], minlength=n) / np.maximum(counts, 1))
        upper_share = kinds[:, 1] / np.maximum(kinds[:, 0] + kinds[:, 1], 1)
        shares = np.sqrt(np.column_stack([kinds / np.maximum(sizes, 1)[:, None], *repeats, upper_share]))
        parts.append(np.column_stack([shares, np.log1p(sizes / np.maximum(counts, 1)), np.log1p(counts)]))
    return np.concatenate(parts)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 at the threshold."""
        worth = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(worth - self.threshold, -30, 30)))


def fit_preferences(features: np.ndarray, labels: np.ndarray, pairs: int = 60_000, steps: int = 25, penalty: float = 1e-3) -> QualityModel:
    """Newton steps on the logistic loss of feature differences over random pairs of a good and a bad text.

    With only one kind of label there is no preference to learn: every text
    then scores on that label's side of 0.5.
    """
    mean, scale = (features.mean(0), features.std(0) + 1e-3) if len(features) else (np.zeros(_WIDTH + 5), np.ones(_WIDTH + 5))
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    weights = np.zeros(len(mean))
    if not len(good) or not len(bad):
        return QualityModel(mean, scale, weights, 1.0 if len(bad) else -1.0)
    x = np.clip((features - mean) / scale, -8, 8)
    rng = np.random.default_rng(7)
    difference = x[rng.choice(good, pairs)] - x[rng.choice(bad, pairs)]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - p) / pairs - penalty * weights
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    worth = x @ weights
    order = np.sort(worth)
    at = len(bad)
    return QualityModel(mean, scale, weights, float((order[at - 1] + order[at]) / 2))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = 20_000, label: str = "quality") -> QualityModel:
    """Fit on at most ``limit`` labelled documents; only their features come to the driver."""
    sample = tables.labelled_sample(docs, labels, label, limit)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(text_features(batch.column("text")).tolist(), pa.list_(pa.float64()))
            yield pa.record_batch([found, batch.column("label").cast(pa.int64())], ["features", "label"])

    rows = sample.mapInArrow(features, "features array<double>, label bigint").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(len(rows), _WIDTH + 5)
    return fit_preferences(x, rows["label"].to_numpy())


def quality_score(model: QualityModel):
    """A column function: the quality of each whole text, from 0 to 1.

    A null or empty text scores as a text without any words.
    """

    @F.arrow_udf("double")
    def quality(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(text)))

    return quality
