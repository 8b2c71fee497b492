"""Text quality by ordinal regression on graded ratings.

A cumulative-link (proportional-odds) model: one weight for each hashed word
feature, shared by all grades, and ordered thresholds between the grades. The
probability of a grade above k is the logistic function of the text's value
minus threshold k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.arrays import RangeHashes, blocks, utf8, words

FEATURE_BITS = 16


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value): each word, its last two bytes and its shape, hashed; the values of a text sum to 3."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    hashes, counts = RangeHashes(data), np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    upper = (data >= 65) & (data <= 90) if len(data) else np.zeros(0, bool)
    letter = upper | (data >= 128) | ((data >= 97) & (data <= 122))
    total = lambda flags: np.r_[0, np.cumsum(flags)][ends] - np.r_[0, np.cumsum(flags)][starts]
    size, again = ends - starts, np.zeros(len(starts), bool)
    own = hashes(starts, ends)
    again[1:] = own[1:] == own[:-1]
    shape = np.minimum(size, 20) + 32 * (2 * total(upper) > size) + 64 * (2 * total(letter) < size) + 128 * again
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    found = [own & mask, (hashes(np.maximum(starts, ends - 2), ends) * np.uint64(3)) & mask, shape.astype(np.uint64)]
    value = 1 / counts[text]
    return np.tile(text, 3), np.concatenate(found).astype(np.int64), np.tile(value, 3)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weight of each feature and the ordered thresholds between grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, column: pa.Array) -> np.ndarray:
        """Probability of a grade above each threshold, one row for each text."""
        text, feature, value = _features(column)
        return _sigmoid(np.bincount(text, self.weights[feature] * value, len(column))[:, None] - self.thresholds)


def fit_quality(docs: DataFrame, ratings: DataFrame, grades: int, sample: int = 1000, steps: int = 150) -> QualityModel:
    """Learn from the texts of `docs` (doc_id, text) with a grade from 0 to `grades` - 1 in `ratings` (doc_id, grade).

    Of each grade the `sample` ratings with the smallest hash of doc_id are used,
    which bounds what is broadcast and what the driver holds. Grades weigh alike.
    Null ids, grades and texts are left out.
    """
    chosen = None
    for grade in range(grades):
        part = ratings.where(F.col("grade") == grade).select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()
    weights, thresholds = np.zeros(1 << FEATURE_BITS), np.linspace(-1, 1, grades - 1)
    if not len(rows):
        return QualityModel(weights, thresholds)
    parts, texts = [], 0
    for column in blocks(rows["text"].combine_chunks()):
        text, feature, value = _features(column)
        parts.append((text + texts, feature, value))
        texts += len(column)
    text, feature, value = map(np.concatenate, zip(*parts, strict=True))
    grade = rows["grade"].to_numpy().astype(int)
    share = np.bincount(grade, minlength=grades)
    above = grade[:, None] > np.arange(grades - 1)
    weight = (1 / share[grade] / (share > 0).sum())[:, None]
    # Adagrad on the sum of the binary losses at each threshold.
    seen, seen_thresholds = np.full(len(weights), 1e-8), np.full(grades - 1, 1e-8)
    for _ in range(steps):
        error = weight * (_sigmoid(np.bincount(text, weights[feature] * value, texts)[:, None] - thresholds) - above)
        slope = np.bincount(feature, error.sum(1)[text] * value, len(weights)) + 1e-7 * weights
        seen += slope**2
        weights -= slope / np.sqrt(seen)
        slope = -error.sum(0)
        seen_thresholds += slope**2
        thresholds = np.sort(thresholds - 0.3 * slope / np.sqrt(seen_thresholds))
    return QualityModel(weights.astype(np.float32), thresholds)


def quality_tails(model: QualityModel, text: str = "text") -> Column:
    """Array column: for each grade above 0 the probability that the whole text reaches it. Null and empty texts have no features."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [model.tails(block).astype(float) for block in blocks(column)]
            flat = np.concatenate(parts).ravel() if parts else np.zeros(0)
            width = len(model.thresholds)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * width), pa.array(flat))

    score.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "array<double>")(F.col(text))
