"""Language of each word and text with a linear-chain conditional random field.

A word's features are its beginning and end (one to three bytes), the byte
pairs within it and the word itself, all hashed. With learned transitions
between the languages of neighbouring words, forward-backward gives each word's
language probabilities, so a text may switch languages. A text's language is
the one with the largest sum over its words.

A chain runs over at most CHAIN words of a text; the next words start another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.arrays import RangeHashes, blocks, lower, utf8, words

FEATURE_BITS, CHAIN, INNER = 16, 64, 8
NO_LETTERS = "und"


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashed features of each word, one column for each kind; the last feature stands for none."""
    hashes, none = RangeHashes(data), 1 << FEATURE_BITS
    ranges = [(starts, ends)]
    ranges += [(starts, starts + k) for k in (1, 2, 3)] + [(ends - k, ends) for k in (1, 2, 3)]
    ranges += [(starts + k, starts + k + 2) for k in range(INNER)]
    columns = []
    for kind, (begin, end) in enumerate(ranges):
        fits = (begin >= starts) & (end <= ends)
        value = hashes(np.where(fits, begin, starts), np.where(fits, end, ends)) * np.uint64(2 * min(kind, 7) + 1)
        columns.append(np.where(fits, (value >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), none))
    return np.stack(columns, 1)


def _softmax(x: np.ndarray, axis: int = -1) -> np.ndarray:
    x = np.exp(x - x.max(axis, keepdims=True))
    return x / x.sum(axis, keepdims=True)


def _marginals(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains (chain, word, language) at once: each word's probabilities, and the sum of the pairwise ones."""
    count, width, languages = emissions.shape
    likely, move = np.exp(emissions - emissions.max(2, keepdims=True)), np.exp(transitions)
    forward, backward = np.zeros_like(likely), np.ones_like(likely)
    forward[:, 0] = likely[:, 0] / likely[:, 0].sum(1, keepdims=True)
    for at in range(1, width):
        step = (forward[:, at - 1] @ move) * likely[:, at]
        forward[:, at] = step / step.sum(1, keepdims=True)
    for at in range(width - 2, -1, -1):
        step = (likely[:, at + 1] * backward[:, at + 1]) @ move.T
        backward[:, at] = np.where((at + 1 < lengths)[:, None], step / step.sum(1, keepdims=True), 1)
    word = forward * backward
    word /= word.sum(2, keepdims=True)
    pairs = np.zeros((languages, languages))
    for at in range(1, width):
        both = forward[:, at - 1, :, None] * move * (likely[:, at] * backward[:, at])[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True))[at < lengths].sum(0)
    return word, pairs


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def chains(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Features of the distinct words with a letter, which word stands where, chain lengths, and the text of each chain."""
        data, offsets = utf8(column)
        data = lower(data)
        starts, ends, first = words(data, offsets)
        letters = np.r_[0, np.cumsum(((data >= 97) & (data <= 122)) | (data >= 128))]
        lettered = letters[ends] > letters[starts]
        text = np.repeat(np.arange(len(column)), np.diff(first))[lettered]
        starts, ends = starts[lettered], ends[lettered]
        _, at, back = np.unique(RangeHashes(data)(starts, ends), return_index=True, return_inverse=True)
        nth = np.arange(len(text)) - np.searchsorted(text, text)
        begin = np.flatnonzero(nth % CHAIN == 0)
        return _word_features(data, starts[at], ends[at]), back, np.diff(np.r_[begin, len(text)]), text[begin]

    def _laid_out(self, scores: np.ndarray, back: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filled = np.arange(CHAIN) < lengths[:, None]
        emissions = np.zeros((len(lengths), CHAIN, len(self.languages)), np.float32)
        emissions[filled] = scores[back]
        return emissions, filled

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language index (-1 without letters) and its share of the text's words."""
        features, back, lengths, text = self.chains(column)
        sums = np.zeros((len(column), len(self.languages)))
        if len(text):
            emissions, filled = self._laid_out(self.weights[features].sum(1), back, lengths)
            found, _ = _marginals(emissions, lengths, self.transitions)
            np.add.at(sums, text, np.where(filled[:, :, None], found, 0).sum(1))
        total = sums.sum(1)
        return np.where(total > 0, sums.argmax(1), -1), np.where(total > 0, sums.max(1) / np.maximum(total, 1e-9), 0)


def fit_languages(docs: DataFrame, sample: int = 400, steps: int = 60) -> LanguageModel:
    """Learn from texts whose language is known: `docs` (doc_id, text, lang).

    Of each language the `sample` documents with the smallest hash of doc_id are
    read. All words of a document carry its language. Nulls are left out.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    ids = None
    for language in languages:
        part = known.where(F.col("lang") == language).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        ids = part if ids is None else ids.unionByName(part)
    size = len(languages)
    model = LanguageModel(languages, np.zeros(((1 << FEATURE_BITS) + 1, size), np.float32), np.zeros((size, size), np.float32))
    if not languages:
        return model
    rows = known.join(F.broadcast(ids.distinct()), "doc_id").orderBy("doc_id", "text", "lang").toArrow()
    truth, done, parts = np.searchsorted(languages, rows["lang"].to_pylist()), 0, []
    for column in blocks(rows["text"].combine_chunks(), 1 << 19):
        features, back, lengths, text = model.chains(column)
        if len(text):
            parts.append((features, back, lengths, truth[done + text]))
        done += len(column)
    seen, seen_moves = np.full(model.weights.shape, 1e-6, np.float32), np.full((size, size), 1e-6)
    for step in range(steps if parts else 0):
        # Gradient of the chains' log-likelihood: observed less expected features.
        features, back, lengths, label = parts[step % len(parts)]
        emissions, filled = model._laid_out(model.weights[features].sum(1), back, lengths)
        expected, pairs = _marginals(emissions, lengths, model.transitions)
        error = expected[filled]
        error[np.arange(len(error)), np.repeat(label, lengths)] -= 1
        by_word = np.stack([np.bincount(back, error[:, k], len(features)) for k in range(size)], 1) / len(error)
        slope = np.stack([np.bincount(features.ravel(), np.repeat(by_word[:, k], features.shape[1]), len(model.weights)) for k in range(size)], 1)
        seen += slope**2
        model.weights -= (0.2 * slope / np.sqrt(seen)).astype(np.float32)
        model.weights[-1] = 0
        observed = np.diag(np.bincount(label, lengths - 1, size))
        slope = (pairs - observed) / len(error)
        seen_moves += slope**2
        model.transitions = np.clip(model.transitions - 0.1 * slope / np.sqrt(seen_moves), -4, 4).astype(np.float32)
    return model


def language(model: LanguageModel, text: str = "text") -> Column:
    """Struct column (lang, score) for whole texts: `und` and 0 where a text is null or has no letter."""

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*model.languages, NO_LETTERS])
        for column in columns:
            parts = [model.predict(block) for block in blocks(column, 1 << 19)]
            best, score = map(np.concatenate, zip(*parts, strict=True)) if parts else (np.zeros(0, int), np.zeros(0))
            yield pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score.astype(float))], ["lang", "score"])

    predict.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "struct<lang:string,score:double>")(F.col(text))
