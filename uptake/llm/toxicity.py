"""Toxic texts by compression distance: which of two zstandard dictionaries compresses a text's windows better.

One dictionary holds wording that toxic texts share and ordinary texts lack,
the other the commonest wording of ordinary texts. Each word, with the blanks
around it, is a window; it is compressed with both, and its gain is the share
of its bytes that the toxic dictionary saves over the ordinary one. A text's
evidence is the number of windows whose gain reaches a threshold, weighed
against its number of words: a long text meets chance gains. Threshold and score curve are
calibrated on the labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.arrays import RangeHashes, blocks, gather, lower, utf8, words

#: zstandard never matches the last bytes of its input; these stand there in their place.
TAIL = b" " + bytes(12)
#: With larger dictionaries zstandard's quick search misses entries.
DICTIONARY_BYTES = 7000
#: Distinct words whose gains a task remembers.
REMEMBERED = 1_000_000


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=14, search_log=4, min_match=4, strategy=zstandard.STRATEGY_LAZY,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _content(ranked: list[bytes]) -> bytes:
    """The first words that fit, the very first last: near entries are the cheapest to refer to."""
    sizes = np.cumsum([len(w) + 1 for w in ranked])
    return b" " + b" ".join(ranked[: int(np.searchsorted(sizes, DICTIONARY_BYTES))][::-1]) + b" "


@dataclass
class ToxicityModel:
    """Both dictionaries, the least gain (in percent) that counts, and the curve from evidence and length to score."""

    toxic: bytes
    ordinary: bytes
    threshold: int = 50
    curve: tuple[float, ...] = (0.0, 0.0, -10.0)

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in self.__dataclass_fields__}

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.toxic), _compressor(self.ordinary)

    def _gains(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Percentage of each range's bytes that the toxic dictionary saves; 0 where it finds nothing to refer to."""

        def sizes(compressor, chosen):
            joined, lengths = gather(data, starts[chosen] - 1, ends[chosen], TAIL)
            places = np.stack([np.cumsum(lengths) - lengths, lengths], 1).astype(np.uint64)
            windows = zstandard.BufferWithSegments(joined.tobytes(), places.tobytes())
            return np.fromiter(map(len, compressor.multi_compress_to_buffer(windows, threads=1)), np.int64, len(chosen))

        gains = np.zeros(len(starts), np.int64)
        if len(starts):
            every = np.arange(len(starts))
            toxic = sizes(self._compressors[0], every)
            found = np.flatnonzero(toxic < ends - starts + len(TAIL) + 1)
            if len(found):
                gains[found] = 100 * (sizes(self._compressors[1], found) - toxic[found]) // (ends[found] - starts[found] + 2)
        return gains

    def window_gains(self, columns: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For each block of texts: the gain of every word, the index of its text, and the number of texts."""
        known, known_gains = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for column in columns:
            data, offsets = utf8(column)
            # A blank before the first text, so that every word has one byte before it.
            data, offsets = np.r_[np.uint8(32), lower(data)], offsets + 1
            data[np.isin(data, (9, 10, 11, 12, 13))] = 32
            starts, ends, first = words(data, offsets)
            hashes, at, back = np.unique(RangeHashes(data)(starts, ends), return_index=True, return_inverse=True)
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            new = np.flatnonzero(known[place] != hashes) if len(known) else np.arange(len(hashes))
            gains = known_gains[place] if len(known) else np.zeros(len(hashes), np.int64)
            gains[new] = self._gains(data, starts[at[new]], ends[at[new]])
            if len(known) + len(new) > REMEMBERED:
                known, known_gains = hashes, gains
            elif len(new):
                order = np.argsort(known := np.r_[known, hashes[new]])
                known, known_gains = known[order], np.r_[known_gains, gains[new]][order]
            yield gains[back], np.repeat(np.arange(len(column)), np.diff(first)), len(column)

    def score(self, columns: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        for gains, text, count in self.window_gains(columns):
            yield _sigmoid(_evidence(gains, text, count, self.threshold) @ np.array(self.curve))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _evidence(gains: np.ndarray, text: np.ndarray, count: int, threshold: int) -> np.ndarray:
    """Per text: its windows with such a gain, its words (both as logarithms), and 1."""
    above = np.bincount(text[gains >= threshold], minlength=count)
    return np.stack([np.log1p(above), np.log1p(np.bincount(text, minlength=count)), np.ones(count)], 1)


def _logistic(design: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Coefficients by Newton's method, and the mean loss."""
    beta, ridge = np.zeros(design.shape[1]), penalty * np.eye(design.shape[1])
    for _ in range(30):
        p = _sigmoid(design @ beta)
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - penalty * beta)
        beta += np.clip(step, -3, 3)
    p = np.clip(_sigmoid(design @ beta), 1e-9, 1 - 1e-9)
    return beta, float(-np.mean(np.where(y == 1, np.log(p), np.log(1 - p))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> ToxicityModel:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic: 1 or 0) marks.

    Of each class the `sample` labels with the smallest hash of doc_id are used,
    the same ones on every run. This bounds what is broadcast and what the driver
    holds. Null labels, ids and texts are left out. Without toxic texts nothing
    scores as toxic.
    """
    ids = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = F.broadcast(ids[0].unionByName(ids[1]))
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").orderBy("doc_id", "text").toArrow()
    ordinary, toxic = (rows.filter(pc.equal(rows["toxic"], k))["text"].combine_chunks() for k in (0, 1))
    counts = []
    for texts in (ordinary, toxic):
        held: Counter = Counter()
        for value in texts:
            held.update(set(lower(np.frombuffer(value.as_py().encode(), np.uint8)).tobytes().split()))
        counts.append(held)
    rank = lambda counter: sorted(counter, key=lambda w: (-counter[w], w))
    least = max(3, len(toxic) / 100)
    model = ToxicityModel(
        toxic=_content(rank(Counter({w: n for w, n in counts[1].items() if n >= least and n > 20 * counts[0][w]}))),
        ordinary=_content(rank(counts[0])),
    )
    if not len(toxic) or len(model.toxic) < 4:
        return model
    parts, texts = [], 0
    for gains, text, count in model.window_gains(blocks(pa.concat_arrays([ordinary, toxic]))):
        parts.append((gains, text + texts))
        texts += count
    gains, text = map(np.concatenate, zip(*parts, strict=True))
    label = np.r_[np.zeros(len(ordinary)), np.ones(len(toxic))]
    fits = {k: _logistic(_evidence(gains, text, texts, k), label) for k in range(10, 80, 5)}
    model.threshold = min(fits, key=lambda k: fits[k][1])
    model.curve = tuple(fits[model.threshold][0].tolist())
    return model


def toxicity_score(model: ToxicityModel, text: str = "text"):
    """Column with the score from 0 to 1 of each whole text; an empty or null text has no evidence and scores lowest."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = list(model.score(blocks(column, 1 << 19)))
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(F.col(text))
