"""Periodic runs of words in each text, such as a line repeated over and over, and the text without the repeats.

A run is a stretch of consecutive words that repeats with a smallest period,
holds at least two periods and can't be extended. By the runs theorem (Bannai et
al., "The Runs Theorem", SIAM J. Comput. 2017) every run has a period that is
the longest Lyndon word starting at its place, for the order of words or its
reverse. So each word gives at most two candidates. How far one extends to the
right and left is the longest common extension of two places: the depth of their
lowest common ancestor in a suffix tree of the words and in one of their
reversal. Trees are built by Ukkonen's algorithm; ancestors are range minima over
an Euler tour.

Every run repeats some `GRAM` words at a distance of one period. Trees are built
of the stretches where words repeat so, which is all that a run can cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.arrays import blocks, gather, mix, shingles, utf8, words

BLOCK = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixTree:
    """Suffix tree of a sequence of whole numbers from 0, made for longest common extensions.

    `place` holds where the Euler tour reaches each suffix, which is also the
    suffixes' order.
    """

    def __init__(self, symbols: np.ndarray):
        end = int(symbols.max()) + 1
        first, stop, edges, base = self._grow([*symbols.tolist(), end], end + 1)
        self._walk(first, stop, edges, base, len(symbols) + 1)

    @staticmethod
    def _grow(s: list[int], base: int) -> tuple[list[int], list[int], dict[int, int], int]:
        """Ukkonen's algorithm. Node 0 is the root; the edge into a node holds s[first:stop]; `edges` has children by node and symbol."""
        n = len(s)
        first, stop, link, edges = [0], [0], [0], {}
        node = edge = length = pending = 0
        for i, symbol in enumerate(s):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                key = node * base + s[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(first)
                    first.append(i)
                    stop.append(n)
                    link.append(0)
                    link[unlinked], unlinked = node, 0
                else:
                    begin = first[child]
                    span = stop[child] - begin
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if s[begin + length] == symbol:
                        link[unlinked] = node
                        length += 1
                        break
                    middle = len(first)
                    first += (begin, i)
                    stop += (begin + length, n)
                    link += (0, 0)
                    first[child] = begin + length
                    edges[key] = middle
                    edges[middle * base + s[begin + length]] = child
                    edges[middle * base + symbol] = middle + 1
                    link[unlinked], unlinked = middle, middle
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        return first, stop, edges, base

    def _walk(self, first: list[int], stop: list[int], edges: dict[int, int], base: int, n: int) -> None:
        """The Euler tour, children in the order of their symbols, reduced to where it turns from one child to the next.

        `tour` has the depth in symbols of the node it turns at. Between two leaves, the least is that of their lowest common ancestor.
        """
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        begins = np.searchsorted(keys[order] // base, np.arange(len(first) + 1)).tolist()
        tour, place, above, stack = [], [0] * n, [0] * len(first), [0]
        while stack:
            node = stack.pop()
            if node < 0:
                node = ~node
                tour.append(above[node])
            depth = above[node] + stop[node] - first[node]
            begin, end = begins[node], begins[node + 1]
            if begin == end:
                place[n - depth] = len(tour)
                continue
            for child in children[end - 1 : begin : -1]:
                above[child] = depth
                stack.append(~child)
            above[children[begin]] = depth
            stack.append(children[begin])
        self.tour, self.place = np.array(tour, np.int32), np.array(place[:-1], np.int64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes from a and from b (a differs from b), pair by pair.

        One table of minima over 2^k neighbours answers the pairs of its span and
        makes the next one, so that only one is held at a time.
        """
        a, b = self.place[a], self.place[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        by_level = np.argsort(level, kind="stable")
        bounds = np.searchsorted(level[by_level], np.arange(level.max(initial=0) + 2))
        found, table = np.zeros(len(a), np.int64), self.tour
        for k in range(len(bounds) - 1):
            at = by_level[bounds[k] : bounds[k + 1]]
            found[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
            table = np.minimum(table[: -(1 << k)], table[1 << k :])
        return found


def _next_smaller(values: list[int]) -> list[int]:
    """Index of the next smaller value after each one, or the number of values."""
    found, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return found


def find_runs(symbols: np.ndarray, least: int) -> np.ndarray:
    """All runs of a sequence with at least `least` symbols and two periods: rows of start, length, period, in this order."""
    n = len(symbols)
    if n < least:
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(symbols, return_inverse=True)[1]
    tree = SuffixTree(symbols)
    ranks = tree.place
    here = np.tile(np.arange(n), 2)
    root_end = np.array(_next_smaller(ranks.tolist()) + _next_smaller((-ranks).tolist()))
    inside = root_end < n
    here, there = here[inside], root_end[inside]
    right = tree.common(here, there)
    back = SuffixTree(symbols[::-1])
    left, some = np.zeros(len(here), np.int64), here > 0
    left[some] = back.common(n - here[some], n - there[some])
    start, period, length = here - left, there - here, there + right - here + left
    whole = length >= np.maximum(least, 2 * period)
    found = np.stack([start, length, period], 1)[whole]
    found = found[np.lexsort(found.T[::-1])]
    # One run comes from many of its words, and again with multiples of its smallest period after it.
    return found[np.r_[True, (np.diff(found[:, :2], axis=0) != 0).any(1)][: len(found)]]


def _repeating(ids: np.ndarray, bounds: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches covered by `gram` words in a row that stand twice between two `bounds`."""
    hashes, part = shingles(ids, bounds, gram)
    grams = np.maximum(np.diff(bounds) - gram + 1, 1)
    places = np.arange(len(part)) + np.repeat(bounds[:-1] - np.cumsum(grams) + grams, grams)
    hashes ^= mix(part.astype(np.uint64))
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    again = places[order[np.r_[same, False] | np.r_[False, same]]]
    edges = np.bincount(again, minlength=len(ids) + 1) - np.bincount(again + gram, minlength=len(ids) + 1)
    covered = np.r_[False, np.cumsum(edges[:-1]) > 0, False]
    cut = np.zeros(len(ids) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(covered[1:-1] & (~covered[:-2] | cut[:-1]))
    return starts, np.flatnonzero(covered[1:-1] & (~covered[2:] | cut[1:])) + 1


def repeating_stretches(ids: np.ndarray, first: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches of words that runs can cover; `first` has the first word of each text, and the end.

    The `gram` words at each place of a run, but for the last ones, stand once
    more within it. Places that repeat nothing within their own stretch go,
    which splits the stretches, until all that is left repeats.
    """
    starts, ends = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0]
    total = -1
    while len(starts) and total != (total := int((ends - starts).sum())):
        at = np.repeat(starts - np.cumsum(ends - starts) + (ends - starts), ends - starts) + np.arange(total)
        low, high = _repeating(ids[at], np.r_[0, np.cumsum(ends - starts)], gram)
        starts, ends = at[low], at[high - 1] + 1
    return starts, ends


def _collapse(texts: pa.Array, least: int) -> pa.Array:
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets)
    spelled, lengths = gather(data, starts, ends)
    where = np.r_[0, np.cumsum(lengths)]
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(where), pa.py_buffer(spelled)]).dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    found, owners, gone = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)], np.zeros(len(ids) + 1, np.int64)
    for low, high in zip(*repeating_stretches(ids, first, gram=(least + 1) // 2), strict=True):
        runs = find_runs(ids[low:high], least)
        if not len(runs):
            continue
        runs[:, 0] += low
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        owner = np.searchsorted(first, low, "right") - 1
        runs[:, 0] -= first[owner]
        found.append(runs)
        owners.append(np.full(len(runs), owner))
    runs, owner = np.concatenate(found), np.concatenate(owners)
    held = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
    runs_of = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), held)
    kept = np.cumsum(gone[:-1]) == 0
    joined, sizes = gather(data, starts[kept], ends[kept], b" ")
    upto = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(kept)][first]]
    # The blank after each text's last word goes.
    joined = np.delete(joined, upto[1:][np.diff(upto) > 0] - 1)
    upto -= np.r_[0, np.cumsum(np.diff(upto) > 0)]
    text = pa.StringArray.from_buffers(len(texts), pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(joined))
    return pa.StructArray.from_arrays([runs_of, text], ["runs", "collapsed"])


def word_runs(text: Column, least: int = 12) -> Column:
    """Struct of each text's runs (start, length and period in words, in this order) and the text without repeats (`collapsed`).

    Words are what stands between blanks, tabs and line ends. A run has at least
    `least` words and two periods. Of each run the first period stays; the words
    kept are joined by one blank. A null, empty or blank text has no runs and
    collapses to an empty one. Memory grows with the longest stretch of repeating
    words in one text, by about 1 KB a word.
    """
    kind = f"struct<runs:{RUNS},collapsed:string>"

    @F.arrow_udf(kind)
    def collapse(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.chunked_array([_collapse(block, least) for block in blocks(column, BLOCK)]).combine_chunks() if len(column) else _collapse(column, least)

    return collapse(text)


def run_digests(docs: DataFrame, least: int = 12) -> DataFrame:
    """Describe the periodic runs of each row of `docs` (doc_id, text); other columns are not read.

    Returns doc_id, n_runs, the start, length and period of the longest run
    (ties: the smallest start, then period; null without a run), exponent_milli
    (its length in thousandths of its period), and digests of all runs and of the
    text without repeats. Repeated rows give repeated results, an empty table none.
    """
    found = docs.select("doc_id", word_runs(F.col("text"), least).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    digests = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return digests.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
