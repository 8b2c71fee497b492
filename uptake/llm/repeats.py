"""Long byte strings that occur more than once in a corpus, found by merging sorted suffixes, and their removal.

A full suffix array has an entry for every byte. Here only anchors have one:
in every stretch of consecutive positions the one with the smallest hash of its
next bytes. Equal strings have their anchors at equal places, so two equal
strings of the wanted length share an anchor, and with it all bytes from there
to their end.

1. Anchors whose following bytes occur only once anywhere are set aside.
2. Each task sorts the suffixes at the other anchors into runs, keeps equal ones
   once, and front-codes them: only the bytes after the prefix shared with the
   suffix before are written.
3. Runs that share a beginning meet in one task. A loser tree merges them; it
   remembers the prefix that a suffix shares with the last one put out and never
   compares those bytes again.
4. The merged order gives the common prefixes, hashes the bytes before each
   anchor, and both together say which strings are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.arrays import RangeHashes, blocks, gather, mix, portions, utf8
from uptake.sources.scratch import stored

#: Bytes whose hash makes a position an anchor.
ANCHOR_BYTES = 16
#: Suffixes that one merge task should get.
MERGED = 40_000
#: Starts of strings that a merge task looks at together.
STARTS = 1 << 17
_RUN = (
    "part bigint, shared array<int>, tails array<int>, lefts array<int>, bytes binary,"
    "entry array<int>, owner array<bigint>, start array<int>"
)
_SPANS = "owner bigint, start int, stop int"


def _stretch(length: int) -> int:
    """Consecutive positions that share an anchor: the bytes after it that two equal strings surely share are the rest."""
    return max(1, min(256, length * 5 // 8, length - ANCHOR_BYTES + 1))


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, RangeHashes]:
    """Each anchor, the first and last start of the strings that it stands for, and its text."""
    hashes, stretch = RangeHashes(data), _stretch(length)
    sizes = np.diff(offsets)
    starts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), starts)
    if not len(text):
        return (np.zeros(0, np.int64),) * 4 + (hashes,)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    least = (hashes(at, at + ANCHOR_BYTES) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    # The smallest of ever longer stretches, and at last of two that overlap.
    width = 1
    while 2 * width <= stretch:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < stretch:
        least = np.minimum(least[: len(least) - (stretch - width)], least[stretch - width :])
    begin = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[:-1][text]
    anchor = (least[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    return anchor[new], begin[new], begin[np.r_[new[1:], len(begin)] - 1], text[new], hashes


def _beginnings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(key, owner): the hash of the bytes after each anchor that any repeated string must share."""
    after = length - _stretch(length) + 1
    for batch in batches:
        done = 0
        for column in blocks(batch.column(1)):
            anchor, _, _, text, hashes = _anchors(*utf8(column), length)
            key = hashes(anchor, anchor + after).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(0).slice(done, len(column)).take(pa.array(text))], ["key", "owner"])
            done += len(column)


def _runs(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    after, packer = length - _stretch(length) + 1, zstandard.ZstdCompressor(level=1)
    for batch in batches:
        done = 0
        for column in blocks(batch.column(1), 1 << 19):
            owners, keys = (batch.column(k).slice(done, len(column)) for k in (0, 2))
            done += len(column)
            data, offsets = utf8(column)
            anchor, low, high, text, hashes = _anchors(data, offsets, length)
            key = hashes(anchor, anchor + after).astype(np.int64)
            wanted = np.isin(key, keys.flatten().to_numpy())
            anchor, low, high, text, key = (x[wanted] for x in (anchor, low, high, text, key))
            part, owner, raw = key % parts, owners.to_numpy()[text], data.tobytes()
            suffix = [(p, raw[a : h + length], raw[b:a]) for p, a, b, h in zip(part.tolist(), anchor.tolist(), low.tolist(), high.tolist(), strict=True)]
            order = sorted(range(len(suffix)), key=suffix.__getitem__)
            at = 0
            while at < len(order):
                here, last = suffix[order[at]][0], b""
                shared, tails, lefts, pieces, entry, members = [], [], [], [], [], []
                while at < len(order) and suffix[order[at]][0] == here:
                    k = order[at]
                    if not members or suffix[k] != suffix[members[-1]]:
                        _, right, left = suffix[k]
                        same = _common(last, right, 0)
                        shared.append(same)
                        tails.append(len(right) - same)
                        lefts.append(len(left))
                        pieces += (right[same:], left)
                        last = right
                    entry.append(len(shared) - 1)
                    members.append(k)
                    at += 1
                begin = low[members] - offsets[:-1][text[members]]
                columns = (shared, tails, lefts, packer.compress(b"".join(pieces)), entry, owner[members], begin)
                kinds = (pa.int32(), pa.int32(), pa.int32(), None, pa.int32(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([here], pa.int64())] + [pa.array([x], pa.list_(kind) if kind else pa.binary()) for x, kind in zip(columns, kinds, strict=True)],
                    ["part", "shared", "tails", "lefts", "bytes", "entry", "owner", "start"],
                )


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which `known` bytes need no comparison."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while end - known > 1:
        middle = (known + end) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            end = middle
    return known


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings, each given with the prefix lengths shared with the string before.

    Gives the run and place of each string in sorted order, with the length of the
    prefix that it shares with the one put out before it.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    place = [0] * leaves
    head = [runs[r][0][0] if r < len(runs) and runs[r][0] else None for r in range(leaves)]
    known = [0] * leaves
    losers = [0] * leaves

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix is then the one it shares with the winner."""
        x, y = head[a], head[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = _common(x, y, known[a])
        if same == len(x) or (same < len(y) and x[same] < y[same]):
            known[b] = same
            return a, b
        known[a] = same
        return b, a

    def play(node: int) -> int:
        if node >= leaves:
            return node - leaves
        winner, losers[node] = match(play(2 * node), play(2 * node + 1))
        return winner

    winner = play(1)
    while head[winner] is not None:
        yield winner, place[winner], known[winner]
        place[winner] += 1
        strings, shared = runs[winner]
        if place[winner] < len(strings):
            head[winner], known[winner] = strings[place[winner]], shared[place[winner]]
        else:
            head[winner] = None
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def _stretches(repeated: np.ndarray, left: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix, first and last start of each stretch of repeated starts; `count` is how many starts a suffix stands for."""
    found = [(np.zeros(0, np.int64),) * 3]
    for low, high in portions(np.cumsum(count), STARTS):
        own = count[low:high]
        row = np.repeat(np.arange(low, high), own)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
        flag = repeated[row, left[row] - nth]
        opens = flag & ~np.r_[False, flag[:-1] & (row[1:] == row[:-1])]
        closes = flag & ~np.r_[flag[1:] & (row[1:] == row[:-1]), False]
        found.append((row[opens], nth[opens], nth[closes]))
    suffix, first, last = map(np.concatenate, zip(*found, strict=True))
    return suffix, first, last


def _merge(rows: pa.Table, length: int) -> pa.Table:
    """Which of the strings that the suffixes of some runs stand for are repeated: (owner, start, stop) of their starts."""
    unpacker = zstandard.ZstdDecompressor()
    runs, lefts, entries, owners, starts, sizes = [], [], [], [], [], [0]
    for row in rows.to_batches(max_chunksize=1):
        shared, tails, left_sizes = (row.column(k)[0].values.to_pylist() for k in (1, 2, 3))
        raw, at, last, strings = unpacker.decompress(row.column(4)[0].as_py()), 0, b"", []
        for same, tail, left in zip(shared, tails, left_sizes, strict=True):
            last = last[:same] + raw[at : at + tail]
            strings.append(last)
            lefts.append(raw[at + tail : at + tail + left])
            at += tail + left
        runs.append((strings, shared))
        entries.append(row.column(5)[0].values.to_numpy() + sizes[-1])
        owners.append(row.column(6)[0].values.to_numpy())
        starts.append(row.column(7)[0].values.to_numpy())
        sizes.append(sizes[-1] + len(strings))
    merged = np.array(list(merge_runs(runs)), np.int64).reshape(-1, 3)
    order, common = np.array(sizes)[merged[:, 0]] + merged[:, 1], merged[:, 2]
    right = np.array([len(x) for strings, _ in runs for x in strings])[order]
    left = np.array([len(x) for x in lefts])[order]
    before = np.frombuffer(b"".join(lefts), np.uint8)
    anchor = np.cumsum([0, *map(len, lefts)])[1:][order]
    entries, owners, starts = map(np.concatenate, (entries, owners, starts))
    # A suffix that several places share is repeated as a whole.
    several = (np.bincount(entries, minlength=sizes[-1]) > 1)[order]
    # With b bytes before the anchor, a string of the wanted length ends in the suffix's first length - b bytes.
    repeated = np.zeros((len(order), _stretch(length)), bool)
    # The hash of those b bytes grows by one byte at a time.
    hashes = np.zeros(len(order), np.uint64)
    for b in range(_stretch(length)):
        if b:
            longer = np.flatnonzero(left >= b)
            hashes[longer] = mix(hashes[longer] * np.uint64(31) + before[anchor[longer] - b] + np.uint64(1))
        group = np.cumsum(common < length - b)
        stands = np.flatnonzero((left >= b) & (right >= length - b))
        if not len(stands):
            continue
        value = hashes[stands] ^ (group[stands].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        by_value = np.argsort(value)
        same = value[by_value][1:] == value[by_value][:-1]
        found = np.r_[same, False] | np.r_[False, same] | several[stands][by_value]
        repeated[stands[by_value], b] = found
    suffix, first, last = _stretches(repeated, left, left + right - length + 1)
    suffix = order[suffix]
    by_suffix = np.argsort(suffix, kind="stable")
    suffix, first, last = suffix[by_suffix], first[by_suffix], last[by_suffix]
    begin, end = np.searchsorted(suffix, entries), np.searchsorted(suffix, entries, "right")
    which, _ = gather(np.arange(len(suffix)), begin, end)
    whose = np.repeat(np.arange(len(entries)), end - begin)
    start = starts[whose] + first[which]
    stop = starts[whose] + last[which] + length
    return pa.table({"owner": owners[whose], "start": start.astype(np.int32), "stop": stop.astype(np.int32)})


def _cut_out(texts: pa.Array, spans: pa.Array, characters: bool) -> pa.Array:
    kept, removed, count = [], [], []
    for text, own in zip(texts, spans, strict=True):
        raw, end, pieces, merged = (text.as_py() or "").encode(), 0, [], 0
        # Spans by start; those that touch or overlap count as one.
        for start, stop in sorted((s["start"], s["stop"]) for s in own.as_py() or ()):
            while characters and start < stop and raw[start] & 0xC0 == 0x80:
                start += 1
            while characters and start < stop < len(raw) and raw[stop] & 0xC0 == 0x80:
                stop -= 1
            if start > end or not merged:
                pieces.append(raw[end:start])
                merged += 1
            end = max(end, stop)
        kept.append(b"".join([*pieces, raw[end:]]))
        removed.append(len(raw) - len(kept[-1]))
        count.append(merged)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())], ["kept", "n_removed", "n_spans"])


def repeated_spans(texts: DataFrame, length: int, owner: str = "__row", text: str = "text") -> DataFrame:
    """(owner, start, stop): byte spans of the texts that strings of `length` bytes occurring elsewhere cover.

    Spans of one owner may overlap. Rows with equal owner and text count as two
    places. Texts shorter than `length` have none.
    """
    pairs = stored(texts.select(owner, text).mapInArrow(lambda batches: _beginnings(batches, length), "key bigint, owner bigint"))
    # Written, so that the join reads it from a shuffle of its own and can split a key that many texts hold.
    repeated = stored(pairs.groupBy("key").count().where("count > 1").select("key"))
    wanted = stored(pairs.join(repeated, "key").groupBy(F.col("owner").alias(owner)).agg(F.collect_set("key").alias("__keys")))
    parts = max(1, (wanted.agg(F.sum(F.size("__keys"))).first()[0] or 0) // MERGED)
    # All columns come along, so that this shuffle of the texts serves a later join too.
    first = [owner, text, "__keys"]
    joined = texts.join(wanted, owner).select(*first, *[F.col(f"`{c}`") for c in texts.columns if c not in first])
    runs = joined.mapInArrow(lambda batches: _runs(batches, length, parts), _RUN)
    return runs.groupBy("part").applyInArrow(lambda rows: _merge(rows, length), _SPANS)


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", characters: bool = False) -> DataFrame:
    """Cut every string of `length` bytes that also starts anywhere else out of all texts.

    Adds to each row of `docs`: kept (binary: the remaining bytes), n_removed
    (bytes) and n_spans (stretches removed); columns of these names are replaced.
    A stretch may begin or end within a character; with `characters` the parts of
    such a character stay, so that what is kept is text. All copies of a string go, overlapping
    ones too, judged on the texts as given. A null text reads as empty. Repeated
    rows are copies of each other. An empty table gives an empty table.
    """
    given = [F.col(f"`{c}`") for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    identity = [F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", text)]
    rows = docs.select(*given, F.xxhash64(*identity).alias("__row"))
    spans = repeated_spans(rows, length, text=text).groupBy(F.col("owner").alias("__row")).agg(F.collect_set(F.struct("start", "stop")).alias("__spans"))
    cut_out = F.arrow_udf(lambda texts, spans: _cut_out(texts, spans, characters), "struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    cut = rows.join(spans, "__row", "left").select(*given, cut_out(F.col(f"`{text}`"), F.col("__spans")).alias("__cut"))
    return cut.select(*given, "__cut.kept", "__cut.n_removed", "__cut.n_spans")
