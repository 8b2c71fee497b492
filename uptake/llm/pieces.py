"""SentencePiece encoding and decoding of a corpus over a lattice of vocabulary pieces.

Every text is cut into words wherever no piece of the vocabulary holds the two
bytes beside the cut: no path could use a piece that reaches over it. For each word that a task has not met
yet, all substrings up to the longest piece are listed and equi-joined to the
piece table on their hash. The matches are the edges of the word's lattice,
grouped by where they end, and Spark's `aggregate` folds them into the path
with the best total score. The task then looks up each word of its texts. Words
are shared within a task and no row leaves it, so nothing is shuffled.

A character without a piece is spelled in byte pieces, and a literal U+2581
(which stands for the blank inside a vocabulary) is too: decoding gives back
every text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from uptake.llm.arrays import BLOCK_BYTES, RangeHashes, blocks, gather, portions, utf8

#: Scores worse than any piece of a real vocabulary, for bytes.
BYTE_SCORE = -1e6
#: Distinct words whose pieces a task remembers before it starts afresh.
REMEMBERED = 1_000_000
_BLANK = "▁"
_EDGE = pa.struct([("begin", pa.int32()), ("score", pa.float64()), ("piece", pa.int32())])
_LATTICES = "fresh boolean, ids array<bigint>, counts array<int>, words array<int>, lattices array<array<array<struct<begin:int,score:double,piece:int>>>>"
#: Position 0 has score 0. Each further position takes the best edge that ends there: the highest score, then the latest begin, then the highest piece.
_FOLD = """transform(lattices, word -> aggregate(
    word,
    array(named_struct('score', 0D, 'begin', -1, 'piece', -1)),
    (best, edges) -> array_append(best, array_max(transform(edges, e -> named_struct(
        'score', best[e.begin].score + e.score, 'begin', e.begin, 'piece', e.piece))))))"""


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores of pieces as logarithms of probabilities, which add up along a path.

    A vocabulary of merges scores each piece by its rank, in whole numbers from 0
    down. Ranks follow frequency, so the Zipf-Mandelbrot law gives a probability.
    """
    if (scores != np.round(scores)).any():
        return scores
    frequencies = 1 / (40 - scores)
    return np.log(frequencies / frequencies.sum())


@dataclass
class PieceTable:
    """A vocabulary as arrays: the hash, length, score and id of each piece, the bytes each id stands for, and which bytes follow each other in a piece."""

    hashes: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray
    text: np.ndarray
    ends: np.ndarray
    joined: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceTable:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        spelled, byte_ids, matched = [], np.zeros(256, np.int32), []
        for k in range(model.vocab_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                byte_ids[int(piece[3:5], 16)] = k
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                spelled.append(b"")
            else:
                spelled.append(piece.replace(_BLANK, " ").encode())
                if " " not in piece and _BLANK not in piece.lstrip(_BLANK):
                    matched.append(k)
        text = np.frombuffer(b"".join(spelled), np.uint8)
        ends = np.cumsum([0, *map(len, spelled)])
        ids = np.array(matched, np.int32)
        hashes = RangeHashes(text)(ends[ids], ends[ids + 1])
        order = np.argsort(hashes)
        ids = ids[order]
        scores = log_probabilities(np.array([model.get_score(int(k)) for k in ids]))
        joined = np.zeros((256, 256), bool)
        within = np.setdiff1d(gather(np.arange(len(text)), ends[ids], ends[ids + 1])[0], ends[ids])
        joined[text[within - 1], text[within]] = True
        return cls(hashes[order], ends[ids + 1] - ends[ids], scores, ids, byte_ids, text, ends, joined)


def _cut(table: PieceTable, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at a text's start, and at each character that no piece joins to the one before."""
    begin = np.r_[True, ~table.joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)]
    begin[offsets[:-1]] = True
    return np.flatnonzero(begin)


def _lattices(table: PieceTable, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """For each word, for each of its positions after the first, the pieces that end there.

    Positions are character boundaries, and bytes within a character that no piece covers.
    """
    text, lengths = gather(data, starts, ends)
    first = np.r_[0, np.cumsum(lengths)]
    stop = np.repeat(first[1:], lengths)
    hashes, here = RangeHashes(text), np.arange(len(text))
    seen = np.zeros(1 << 20, bool)
    seen[(table.hashes & np.uint64(len(seen) - 1)).astype(np.int64)] = True
    begins, finishes, pieces = [], [], []
    for length in np.unique(table.lengths):
        at = here[here + length <= stop]
        found = hashes(at, at + length)
        may = seen[(found & np.uint64(len(seen) - 1)).astype(np.int64)]
        at, found = at[may], found[may]
        place = np.minimum(np.searchsorted(table.hashes, found), len(table.hashes) - 1)
        equal = (table.hashes[place] == found) & (table.lengths[place] == length)
        begins.append(at[equal])
        finishes.append(at[equal] + length)
        pieces.append(place[equal])
    begin, finish, piece = map(np.concatenate, (begins, finishes, pieces))
    # Characters without a piece of their own are spelled in bytes.
    lead = (text & 0xC0) != 0x80
    character = np.cumsum(lead) - 1
    size = np.bincount(character)
    alone = np.zeros(len(size), bool)
    alone[character[begin[finish - begin == size[character[begin]]]]] = True
    spelled = np.flatnonzero(~alone[character])
    begin, finish = np.r_[begin, spelled], np.r_[finish, spelled + 1]
    score = np.r_[table.scores[piece], np.full(len(spelled), BYTE_SCORE)]
    ids = np.r_[table.ids[piece], table.byte_ids[text[spelled]]]
    # Number the positions that some path can reach, afresh in each word.
    reached = np.zeros(len(text) + 1, bool)
    reached[:-1] = lead | ~alone[character]
    reached[first] = True
    number = np.cumsum(reached) - 1
    word = np.repeat(np.arange(len(lengths)), lengths)[begin]
    order = np.argsort(finish, kind="stable")
    begin, finish, score, ids, word = (x[order] for x in (begin, finish, score, ids, word))
    edges = pa.StructArray.from_arrays(
        [pa.array((number[begin] - number[first[word]]).astype(np.int32)), pa.array(score), pa.array(ids.astype(np.int32))], fields=list(_EDGE)
    )
    by_position = np.searchsorted(number[finish], np.arange(1, number[-1] + 2)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(number[first].astype(np.int32)), pa.ListArray.from_arrays(pa.array(by_position), edges))


def _whole(values: pa.Array | np.ndarray) -> pa.Array:
    """One list that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def _list_lattices(table: PieceTable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, numbers, used = np.zeros(0, np.uint64), np.zeros(0, np.int32), 0
    for batch in batches:
        done = 0
        for column in blocks(batch.column(1), BLOCK_BYTES):
            data, offsets = utf8(column)
            # Each text begins with a blank, as in the vocabulary.
            data = np.insert(data, offsets[:-1], 32)
            offsets = offsets + np.arange(len(offsets))
            starts = _cut(table, data, offsets)
            ends = np.r_[starts[1:], len(data)]
            hashes, at, back = np.unique(RangeHashes(data)(starts, ends), return_index=True, return_inverse=True)
            fresh = used + len(hashes) > REMEMBERED
            if fresh:
                known, numbers, used = known[:0], numbers[:0], 0
            slot = np.searchsorted(known, hashes)
            place = np.minimum(slot, max(len(known) - 1, 0))
            new = known[place] != hashes if len(known) else np.ones(len(hashes), bool)
            number = np.zeros(len(hashes), np.int32)
            number[~new] = numbers[place[~new]] if len(known) else 0
            number[new] = used + np.arange(new.sum())
            used += int(new.sum())
            known, numbers = np.insert(known, slot[new], hashes[new]), np.insert(numbers, slot[new], number[new])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([fresh]),
                    _whole(batch.column(0).slice(done, len(column))),
                    _whole(np.diff(np.searchsorted(starts, offsets)).astype(np.int32)),
                    _whole(number[back]),
                    _whole(_lattices(table, data, starts[at[new]], ends[at[new]])),
                ],
                ["fresh", "ids", "counts", "words", "lattices"],
            )
            done += len(column)


def _trace(paths: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of each word in reading order, one word after the other, and how many each has."""
    first = paths.offsets.to_numpy().astype(np.int64)
    steps = paths.values
    begin, piece = (steps.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("begin", "piece"))
    origin = first[:-1]
    word, at = np.arange(len(origin)), first[1:] - 1
    words, places, pieces = [], [], []
    while True:
        open_ = at > origin[word]
        word, at = word[open_], at[open_]
        if not len(word):
            break
        words.append(word)
        places.append(at)
        pieces.append(piece[at])
        at = origin[word] + begin[at]
    if not words:
        return np.zeros(0, np.int32), np.zeros(len(origin), np.int64)
    word, place, chosen = map(np.concatenate, (words, places, pieces))
    return chosen[np.argsort(place)].astype(np.int32), np.bincount(word, minlength=len(origin))


def _look_up(batches: Iterator[pa.RecordBatch], table: PieceTable | None = None) -> Iterator[pa.RecordBatch]:
    """Pieces of each text, and with a piece table the text that they stand for."""
    pieces, ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
    for batch in batches:
        for row in range(len(batch)):
            fresh, ids, counts, words, paths = (column.slice(row, 1) for column in batch.columns)
            if fresh[0].as_py():
                pieces, ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
            more, sizes = _trace(paths.flatten())
            pieces, ends = np.r_[pieces, more], np.r_[ends, ends[-1] + np.cumsum(sizes)]
            word = words.flatten().to_numpy()
            chosen, lengths = gather(pieces, ends[word], ends[word + 1])
            upto = np.r_[0, np.cumsum(counts.flatten().to_numpy())]
            offsets = np.r_[0, np.cumsum(lengths)][upto].astype(np.int32)
            encoded = pa.RecordBatch.from_arrays([ids.flatten(), pa.ListArray.from_arrays(pa.array(offsets), pa.array(chosen.astype(np.int32)))], ["doc_id", "pieces"])
            yield from _decode([encoded], table) if table else [encoded]


def _decode(batches: Iterator[pa.RecordBatch], table: PieceTable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = batch.column(1)
        flat, ends = pieces.flatten().to_numpy(zero_copy_only=False), np.cumsum(pieces.value_lengths().fill_null(0).to_numpy())
        for low, high in portions(ends, 1 << 18):
            before = ends[low - 1] if low else 0
            ids = flat[before : ends[high - 1]]
            data, lengths = gather(table.text, table.ends[ids], table.ends[ids + 1])
            places = np.r_[0, np.cumsum(lengths)][np.r_[0, ends[low:high] - before]]
            # The blank that encoding put before each text goes.
            filled = places[:-1] < places[1:]
            keep = np.ones(len(data), bool)
            keep[places[:-1][filled]] = False
            offsets = places - np.r_[0, np.cumsum(filled)]
            texts = pa.StringArray.from_buffers(high - low, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[keep].astype(np.uint8)))
            own = pieces.slice(low, high - low)
            texts = pc.if_else(own.is_null(), pa.scalar(None, pa.string()), texts)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), own, texts], ["doc_id", "pieces", "text"])


def encode_pieces(docs: DataFrame, table: PieceTable, decoded: bool = False) -> DataFrame:
    """(doc_id, pieces) for each row of `docs` (doc_id, text): the piece ids with the best total score.

    With `decoded`, a column text holds what the ids stand for; the same task
    decodes them. An empty text is a single blank; a null text reads as empty.
    Repeated rows are encoded alike. Other columns of `docs` are not read.
    """
    lattices = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(lambda batches: _list_lattices(table, batches), _LATTICES)
    paths = lattices.selectExpr("fresh", "ids", "counts", "words", f"{_FOLD} as paths")
    if decoded:
        return paths.mapInArrow(lambda batches: _look_up(batches, table), "doc_id bigint, pieces array<int>, text string")
    return paths.mapInArrow(_look_up, "doc_id bigint, pieces array<int>")


def decode_pieces(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """(doc_id, pieces, text): the text that the ids of each row stand for; null ids give a null text."""
    return encoded.select("doc_id", "pieces").mapInArrow(lambda batches: _decode(batches, table), "doc_id bigint, pieces array<int>, text string")


def vocabulary_path(folder: str | None = None) -> str:
    """The SentencePiece vocabulary in a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
