"""Hard negatives for contrastive training: rows of other labels that score close below an anchor's own best matches.

Scores are inner products of vectors rounded down to whole numbers. Every row
stores its angles to a few reference directions. By the triangle inequality, the
angles of an anchor and of a window of rows to a direction bound the angle
between them; the cosines of these bounds times the norms bound the scores. Only
windows whose bounds overlap the scores that an anchor still looks for are scored.

The windows are dealt over lanes of a bounded size. A task holds the windows of one
lane, while the anchors pass by in blocks; each anchor keeps its best matches within
the lane. There are as few lanes as this memory allows, since each gives its own matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.sources.scratch import stored

WINDOW = 512
#: Bytes of vectors that a lane holds.
LANE_BYTES = 32 << 20
ANY = 1 << 62
#: Room for rounding in stored angles, which are single-precision.
SLACK = 1e-5
#: Vectors up to this norm, after scaling, have inner products that doubles hold exactly.
LONGEST = 2.0**25
#: Inner products below this are exact in single precision.
SINGLE = 2.0**24
_ROW = "vec_id bigint, label int, vector binary, norm double, angles array<float>, near int, angle float"
_WINDOW = "ids array<bigint>, labels array<int>, vectors binary, norms array<double>, nearest array<float>, farthest array<float>"
_BLOCK = "ids array<bigint>, labels array<int>, vectors binary, norm array<double>, angles array<array<float>>, low array<array<bigint>>, high array<array<bigint>>"
_MATCH = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def fit_directions(vectors: DataFrame, count: int = 16, sample: int = 10_000, rounds: int = 10) -> np.ndarray:
    """Unit vectors in the middle of groups of the `sample` rows with the smallest hash of vec_id (spherical k-means)."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"].to_pylist()
    size = max(map(len, chosen), default=1)
    x = np.array([row + [0.0] * (size - len(row)) for row in chosen], np.float64).reshape(len(chosen), size)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    centres = np.random.default_rng(3).standard_normal((count, size))
    centres[: min(count, len(x))] = x[:count]
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.stack([x[nearest == k].sum(0) for k in range(count)])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _measured(batches: Iterator[pa.RecordBatch], directions: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Rows of (vec_id, label, embedding) with rounded vectors and their angles; `near` is the direction with the least one."""
    for batch in batches:
        lengths = np.diff(batch.column(2).offsets.to_numpy())
        for size in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == size))
            x = np.floor(scale * rows.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size))
            norm = np.linalg.norm(x, axis=1)
            rows, x, norm = rows.filter(pa.array(norm <= LONGEST)), x[norm <= LONGEST], norm[norm <= LONGEST]
            shared = min(size, directions.shape[1])
            cosine = x[:, :shared] @ directions[:, :shared].T / np.maximum(norm, 1)[:, None]
            angles = np.arccos(np.clip(cosine, -1, 1)).astype(np.float32)
            near = angles.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0), rows.column(1), pa.array([row.tobytes() for row in x.astype(np.int32)], pa.binary()), pa.array(norm),
                    _lists(angles), pa.array(near.astype(np.int32)), pa.array(angles[np.arange(len(x)), near]),
                ],
                ["vec_id", "label", "vector", "norm", "angles", "near", "angle"],
            )


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bytes]]:
    """Up to `WINDOW` neighbouring rows with vectors of one length, in the order of their ids, and all their vectors."""
    for batch in batches:
        for low in range(0, batch.num_rows, WINDOW):
            part = pa.Table.from_batches([batch.slice(low, WINDOW)]).sort_by("vec_id")
            lengths = pc.binary_length(part["vector"])
            for size in pc.unique(lengths):
                same = part.filter(pc.equal(lengths, size))
                yield same, b"".join(same["vector"].to_pylist())


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part, with the ranges of its norms and angles."""
    for part, vectors in _parts(batches):
        norms, angles = part["norm"].to_numpy(), np.array(part["angles"].to_pylist(), np.float32)
        ranges = [[norms.min(), norms.max()]], [angles.min(0)], [angles.max(0)]
        columns = [[part["vec_id"].to_pylist()], [part["label"].to_pylist()], [vectors], *ranges]
        types = pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float32()), pa.list_(pa.float32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["ids", "labels", "vectors", "norms", "nearest", "farthest"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part, with all columns as lists."""
    for part, vectors in _parts(batches):
        columns = [pa.array([vectors], pa.binary()) if name == "vector" else pa.array([part[name].to_pylist()], pa.list_(part.schema.field(name).type)) for name in part.column_names]
        yield pa.RecordBatch.from_arrays(columns, ["ids", "labels", "vectors", "norm", "angles", "low", "high"])


def windows(rows: DataFrame) -> DataFrame:
    """Rows that point in similar directions, packed together. A hot direction, or one vector many times over, is split by vec_id.

    They are stored one by one and packed when read: Parquet files are read in batches of thousands of rows, whatever the size of each.
    """
    near = rows.repartitionByRange("near", "angle", "vec_id").sortWithinPartitions("near", "angle", "vec_id")
    return stored(near.select("vec_id", "label", "vector", "norm", "angles")).mapInArrow(_packed, _WINDOW)


def score_bounds(norm: np.ndarray, angles: np.ndarray, norms: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each vector (norm, angles) with any row of a window."""
    least = np.maximum(np.maximum(nearest - angles, angles - farthest).max(1) - SLACK, 0)
    most = np.minimum(np.minimum(angles + farthest, 2 * np.pi - angles - nearest).min(1) + SLACK, np.pi)
    low, high = np.cos(most), np.cos(least)
    reach = lambda cosine, longer: norm * cosine * np.where(longer, norms[1], norms[0])
    return reach(low, low < 0) - 1, reach(high, high > 0) + 1


class _Rows:
    """A window of rows."""

    def __init__(self, row: dict):
        self.ids, self.labels = np.array(row["ids"], np.int64), np.array(row["labels"])
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(self.ids), -1)
        self.norms, self.nearest, self.farthest = (np.array(row[name], np.float64) for name in ("norms", "nearest", "farthest"))


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the `keep` best of each group, highest score and then smallest id first, and their ranks from 0."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    rank = np.arange(len(group)) - np.repeat(start, np.diff(np.r_[start, len(group)]))
    return order[rank < keep], rank[rank < keep]


class _Anchors:
    """A block of anchors, and the best matches found so far for each score range they ask for."""

    def __init__(self, row: dict, same: bool, keep: int):
        self.ids, self.labels = np.array(row["ids"], np.int64), np.array(row["labels"])
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(self.ids), -1)
        self.norm, self.angles = np.array(row["norm"]), np.array(row["angles"], np.float64)
        self.low, self.high = np.array(row["low"], np.int64), np.array(row["high"], np.int64)
        self.same, self.keep = same, keep
        self.score = np.full((*self.low.shape, keep), -ANY)
        self.found = np.full(self.score.shape, ANY)

    def search(self, windows: list[_Rows]) -> None:
        """Score all windows that the anchors' ranges can reach, the most promising ones first."""
        bounds = [(*score_bounds(self.norm, self.angles, w.norms, w.nearest, w.farthest), w) for w in windows if w.vectors.shape[1] == self.vectors.shape[1]]
        for low, high, rows in sorted(bounds, key=lambda b: -b[1].max()):
            wanted = np.maximum(self.low, self.score[:, :, -1])
            at = np.flatnonzero(((low[:, None] <= self.high) & (high[:, None] >= wanted)).any(1))
            if len(at):
                self._compare(at, rows)

    def _compare(self, at: np.ndarray, rows: _Rows) -> None:
        kind = np.float32 if self.norm[at].max() * rows.norms[1] < SINGLE else np.float64
        scores = self.vectors[at].astype(kind) @ rows.vectors.T.astype(kind)
        # Only scores that can still enter some range's matches are looked at one by one.
        wanted = np.where(self.low[at] <= self.high[at], np.maximum(self.low[at], self.score[at, :, -1]), ANY).min(1)
        i, j = np.nonzero(scores >= wanted.astype(kind)[:, None])
        fits = ((self.labels[at[i]] == rows.labels[j]) == self.same) & (self.ids[at[i]] != rows.ids[j])
        i, j = i[fits], j[fits]
        score, ids, anchor = scores[i, j].astype(np.int64), rows.ids[j], at[i]
        for slot in range(self.low.shape[1]):
            last = self.score[anchor, slot, -1]
            better = (score > last) | ((score == last) & (ids < self.found[anchor, slot, -1]))
            inside = np.flatnonzero(better & (score >= self.low[anchor, slot]) & (score <= self.high[anchor, slot]))
            if not len(inside):
                continue
            best, rank = _first(anchor[inside], score[inside], ids[inside], self.keep)
            best = inside[best]
            changed, place = np.unique(anchor[best], return_inverse=True)
            new_score, new_found = np.full((len(changed), self.keep), -ANY), np.full((len(changed), self.keep), ANY)
            new_score[place, rank], new_found[place, rank] = score[best], ids[best]
            both, found = np.c_[self.score[changed, slot], new_score], np.c_[self.found[changed, slot], new_found]
            order = np.lexsort((found, -both), axis=1)[:, : self.keep]
            self.score[changed, slot], self.found[changed, slot] = np.take_along_axis(both, order, 1), np.take_along_axis(found, order, 1)

    def matches(self) -> pa.RecordBatch:
        anchor, slot, k = np.nonzero(self.score > -ANY)
        columns = [self.ids[anchor], slot.astype(np.int32), self.found[anchor, slot, k], self.score[anchor, slot, k]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "vec_id", "score"])


def best_matches(anchors: DataFrame, rows: DataFrame, same: bool, keep: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score): for each anchor and score range, at least the `keep` best rows within the range.

    `anchors` has the columns of measured rows, and `low` and `high` with the ends
    of each range; `rows` has windows. `same` chooses rows of the anchor's label,
    else those of others.
    """
    lanes = 1 + (rows.agg(F.sum(F.octet_length("vectors"))).first()[0] or 0) // LANE_BYTES
    # Blocks of anchors that point in similar directions reach the same windows.
    near = anchors.repartitionByRange("near", "angle", "vec_id").sortWithinPartitions("near", "angle", "vec_id")
    blocks = near.select("vec_id", "label", "vector", "norm", "angles", "low", "high").mapInArrow(_blocks, _BLOCK)
    asking = blocks.select("*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    dealt = rows.withColumns({"asks": F.lit(False), "lane": F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")})
    # A lane's windows come first, then all anchors.
    lane = dealt.unionByName(asking, allowMissingColumns=True).repartitionById(lanes, "lane").sortWithinPartitions("lane", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                if row["lane"] != current:
                    held, current = [], row["lane"]
                if row["asks"]:
                    block = _Anchors(row, same, keep)
                    block.search(held)
                    yield block.matches()
                else:
                    held.append(_Rows(row))

    return lane.mapInArrow(search, _MATCH)


def _ranked(matches: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, anchors: str = "vec_id % 100 = 0", positives: int = 5, negatives: int = 10,
    least: int = 30, most: int = 90, scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of `vectors` (vec_id, embedding, label).

    Rows that the condition `anchors` selects are compared with all rows. An
    anchor's positives are the `positives` rows of its label with the highest
    scores; for each, the `negatives` best rows of other labels follow whose score
    is `least` to `most` percent of the positive's. Ties go to the smaller vec_id.

    A score is the inner product of the vectors times `scale`, rounded down. Rows
    take no part if the id or label is null, or the vector is null, empty, or holds
    null or non-finite components, or is longer than 2^25 after scaling. Vectors of
    different lengths are never compared. Of rows that repeat a vec_id, the one with
    the smallest label, then vector, counts. Other columns are not read.
    """
    usable = (
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    valid = vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("int").alias("label"), "embedding")).alias("row"))
    valid = stored(valid.select("vec_id", "row.label", "row.embedding"))
    directions = fit_directions(valid)
    rows = stored(valid.mapInArrow(lambda batches: _measured(batches, directions, scale), _ROW))
    packed, chosen = windows(rows), rows.where(anchors)
    whole = chosen.withColumns({"low": F.array(F.lit(-ANY)), "high": F.array(F.lit(ANY))})
    positive = stored(_ranked(best_matches(whole, packed, True, positives), positives).where("score >= 0"))
    ranges = positive.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("p"))
    asked = chosen.join(ranges, "vec_id").selectExpr(
        "*", f"transform(sequence(0, {positives - 1}), k -> coalesce((get(p, k).score * {least} + 99) div 100, 1)) as low",
        f"transform(sequence(0, {positives - 1}), k -> coalesce(get(p, k).score * {most} div 100, 0)) as high",
    )
    negative = _ranked(best_matches(asked, packed, False, negatives), negatives)
    named = positive.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negative.join(named, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
