"""Near copies of texts by improved consistent weighted sampling over TF-IDF shingles.

A text is the set of its five-word shingles, each weighted by how often it
occurs in the text and how rare it is in the corpus. Each hash function samples
one shingle and a quantised weight such that two texts draw the same sample
with a probability equal to their weighted Jaccard similarity (Ioffe, "Improved
Consistent Sampling, Weighted Minhash and L1 Sketching", ICDM 2010). Texts that
agree on all samples of a band meet in a bucket.

A bucket's texts are not paired with each other. They are compared with a pivot,
exactly, by weighted Jaccard similarity; the pivot then leaves. The pivot is the
text that meets most others over all buckets: an original meets each of its
copies more often than the copies meet one another. A bucket is done when the
rest belongs to one group already.

Texts built on one template meet in large buckets without being near copies of a
pivot. What `rounds` pivots leave is searched with a prefix filter: the rarest
shingles of a text come first, and two similar texts share one before the rest
weighs too little for the similarity. An equi-join on these finds all pairs that
can be similar, and they are compared like the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.arrays import BLOCK_BYTES, RangeHashes, blocks, lower, mix, portions, shingles, sizes, utf8, words
from uptake.operators.graph import connected_components
from uptake.sources.scratch import stored

#: Buckets in which document frequencies are counted. Rarer shingles than one text in some hundred share a bucket with others and count as equally rare, at any corpus size.
FREQUENCY_BITS = 18
BANDS, ROWS = 10, 3
#: Logarithm of the number of bits that tell which texts meet others. One text in thirty is taken for another at two million such texts.
MARK_BITS = 26
_HASH_BITS = 48
_RANDOM = np.random.default_rng(11)
_R = _RANDOM.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_RANDOM.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _RANDOM.random(1 << 16).astype(np.float32)
_SALTS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def _shingle_counts(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of occurrences of each distinct shingle, by text and hash. Letter case of A-Z is ignored."""
    data, offsets = utf8(column)
    data = lower(data)
    starts, ends, first = words(data, offsets)
    hashes, text = shingles(RangeHashes(data)(starts, ends), first, size)
    keys, counts = np.unique((text.astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS)), return_counts=True)
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & np.uint64((1 << _HASH_BITS) - 1), counts


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(_HASH_BITS - FREQUENCY_BITS)).astype(np.int64)


def rarity(texts: DataFrame, size: int = 5) -> np.ndarray:
    """Weight of the shingles in each frequency bucket, from 1 (in every text) to 2 (in one), counted over all texts.

    The weights stay within a factor of two: in a large group of near copies the
    shared shingles are common and the changed ones rare, and must not outweigh them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            for column in blocks(batch.column(0)):
                found += np.bincount(_bucket(_shingle_counts(column, size)[1]), minlength=len(found))
                total += len(column)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, held]), pa.array(np.r_[total, found[held]])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = (counts[k].to_numpy() for k in ("bucket", "n"))
    total = max(1, int(n[bucket < 0].sum()))
    found = np.ones(1 << FREQUENCY_BITS)
    found[bucket[bucket >= 0]] = n[bucket >= 0]
    return (1 + np.log1p(total / found) / np.log1p(total)).clip(1, 2).astype(np.float32)


def _samples(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, salt: np.uint64, first: np.ndarray) -> np.ndarray:
    """One consistent weighted sample of each text; `first` is where a text's shingles begin."""
    draw = (mix(hashes + salt) >> np.uint64(48)).astype(np.int64)
    r, beta = _R[draw], _BETA[draw]
    level = np.floor(np.log(weights) / r + beta)
    rank = _LOG_C[draw] - r * (level - beta + 1)
    least = np.minimum.reduceat(rank, first)
    at = np.flatnonzero(rank == np.repeat(least, np.diff(np.r_[first, len(rank)])))
    at = at[np.r_[True, text[at][1:] != text[at][:-1]]]
    return mix(hashes[at] * np.uint64(0x9E3779B97F4A7C15) + level[at].astype(np.int64).astype(np.uint64) + salt)


def bands(texts: DataFrame, weight: np.ndarray, size: int = 5) -> DataFrame:
    """(node, bands): the bucket of each text (node, text) in every band. Texts without words have none."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for column in blocks(batch.column(1)):
                text, hashes, counts = _shingle_counts(column, size)
                nodes = batch.column(0).slice(done, len(column))
                done += len(column)
                if not len(text):
                    continue
                first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
                weights = counts.astype(np.float32) * weight[_bucket(hashes)]
                keys = []
                for band in range(BANDS):
                    key = np.full(len(first), band, np.uint64)
                    for salt in _SALTS[band * ROWS : (band + 1) * ROWS]:
                        key = mix(key * np.uint64(31) + _samples(text, hashes, weights, salt, first))
                    keys.append(key.astype(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, BANDS * len(first) + 1, BANDS, dtype=np.int32)), pa.array(np.stack(keys, 1).ravel()))
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(text[first])), lists], ["node", "bands"])

    return texts.select("node", "text").mapInArrow(sample, "node bigint, bands array<bigint>")


def similar(pairs: DataFrame, weight: np.ndarray, least: float, size: int = 5) -> DataFrame:
    """(src, dst) of the pairs (src, dst, a, b) whose texts a and b have a weighted Jaccard similarity of at least `least`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(2), batch.column(3)
            for low, high in portions(np.cumsum(sizes(a) + sizes(b)), BLOCK_BYTES):
                sides, rows = [], high - low
                for column in (a.slice(low, rows), b.slice(low, rows)):
                    text, hashes, counts = _shingle_counts(column, size)
                    weights = counts * weight[_bucket(hashes)]
                    sides.append(((text.astype(np.uint64) << np.uint64(_HASH_BITS)) | hashes, text, weights))
                (x, text, first), (y, other, second) = sides
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                both = np.bincount(text[i], np.minimum(first[i], second[j]), rows)
                either = np.bincount(text, first, rows) + np.bincount(other, second, rows) - both
                found = pa.array(both >= least * np.maximum(either, 1e-9))
                yield batch.slice(low, rows).select([0, 1]).filter(found)

    return pairs.select("src", "dst", "a", "b").mapInArrow(compare, "src bigint, dst bigint")


def _weighed(texts: DataFrame, weight: np.ndarray, size: int) -> DataFrame:
    """(node, shingle, weight) of each distinct shingle of the texts (node, text)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for column in blocks(batch.column(1)):
                text, hashes, counts = _shingle_counts(column, size)
                nodes = batch.column(0).slice(done, len(column)).take(pa.array(text))
                done += len(column)
                yield pa.RecordBatch.from_arrays([nodes, pa.array(hashes.view(np.int64)), pa.array((counts * weight[_bucket(hashes)]).astype(np.float64))], ["node", "shingle", "weight"])

    return texts.select("node", "text").mapInArrow(weigh, "node bigint, shingle bigint, weight double")


def possible_pairs(texts: DataFrame, weight: np.ndarray, least: float, size: int = 5) -> DataFrame:
    """(src, dst): all pairs of the texts (node, text, group) from different groups that can have a similarity of at least `least`."""
    shingle = stored(_weighed(texts, weight, size))
    held = shingle.groupBy("shingle").agg(F.count("*").alias("held"))
    by_rarity = Window.partitionBy("node").orderBy("held", "shingle").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # rest: what the shingle and all more common ones weigh. The small number is for rounding.
    ranked = shingle.join(held, "shingle").select("node", "shingle", "held", F.sum("weight").over(by_rarity).alias("rest"), F.sum("weight").over(Window.partitionBy("node")).alias("total"))
    listed = stored(ranked.where((F.col("held") > 1) & (F.col("rest") >= least * F.col("total") - 1e-6)).join(texts.select("node", "group"), "node").select("shingle", "node", "group", "rest", "total"))
    # Similar texts share at least this part of what both weigh.
    part = least / (1 + least)
    groups = listed.groupBy("shingle", "group").agg(F.count("*").alias("n"), F.min("total").alias("smallest"))
    # Pairs within a shingle's largest group are never formed: one side is always from another group.
    largest = groups.groupBy("shingle").agg(F.max(F.struct("n", "group")).getField("group").alias("largest"), F.min("smallest").alias("smallest"), F.count("*").alias("groups")).where("groups > 1")
    able = stored(listed.join(largest, "shingle").where(F.col("rest") >= part * (F.col("total") + F.col("smallest")) - 1e-6).drop("smallest", "groups"))
    a, b = able.where("group != largest").alias("a"), able.alias("b")
    return (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") != F.col("b.group")) & (F.least("a.rest", "b.rest") >= part * (F.col("a.total") + F.col("b.total")) - 1e-6))
        .select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct()
    )


def marked(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts (node, text) of the given nodes, and few others, without a shuffle of all texts.

    Each node sets one of 2 ** MARK_BITS bits. They are broadcast in words, so that their size has a limit.
    """
    place = F.shiftrightunsigned(F.xxhash64("node"), 64 - MARK_BITS)
    word, bit = F.shiftrightunsigned(place, 6), place.bitwiseAND(63).cast("int")
    marks = nodes.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return texts.join(F.broadcast(marks), (word == F.col("word")) & (F.getbit("bits", bit) == 1), "left_semi")


def near_copy_links(texts: DataFrame, weight: np.ndarray, least: float, size: int = 5, rounds: int = 3) -> DataFrame:
    """(node, group): each distinct text (node, text) that is similar to another, with the smallest node of its group."""
    members = bands(texts, weight, size).select(F.explode("bands").alias("bucket"), "node").distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(members.join(shared, "bucket"))
    members = stored(met.drop("size").join(met.groupBy("node").agg(F.sum("size").alias("met")), "node"))
    wanted = stored(marked(texts, members).join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).select("node", "text"))
    spark = texts.sparkSession
    links = spark.createDataFrame([], "src bigint, dst bigint")

    def grouped() -> DataFrame:
        """The members, each with the smallest pivot that it is linked to, or itself."""
        pivots = links.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("group"))
        return members.join(pivots, "node", "left").select("bucket", "node", "met", F.coalesce("group", "node").alias("group"))

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(wanted.select(F.col("node").alias("dst"), F.col("text").alias("b")), "dst").join(wanted.select(F.col("node").alias("src"), F.col("text").alias("a")), "src")
        return stored(links.unionByName(similar(both, weight, least, size)))

    for _ in range(rounds):
        labelled = grouped()
        chosen = stored(
            labelled.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("met", "node", "group")).alias("pivot"))
            .where("low < high").select("bucket", F.col("pivot.node").alias("pivot"), F.col("pivot.group").alias("pivot_group"))
        )
        if chosen.isEmpty():
            break
        pairs = (
            labelled.join(chosen, "bucket").where("group != pivot_group")
            .select(F.col("pivot").alias("src"), F.col("node").alias("dst")).distinct()
        )
        links = compared(pairs)
        members = stored(members.join(chosen, "bucket").where("node != pivot").select("bucket", "node", "met"))
    else:
        # By now most of a large group hangs together, though by different pivots. Only what lies in several groups is searched.
        whole = stored(connected_components(links).select(F.col("actor_id").alias("node"), F.col("component_id").alias("group")))
        labelled = members.join(whole, "node", "left").select("bucket", "node", F.coalesce("group", "node").alias("group"))
        unfinished = labelled.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("bucket")
        left = stored(labelled.join(unfinished, "bucket").select("node", "group").distinct())
        if not left.isEmpty():
            links = compared(possible_pairs(wanted.join(left, "node"), weight, least, size))
    return connected_components(links).select(F.col("actor_id").alias("node"), F.col("component_id").alias("group"))


def near_copy_groups(docs: DataFrame, least: float = 0.8, size: int = 5) -> DataFrame:
    """(doc_id, group_id, kept) for each row of `docs` (doc_id, text): the smallest doc_id among its near copies, and whether it is that one.

    Equal texts are always in one group. A text of fewer than `size` words is one
    shingle. Null texts and texts without words belong to no group but their own.
    Rows that repeat an id are one document. Other columns are not read.
    """
    rows = docs.select("doc_id", "text", F.when(F.col("text").rlike(r"[^ \t-\r]"), F.xxhash64("text")).alias("node"))
    texts = rows.where("node is not null")
    groups = near_copy_links(texts, rarity(texts, size), least, size)
    smallest = texts.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = stored(smallest)
    named = stored(smallest.join(smallest.groupBy("group").agg(F.min("doc_id").alias("group_id")), "group").select("node", "group_id"))
    found = rows.select("doc_id", "node").join(named, "node", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))
