"""Benchmark items that stand in documents, exactly or slightly changed, found with SimHash windows.

1. Only windows that share a five-word shingle with some item can resemble one.
   Each such place gives a window of the item's size, laid so that the shared
   shingle stands where the item has it.
2. Each window and each item gets a 64-bit SimHash of its shingles.
3. The fingerprints are cut into four blocks of 16 bits. If two differ in at most
   19 bits, some block differs in at most 4. Each item is listed under every such
   value of each block, so an equi-join finds all fingerprints within the radius.
   The length that a window was laid for is part of the key, so a window only
   meets items of that length. At a similarity of 0.8, fingerprints differ in about
   10 bits; around one pair in a thousand differs in more than 19.
4. Candidates are compared exactly, by the weighted Jaccard similarity of their
   shingles; a shingle weighs as much as it occurs often.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.sources.scratch import stored

BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 4
RADIUS = BLOCKS * BLOCK_RADIUS + BLOCKS - 1


def _shingles(text: Column, size: int) -> Column:
    """Hash of every run of `size` words of a text, in order; no entry if it has fewer. Letter case is ignored."""
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")
    word = lambda all_words, at, k: F.get(all_words, at + k)
    # Inside a struct the words are split once, not once for each shingle.
    held = F.transform(F.array(words), lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda at: F.xxhash64(*[word(w, at, k) for k in range(size)])))
    enough = F.size(words) >= size
    return F.when(enough, F.get(held, 0)).otherwise(F.array().cast("array<bigint>"))


def _simhash(shingles: Column) -> Column:
    """Each bit is set if it is set in most of the shingles' hashes."""
    votes = lambda bit: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda bits, bit: F.when(2 * votes(bit) > F.size(shingles), bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(bits),
    )


def _blocks(fingerprint: Column) -> Column:
    """(block, value) of each block of a fingerprint."""
    mask = (1 << BLOCK_BITS) - 1
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND(F.lit(mask)).alias("value")) for k in range(BLOCKS)])


def _numbered(shingles: Column) -> Column:
    """Each shingle with the number of its occurrence, so that repeated ones count as often as they occur."""
    return F.transform(shingles, lambda h, at: F.struct(h.alias("h"), F.size(F.filter(F.slice(shingles, 1, at + 1), lambda x: x == h)).alias("nth")))


def _near_places(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Where texts (doc_id, all) have a shingle of an item, with the shingles around it.

    A text is counted off in stretches of the item's length. `around` has the
    stretch with the shared shingle and its neighbours, from shingle `begin` on:
    all that a window with this shingle can cover. So no text is needed again, and
    those that share nothing are never shuffled.
    """
    # Not the inner form: the planner would then filter by the size of `all`, and so compute it twice.
    places = texts.where(F.col("doc_id").isNotNull()).select("doc_id", "all", F.posexplode_outer("all").alias("at", "shingle"))
    # The items are few however many the documents are.
    places = places.join(F.broadcast(known), "shingle").withColumn("stretch", F.expr("at div length"))
    places = places.withColumn("begin", F.greatest((F.col("stretch") - 1) * F.col("length"), F.lit(0)).cast("int"))
    return places.select(
        "doc_id", "length", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "stretch", "begin",
        F.slice("all", F.col("begin") + 1, 3 * F.col("length")).alias("around"),
    ).distinct()


def benchmark_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, size: int = 5) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): items (item_id, text) that a document (doc_id, text) holds.

    One row for each document and item with a window of the item's length whose
    weighted Jaccard similarity is at least `least`: the best similarity, and
    where the first such window starts. Rows that repeat an id count as one
    document. Null and empty texts match nothing, and neither do items of fewer
    than `size` words. Other columns are not read.
    """
    item = items.select("item_id", _shingles(F.col("text"), size).alias("item_shingles")).where(F.size("item_shingles") > 0)
    known = item.select(F.size("item_shingles").alias("length"), F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    near_places = stored(_near_places(docs.select("doc_id", _shingles(F.col("text"), size).alias("all")), known))
    # A window that begins in one stretch shares its shingle with the item in this stretch or the next.
    first = F.expr("start div length")
    starts = near_places.select("doc_id", "length", "start", F.explode(F.array(first, first + 1)).alias("stretch")).distinct()
    windows = starts.join(near_places.select("doc_id", "length", "stretch", "begin", "around").distinct(), ["doc_id", "length", "stretch"]).select(
        "doc_id", "start", "length", F.slice("around", F.col("start") - F.col("begin") + 1, F.col("length")).alias("shingles")
    )
    # A passage that many documents share is fingerprinted and compared once.
    windows = windows.withColumn("passage", F.xxhash64("length", "shingles"))
    passages = windows.groupBy("passage").agg(F.first("length").alias("length"), F.first("shingles").alias("shingles")).withColumn("fingerprint", _simhash(F.col("shingles")))
    flips = F.lit([flip for flip in range(1 << BLOCK_BITS) if flip.bit_count() <= BLOCK_RADIUS])
    printed = item.withColumn("item_fingerprint", _simhash(F.col("item_shingles")))
    listed = (
        printed.select("item_id", F.size("item_shingles").alias("length"), "item_fingerprint", F.explode(_blocks(F.col("item_fingerprint"))).alias("b"))
        .select("item_id", "length", "item_fingerprint", "b.block", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("b.value")))).alias("value"))
    )
    near = (
        passages.select("passage", "length", "fingerprint", F.explode(_blocks(F.col("fingerprint"))).alias("b")).select("passage", "length", "fingerprint", "b.block", "b.value")
        # The list grows with the benchmark by ten thousand rows an item, which the planner can't foresee: never broadcast it.
        .join(listed.hint("merge"), ["length", "block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
        .select("passage", "item_id").distinct()
    )
    compared = near.join(passages.select("passage", _numbered(F.col("shingles")).alias("a")), "passage").join(item.select("item_id", _numbered(F.col("item_shingles")).alias("b")), "item_id")
    both = F.size(F.array_intersect("a", "b"))
    alike = compared.select("passage", "item_id", (both / (F.size("a") + F.size("b") - both)).alias("similarity")).where(F.col("similarity") >= least)
    found = windows.select("doc_id", "start", "passage").join(alike, "passage")
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.min("start").cast("long").alias("first_word"))
