"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors are rotated so that the signs of their components make balanced 64-bit
codes that keep their angles (Gong and Lazebnik, "Iterative Quantization",
CVPR 2011). The codes are cut into four blocks. Each vector is listed under
every value of a block that differs from its own in at most one bit, so an
equi-join finds the pairs with a block that differs in at most two. Pairs with
near codes are reranked by the cosine of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.operators.graph import connected_components
from uptake.sources.scratch import stored

BITS, BLOCKS, BLOCK_BITS = 64, 4, 16
#: By which a block is changed to list a vector: in no bit, or in one.
FLIPS = [0, *(1 << k for k in range(BLOCK_BITS))]
#: Bits in which the codes of a pair may differ. A cosine of 0.93 is an angle of 22 degrees: 8 bits of 64 on average.
RADIUS = 20


def _matrix(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_rotation(vectors: DataFrame, sample: int = 10_000, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation from the `sample` vectors (node, embedding) with the smallest hash of node."""
    x = _matrix(vectors.orderBy(F.xxhash64("node"), "node").limit(sample).select("embedding").toArrow()["embedding"].combine_chunks())
    centre = x.mean(0)
    _, _, axes = np.linalg.svd(x - centre, full_matrices=False)
    projection = np.random.default_rng(5).standard_normal((x.shape[1], BITS))
    projection[:, : min(BITS, len(axes))] = axes[:BITS].T
    y = (x - centre) @ projection
    turn = np.linalg.qr(np.random.default_rng(6).standard_normal((BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(y.T @ np.where(y @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return centre, projection @ turn


def codes(vectors: Column, centre: np.ndarray, rotation: np.ndarray) -> Column:
    def code(column: pa.Array) -> pa.Array:
        bits = (_matrix(column) - centre) @ rotation >= 0
        return pa.array(np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel())

    code.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(code, "bigint")(vectors)


def _block(code: str, k: Column | int) -> Column:
    """Block `k` of a code."""
    return F.call_function("shiftrightunsigned", F.col(code), F.lit(BLOCK_BITS) * k).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _counts_here() -> Column:
    """Whether a pair (node, other) counts under the `value` of `block` where it has met.

    Near codes meet under up to 17 values of each block; one of them is enough. It
    is in the first block that differs in at most two bits. If this block is equal,
    the pair's hash says which flipped bit counts: a large group of near copies
    meets everywhere, and its pairs should not all come from one task.
    """
    apart = [F.bit_count(_block("code", k).bitwiseXOR(_block("other_code", k))) for k in range(BLOCKS)]
    first = F.coalesce(*[F.when(bits <= 2, F.lit(k)) for k, bits in enumerate(apart)])
    flip, other_flip = (_block(code, F.col("block")).bitwiseXOR(F.col("value")) for code in ("code", "other_code"))
    chosen = F.get(F.lit(FLIPS), F.pmod(F.xxhash64("node", "other"), F.lit(len(FLIPS))).cast("int"))
    return (F.col("block") == first) & ((flip < other_flip) | ((flip == other_flip) & (flip == chosen)))


def near_codes(coded: DataFrame) -> DataFrame:
    """(node, other) for each two rows of `coded` (label, node, code) with one label and near codes, once."""
    blocks = F.array(*[F.struct(F.lit(k).alias("block"), _block("code", k).alias("value")) for k in range(BLOCKS)])
    listed = coded.select("label", "node", "code", F.explode(blocks).alias("b")).select(
        "label", "node", "code", "b.block", F.explode(F.transform(F.lit(FLIPS), lambda f: f.bitwiseXOR(F.col("b.value")))).alias("value")
    )
    other = listed.select("label", "block", "value", F.col("node").alias("other"), F.col("code").alias("other_code"))
    near = F.bit_count(F.col("code").bitwiseXOR(F.col("other_code"))) <= RADIUS
    return listed.join(other, ["label", "block", "value"]).where((F.col("node") < F.col("other")) & near & _counts_here()).select("node", "other")


def _cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(np.einsum("ij,ij->i", _matrix(a), _matrix(b)))


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `vectors` (vec_id, embedding, label).

    Two vectors with one label are linked if their cosine is at least `least`.
    Equal vectors are compared as one. A null label, and a vector that is null,
    empty, zero or holds null or non-finite components, links with nothing. All
    vectors must have one length. Other columns are not read.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    usable = F.expr(
        "label is not null and embedding is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    valid = rows.where(F.coalesce(usable, F.lit(False)))
    nodes = stored(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if nodes.isEmpty():
        return alone
    coded = stored(nodes.withColumn("code", codes(F.col("embedding"), *fit_rotation(nodes))))
    pairs = near_codes(coded).distinct()
    cosine = F.arrow_udf(_cosine, "double")
    a = coded.select("node", F.col("embedding").alias("a"), F.col("copies").alias("copies_a"))
    b = coded.select(F.col("node").alias("other"), F.col("embedding").alias("b"), F.col("copies").alias("copies_b"))
    links = stored(pairs.join(a, "node").join(b, "other").where(cosine("a", "b") >= least).select("node", "other", "copies_a", "copies_b"))
    both = links.select("node", F.col("copies_b").alias("n")).unionByName(links.select(F.col("other").alias("node"), F.col("copies_a").alias("n")))
    groups = connected_components(links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    found = (
        coded.select("label", "embedding", "node", "copies")
        .join(both.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .join(groups.withColumnRenamed("actor_id", "node"), "node", "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    )
    linked = valid.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    rest = alone.join(rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id").distinct(), "vec_id", "left_semi")
    return linked.unionByName(rest)
