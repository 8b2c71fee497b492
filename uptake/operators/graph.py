"""The transfer network: actors as nodes, successful transfers as undirected edges.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few joins and aggregations over the edge list, the number of
rounds grows with the logarithm of the component size (not its diameter), and
a high-degree node (a merchant or a collections account) only ever contributes
one aggregated row per key before its join. Each round's edges are written to
the session's shared storage folder so lineage stays short and a lost executor
does not replay earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.sources.scratch import stored


def transfer_edges(txns: DataFrame) -> DataFrame:
    """Distinct undirected edges (src < dst) between the two parties of successful rows."""
    a, b = F.col("actor_from_id"), F.col("actor_to_id")
    return (
        txns.where((F.col("transaction_status") == "SUCCESS") & a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def _normalise(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # Every neighbour larger than u is linked to the smallest node of u's
    # closed neighbourhood.
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalise(d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    # u and its smaller neighbours are linked to the smallest of them.
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _normalise(linked.unionByName(m.select(F.col("u").alias("x"), F.col("m").alias("y"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that does not depend on their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(actor_id, component_id): every node with the smallest node of its component.

    The rounds end when one leaves the edges as they were: only a forest of stars
    is left alone.
    """
    edges = stored(edges)
    current, before = edges, _fingerprint(edges)
    for _ in range(max_rounds):
        current = stored(_small_star(_large_star(current)))
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # In a star every node but the centre has one edge, to the centre.
    return current.select(F.col("dst").alias("actor_id"), F.col("src").alias("component_id")).unionByName(
        current.select(F.col("src").alias("actor_id"), F.col("src").alias("component_id")).distinct()
    )


def hops_from_seeds(edges: DataFrame, seeds: DataFrame, max_hops: int = 3) -> DataFrame:
    """(actor_id, hops): non-seed nodes within `max_hops` edges of a seed, with the shortest distance.

    A breadth-first search: each level joins the frontier with the edge list
    and removes nodes already reached; the edges and every level are written once.
    """
    d = _both_ways(stored(edges))
    seen = stored(seeds.select(F.col("actor_id").alias("node")).distinct().withColumn("hops", F.lit(0)))
    frontier = seen.select("node")
    for h in range(1, max_hops + 1):
        reached = (
            frontier.join(d, frontier["node"] == d["u"])
            .select(F.col("v").alias("node"))
            .distinct()
            .join(seen.select("node"), "node", "left_anti")
        )
        level = stored(reached.withColumn("hops", F.lit(h)))
        seen = seen.unionByName(level)
        frontier = level.select("node")
    return seen.where(F.col("hops") > 0).select(F.col("node").alias("actor_id"), F.col("hops").cast("int").alias("hops"))
