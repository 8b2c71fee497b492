"""Transfer-network jobs: connected components and risk contagion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import graph
from uptake.operators.cohort import risk_blocked_actors
from uptake.sources import Sources


def transfer_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the network of successful transfers."""
    return graph.connected_components(graph.transfer_edges(Sources(spark, source_dir).pay_transactions))


def risk_contagion_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actors within three transfer hops of a risk-blocked user, with their distance."""
    src = Sources(spark, source_dir)
    seeds = risk_blocked_actors(src.risk_indicators).select("actor_id")
    return graph.hops_from_seeds(graph.transfer_edges(src.pay_transactions), seeds, 3)
