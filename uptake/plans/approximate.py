"""Approximate dashboard jobs (sketch-based distinct counts and quantiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import sketches as sk
from uptake.plans.analysis import Analysis
from uptake.sources import Sources


def approx_daily_transactors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users with savings legs per day, with exact leg counts."""
    return sk.approx_daily_transactors(Analysis(spark, source_dir).savings_legs)


def approx_feature_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cohort users per feature and month."""
    return sk.approx_feature_reach(Analysis(spark, source_dir).label_activity)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful amounts per protocol."""
    return sk.approx_amount_quantiles(Sources(spark, source_dir).pay_transactions)
