"""Approximate aggregates for dashboards.

Distinct counts use the Apache DataSketches HLL sketch (``hll_sketch_agg``):
it keeps exact hash coupons while a group is small and switches to a
HyperLogLog array as it grows, so small groups are (practically) exact and
large ones are within about 1% at ``lgConfigK`` 14. Quantiles use the
Greenwald-Khanna summary of ``percentile_approx``. Both are mergeable: each
task builds a small summary and only summaries are shuffled, so a group of any
size costs bounded memory and network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers, about 0.8%
# relative standard error once a group leaves the exact small-set mode.
HLL_LG_K = 14
# Quantile accuracy: rank error at most rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_daily_transactors(savings_legs: DataFrame) -> DataFrame:
    """Per day: estimated distinct users with savings legs, and the exact leg count."""
    return (
        savings_legs.where(F.col("actor_id").isNotNull())
        .groupBy("txn_date")
        .agg(_distinct_estimate("actor_id").alias("users"), F.count(F.lit(1)).alias("legs"))
    )


def approx_feature_reach(activity: DataFrame) -> DataFrame:
    """Per feature and month: estimated distinct users."""
    return activity.groupBy("feature_name", F.trunc("feature_activity_date", "month").alias("activity_month")).agg(
        _distinct_estimate("actor_id").alias("users")
    )


def approx_amount_quantiles(txns: DataFrame) -> DataFrame:
    """Per payment protocol: row count and approximate 50th, 90th and 99th percentile amounts."""
    q = F.percentile_approx(F.col("transaction_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        txns.where(F.col("transaction_status") == "SUCCESS")
        .groupBy("payment_protocol")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("payment_protocol", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
