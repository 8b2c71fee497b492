"""One training table for models of users' behaviour: what was known at the start of each month, and what came next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.operators.cohort import restrict_to_cohort

DAYS = 90


def _next_month(day) -> Column:
    """The first day of a month that lies after `day`."""
    return F.add_months(F.trunc(day, "month"), 1)


def actor_monthly_snapshots(legs: DataFrame, adoptions: DataFrame, cohort: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cohort user and month start after they joined, as long as the following 90 days lie in the period.

    `legs` are savings legs, `adoptions` the first uses. A day's totals are added to
    the few month starts within 90 days of it, so the work grows with the days and no
    user's history is joined with itself. What holds for good (the latest day with a
    transaction, the features used) is added once and carried forward.
    """
    daily = restrict_to_cohort(
        legs.where("actor_id is not null and txn_date is not null").select("actor_id", "txn_date", "transaction_id", "transaction_amount").distinct()
        .groupBy("actor_id", "txn_date").agg(F.countDistinct("transaction_id").alias("n"), F.sum("transaction_amount").alias("amount")),
        cohort,
    )
    day, start = F.col("txn_date"), F.col("snapshot_date")
    near = daily.select("*", F.explode(F.sequence(_next_month(F.date_sub(day, DAYS)), F.trunc(F.date_add(day, DAYS), "month"), F.expr("interval 1 month"))).alias("snapshot_date"))
    ago = F.date_diff(start, day)
    known = near.select(
        "actor_id", "snapshot_date", F.when(ago.between(1, 30), F.col("n")).alias("txns_30d"), F.when(ago.between(1, DAYS), F.col("n")).alias("txns_90d"),
        F.when(ago.between(1, DAYS), F.col("amount")).alias("amount_90d"), F.when(ago <= 0, F.col("n")).alias("txns_next_90d"),
        F.when((start == _next_month(day)) & (F.col("n") > 0), day).alias("last_day"),
    )
    first = F.add_months(F.lit(cfg.start), 1)
    features = adoptions.where("feature_name is not null").select(
        "actor_id", F.greatest(_next_month("feature_first_activity_date"), first).alias("snapshot_date"), F.lit(1).alias("features")
    )
    sums = known.unionByName(features, allowMissingColumns=True).groupBy("actor_id", "snapshot_date").agg(
        *[F.sum(c).alias(c) for c in ("txns_30d", "txns_90d", "amount_90d", "txns_next_90d", "features")], F.max("last_day").alias("last_day")
    )
    last = F.trunc(F.date_sub(F.lit(cfg.end), DAYS - 1), "month")
    users = cohort.groupBy("actor_id").agg(F.min("onb_date").alias("onb_date")).select("*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("snapshot_date"))
    so_far = Window.partitionBy("actor_id").orderBy("snapshot_date")
    rows = users.join(sums, ["actor_id", "snapshot_date"], "left").withColumns({
        "last_day": F.max("last_day").over(so_far), "features_used": F.coalesce(F.sum("features").over(so_far), F.lit(0)),
    })

    def count(column: str):
        return F.coalesce(column, F.lit(0)).cast("long").alias(column)

    return rows.where("snapshot_date > onb_date").select(
        "actor_id", "snapshot_date", F.date_diff("snapshot_date", "onb_date").alias("days_since_onboarding"), count("txns_30d"), count("txns_90d"),
        F.coalesce("amount_90d", F.lit(0)).cast("decimal(38,2)").alias("amount_90d"), F.date_diff("snapshot_date", "last_day").alias("days_since_last_txn"),
        count("features_used"), count("txns_next_90d"),
    )
