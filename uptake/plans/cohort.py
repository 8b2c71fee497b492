"""Cohort jobs: sign-ups, exclusion rules and the eligible cohort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import cohort as co
from uptake.operators.features import pay_usage
from uptake.plans.analysis import Analysis
from uptake.sources import Sources


def onboarded_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose account was created in the period, with sign-up day and month."""
    return co.onboarded_actors(Sources(spark, source_dir).acquisition_details)


def min_kyc_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum-KYC users onboarded in the period."""
    return co.min_kyc_actors(Sources(spark, source_dir).user_base_fact)


def risk_blocked_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocking risk decisions on or before the cutoff."""
    return co.risk_blocked_actors(Sources(spark, source_dir).risk_indicators)


def closed_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with a closed account."""
    return co.closed_accounts(Sources(spark, source_dir).user_base_fact)


def eligible_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Onboarded users that no exclusion rule removes."""
    return Analysis(spark, source_dir).cohort


def cohort_usage_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay-product usage rows of cohort users, each kept as often as it occurs."""
    a = Analysis(spark, source_dir)
    return co.restrict_to_cohort(pay_usage(a.src.fc_usage_base_static), a.cohort)


def inactive_cohort_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort rows of users without any savings leg."""
    a = Analysis(spark, source_dir)
    leg_actors = a.savings_legs.select("actor_id").where(F.col("actor_id").isNotNull()).distinct()
    return a.cohort.join(leg_actors, "actor_id", "left_anti")


def cohort_exclusion_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many onboarded users each exclusion rule removes, and how many stay eligible."""
    a = Analysis(spark, source_dir)
    onboarded = a.onboarded.select("actor_id").distinct()
    rules = {
        "min_kyc": co.min_kyc_actors(a.src.user_base_fact),
        "risk_blocked": co.risk_blocked_actors(a.src.risk_indicators).select("actor_id"),
        "closed": co.closed_accounts(a.src.user_base_fact),
    }
    parts = {"onboarded": onboarded}
    for reason, ids in rules.items():
        parts[reason] = onboarded.join(ids, "actor_id", "left_semi")
    parts["eligible"] = a.cohort.select("actor_id").distinct()
    # Counted apart, so that a rule that removes nobody still has its row.
    counts = [ids.agg(F.count("actor_id").alias("actors")).select(F.lit(reason).alias("reason"), "actors") for reason, ids in parts.items()]
    return reduce(DataFrame.unionByName, counts)


def cohort_size_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sign-ups in the period and how many stay after the exclusions."""
    a = Analysis(spark, source_dir)
    # Distinct users per month in two steps: (month, user) pairs, then counts.
    onboarded = a.onboarded.select("onb_month", "actor_id").distinct().groupBy("onb_month").agg(
        F.count("actor_id").alias("onboarded"))
    eligible = a.cohort.select("onb_month", "actor_id").distinct().groupBy("onb_month").agg(
        F.count("actor_id").alias("eligible"))
    return (
        onboarded.join(eligible, "onb_month", "left")
        .select(
            "onb_month",
            "onboarded",
            F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible"),
            (F.coalesce("eligible", F.lit(0)) / F.col("onboarded")).alias("share_eligible"),
        )
    )


def repeat_onboarding_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with two or more distinct account-creation days (any date)."""
    acq = Sources(spark, source_dir).acquisition_details
    day = F.to_date("account_created_at_ist")
    return (
        acq.where(F.col("account_created_at_ist").isNotNull())
        .groupBy("actor_id")
        .agg(
            F.countDistinct(day).alias("onboarding_dates"),
            F.min(day).alias("first_onb_date"),
            F.max(day).alias("last_onb_date"),
        )
        .where(F.col("onboarding_dates") >= 2)
    )
