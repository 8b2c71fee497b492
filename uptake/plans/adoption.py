"""Adoption analytics jobs: overlaps, order, timing, rates, usage and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import adoption as ad
from uptake.operators.features import UPI_MAPPER
from uptake.plans.analysis import Analysis


def feature_pair_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair of features: cohort users adopting both, and which came first."""
    return ad.feature_pair_overlap(Analysis(spark, source_dir).label_adoptions)


def adoption_order_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which features users adopt next after each feature."""
    return ad.adoption_order_transitions(Analysis(spark, source_dir).label_adoptions)


def time_to_first_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from account creation to first use, per feature."""
    return ad.time_to_first_use(Analysis(spark, source_dir).feature_base)


def adoption_by_onboarding_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoption per monthly sign-up cohort, ever and within 30 days of joining."""
    a = Analysis(spark, source_dir)
    return ad.adoption_by_onboarding_month(a.cohort, a.feature_base)


def adoption_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoption per acquisition channel."""
    a = Analysis(spark, source_dir)
    return ad.adoption_by_channel(a.cohort, a.src.acquisition_details, a.label_adoptions)


def feature_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active, new users and active days per feature."""
    return ad.feature_monthly_active_users(Analysis(spark, source_dir).label_activity)


def post_adoption_retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly share of adopters still making savings transactions after first use."""
    a = Analysis(spark, source_dir)
    return ad.post_adoption_retention_curve(a.adoptions, a.daily)


def window_coverage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adopters whose comparison windows lie fully inside the analysis period."""
    return ad.window_coverage_audit(Analysis(spark, source_dir).label_adoptions)


def feature_uptake_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature, the share of users who start it within 30 to 365 days of joining, allowing for recent joiners."""
    a = Analysis(spark, source_dir)
    # UPI-number links are only recorded for the last months, which would look like a late start.
    return ad.feature_uptake_curve(a.cohort, a.label_adoptions.where(F.col("feature_name") != UPI_MAPPER), cfg=a.cfg)


def feature_adoption_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature: cohort users who tried it, used it on two or more days, and in two or more months."""
    a = Analysis(spark, source_dir)
    return ad.feature_adoption_funnel(a.cohort, a.label_activity)
