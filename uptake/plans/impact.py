"""Impact jobs: daily counts, adoption windows and the two reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.plans.analysis import Analysis


def daily_txn_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct savings transactions per cohort user and day."""
    return Analysis(spark, source_dir).daily


def pre_post_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Savings transactions 30-60 days before and after each first use."""
    return Analysis(spark, source_dir).pre_post


def cross_attach_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature, adopters' savings transactions 30-60 days before vs after first use."""
    return Analysis(spark, source_dir).cross_attach_report()


def delayed_adopters(spark: SparkSession, source_dir: str) -> DataFrame:
    """First uses at least 90 days after a sign-up day."""
    return Analysis(spark, source_dir).delayed


def adoption_day_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delayed adoptions paired with daily counts within 90 days either side."""
    return Analysis(spark, source_dir).offsets


def window_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions per delayed adopter and feature in the third month before and after."""
    return Analysis(spark, source_dir).window_activity


def delayed_adopter_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature, delayed adopters' activity 61-90 days after vs before first use."""
    return Analysis(spark, source_dir).delayed_adopter_report()
