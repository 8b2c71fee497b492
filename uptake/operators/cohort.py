"""Cohort selection.

The cohort is every user whose account was created in the period, minus users
excluded by any of three rules: minimum KYC with onboarding in the period, a
law-enforcement or fraud block on or before the cutoff, or a closed account.
A user with two sign-up days in the period keeps both rows; every derived row
of that user is then doubled, exactly as the analysis defines it.

The exclusions are one anti join against the union of excluded ids, so the
onboarded rows are shuffled (or the excluded ids broadcast, when the planner
measures them small) once rather than three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig


def onboarded_actors(acquisition: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (actor_id, onb_date, onb_month) of accounts created in the period."""
    day = F.to_date(F.col("account_created_at_ist"))
    return (
        acquisition.where(day.between(F.lit(cfg.start), F.lit(cfg.end)))
        .select("actor_id", day.alias("onb_date"))
        .distinct()
        .select("actor_id", "onb_date", F.trunc("onb_date", "month").alias("onb_month"))
    )


def _min_kyc_rows(users: DataFrame, cfg: AnalysisConfig) -> DataFrame:
    return users.where(
        (F.col("current_kyc_level") == F.lit(cfg.min_kyc_level))
        & F.col("onb_success_date").between(F.lit(cfg.start), F.lit(cfg.end))
    ).select("actor_id")


def min_kyc_actors(users: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Users at the exact minimum KYC level whose onboarding completed in the period."""
    return _min_kyc_rows(users, cfg).distinct()


def risk_blocked_actors(risk: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Blocking risk decisions dated on or before the cutoff; repeats kept.

    A decision without a block date does not block.
    """
    return risk.where(
        F.upper(F.col("risk_status")).isin(*cfg.blocked_statuses)
        & (F.col("latest_risk_blocked_date") <= F.lit(cfg.risk_cutoff))
    ).select(
        "actor_id",
        F.col("latest_risk_blocked_date").alias("risk_blocked_date"),
        F.trunc("latest_risk_blocked_date", "month").alias("risk_blocked_month"),
    )


def closed_accounts(users: DataFrame) -> DataFrame:
    """Users whose account is closed (flag 1), whatever the closing date."""
    return users.where(F.col("account_closed_flag") == 1).select("actor_id")


def excluded_actor_ids(users: DataFrame, risk: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ids removed by any exclusion rule (may repeat; the anti join needs no distinct)."""
    return (
        _min_kyc_rows(users, cfg)
        .unionByName(risk_blocked_actors(risk, cfg).select("actor_id"))
        .unionByName(closed_accounts(users))
    )


def eligible_cohort(
    acquisition: DataFrame,
    users: DataFrame,
    risk: DataFrame,
    cfg: AnalysisConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Onboarded (actor_id, onb_date, onb_month) rows of users no rule excludes."""
    return onboarded_actors(acquisition, cfg).join(excluded_actor_ids(users, risk, cfg), "actor_id", "left_anti")


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, actor_col: str = "actor_id") -> DataFrame:
    """Rows of `df` whose actor is in the cohort; each row kept once."""
    ids = cohort.select(F.col("actor_id").alias(actor_col))
    return df.join(ids, actor_col, "left_semi")
