"""Model and estimation jobs: adoption propensity, churn, anomalies, matched uplift, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import models as mo
from uptake.operators.adoption import acquisition_channel
from uptake.operators.features import RULES_BY_NAME, rule_activity
from uptake.operators.ledger import ledger_legs
from uptake.plans.analysis import Analysis
from uptake.sources.scratch import stored


def adoption_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score early cohort users' chance of starting savings QR payments 31-180 days
    after joining, from their first month."""
    a = Analysis(spark, source_dir)
    cfg = a.cfg
    txns = a.src.pay_transactions
    legs = ledger_legs(txns, cfg.savings_account_types + cfg.tpap_account_types, cfg)
    qr_days = rule_activity(RULES_BY_NAME["savings_qr"], txns, None, None, a.cohort, cfg)
    frame = mo.propensity_frame(
        a.cohort, legs, a.src.fc_usage_base_static, a.src.app_events, a.src.user_base_fact,
        acquisition_channel(a.src.acquisition_details), qr_days, cfg=cfg,
    )
    return mo.adoption_propensity(stored(frame)).select("actor_id", "onb_date", "score")


def post_adoption_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each first use for the chance that the user stops making savings
    transactions in the 90 days after it."""
    a = Analysis(spark, source_dir)
    frame = mo.churn_frame(a.adoptions, a.daily, a.onboarded, a.cfg.end)
    return mo.churn_model(stored(frame)).drop("holdout")


def transaction_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each user-day of savings activity against the user's own history."""
    return mo.transaction_anomaly_scores(Analysis(spark, source_dir).savings_legs)


def matched_adoption_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature: change in adopters' transactions minus that of matched non-adopters."""
    a = Analysis(spark, source_dir)
    controls = mo.monthly_pseudo_windows(a.cohort, a.daily, a.cfg)
    return mo.matched_adoption_uplift(a.pre_post, a.cohort, controls)


def sampled_cross_attach_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-attach estimates from a 20% sample of cohort users, with 95% intervals."""
    a = Analysis(spark, source_dir)
    return mo.sampled_cross_attach_estimate(a.pre_post)
