"""Feature jobs: one per rule, the combined activity and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.config import DEFAULT_CONFIG
from uptake.operators import features as fe
from uptake.plans.analysis import Analysis
from uptake.sources import TableStore


def _rule(spark: SparkSession, source_dir: str, name: str, cfg=None) -> DataFrame:
    return Analysis(spark, source_dir).rule_activity(name, cfg)


def feature_bank_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with non-UPI bank transfers (IMPS, NEFT, RTGS) on savings, either direction."""
    return _rule(spark, source_dir, "bank_transfer")


def feature_savings_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with savings payments from the timeline (phone number) entry point."""
    return _rule(spark, source_dir, "savings_phone")


def feature_savings_qr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with savings payments from a QR entry point."""
    return _rule(spark, source_dir, "savings_qr")


def feature_intent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with savings payments through an app-to-app intent."""
    return _rule(spark, source_dir, "intent")


def feature_named_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of use of the four named usage features, each its own label."""
    return _rule(spark, source_dir, "named_usage")


def feature_off_app(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of any off-app payment usage feature."""
    return _rule(spark, source_dir, "off_app")


def feature_on_app(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of any on-app payment usage feature."""
    return _rule(spark, source_dir, "on_app")


def feature_p2p(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of any person-to-person payment usage feature."""
    return _rule(spark, source_dir, "p2p")


def feature_p2m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of any person-to-merchant payment usage feature."""
    return _rule(spark, source_dir, "p2m")


def feature_add_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with savings legs that add funds from a linked app account."""
    return _rule(spark, source_dir, "add_funds")


def feature_standing_instructions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with savings legs whose tags mention a standing instruction."""
    return _rule(spark, source_dir, "standing_instructions")


def feature_tpap_credit_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with app-account legs on a credit-card account.

    The rule looks for 'credit' in the leg's account type; under the default
    app-account types that never holds, so this job widens them to include
    credit-card accounts.
    """
    cfg = DEFAULT_CONFIG.with_(tpap_account_types=("TPAP ACCOUNT", "CREDIT CARD"))
    return _rule(spark, source_dir, "tpap_credit_card", cfg)


def feature_tpap_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with app-account payments from the timeline entry point."""
    return _rule(spark, source_dir, "tpap_phone")


def feature_tpap_qr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with app-account payments from a QR entry point."""
    return _rule(spark, source_dir, "tpap_qr")


def feature_upi_mapper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which cohort users linked, unlinked or started linking a UPI number."""
    return _rule(spark, source_dir, "upi_mapper")


def feature_any_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with any savings or app-account leg, for every actor (no cohort test)."""
    return _rule(spark, source_dir, "any_transaction")


def feature_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rules' activity of cohort users with first use per user and feature."""
    return Analysis(spark, source_dir).label_activity


def first_adoptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One anchor per cohort user and feature (NULL feature for users without any)."""
    return Analysis(spark, source_dir).label_adoptions


def pay_features_base_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write (sorted by actor and activity day) and return the feature table."""
    store = TableStore.for_sources(spark, source_dir)
    store.publish(fe.feature_timeline(Analysis(spark, source_dir).feature_base), "pay_features_base", count_rows=False)
    return store.written("pay_features_base")


def feature_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table in timeline order: by actor, then activity day (NULL first)."""
    return fe.feature_timeline(Analysis(spark, source_dir).feature_base)


