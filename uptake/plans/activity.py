"""Savings activity marts, ledger summaries and report variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.config import DayWindow
from uptake.operators import activity as ac
from uptake.operators import ledger as le
from uptake.operators import recurring as rc
from uptake.operators import shift
from uptake.operators.cohort import restrict_to_cohort
from uptake.plans.analysis import Analysis
from uptake.sources import Sources, TableStore


def actor_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort user and month: distinct transactions and active days.

    Written as a table partitioned by month, then read back.
    """
    store = TableStore.for_sources(spark, source_dir)
    a = Analysis(spark, source_dir)
    mart = ac.actor_monthly_activity(a.savings_legs, a.cohort)
    store.publish(mart, "actor_monthly_activity", partition_by=["txn_month"], count_rows=False)
    return store.read("actor_monthly_activity", mart.schema).select("actor_id", "txn_month", "txn_count", "active_days")


def monthly_active_transactors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: cohort users with savings transactions, their transactions and user-days."""
    a = Analysis(spark, source_dir)
    return ac.monthly_active_transactors(ac.actor_monthly_activity(a.savings_legs, a.cohort))


def top_receiving_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 receivers with most savings credit transactions, with their share."""
    txns = Sources(spark, source_dir).pay_transactions
    return ac.top_receiving_actors(le.credit_legs(txns, ("SAVINGS",)))


def daily_ledger_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ledger totals by payment protocol."""
    return ac.daily_ledger_summary(Sources(spark, source_dir).pay_transactions)


def leg_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, successful rows whose debit and credit fall on different days."""
    return ac.leg_date_mismatch(Sources(spark, source_dir).pay_transactions)


def cross_attach_custom_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-attach report for the 30 days just before and just after first use."""
    a = Analysis(spark, source_dir)
    return ac.cross_attach_custom_windows(a.adoptions, a.daily, DayWindow(-30, -1), DayWindow(1, 30))


def cross_attach_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-attach comparison by amounts 30-60 days before and after first use."""
    a = Analysis(spark, source_dir)
    return ac.cross_attach_amounts(a.label_adoptions, ac.daily_amounts(a.savings_legs))


def cross_attach_by_adoption_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-attach totals by month of first use, with an all-months row per feature."""
    return ac.cross_attach_by_adoption_month(Analysis(spark, source_dir).pre_post)


def monthly_transactor_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: cohort users with savings transactions who are new, retained or returned, and those who lapsed."""
    a = Analysis(spark, source_dir)
    active = a.savings_legs.where("actor_id is not null").select("actor_id", "txn_month").distinct()
    return ac.monthly_transactor_movements(restrict_to_cohort(active, a.cohort), a.cfg)


def recurring_payment_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payees whom cohort users pay by hand in three or more months running, without a standing instruction."""
    a = Analysis(spark, source_dir)
    return rc.recurring_payment_candidates(a.src.pay_transactions, a.cohort, a.cfg)


def adopter_channel_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per linked-app feature, whether adopters move transactions from savings to linked-app accounts."""
    a = Analysis(spark, source_dir)
    return shift.adopter_channel_shift(a.src.pay_transactions, a.cohort, a.cfg, a.rules)
