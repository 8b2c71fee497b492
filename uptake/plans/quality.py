"""Data-quality jobs over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import blocks, spellings
from uptake.operators import quality as qa
from uptake.plans.analysis import Analysis
from uptake.sources import Sources, TableStore


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids booked on more than one ledger row, with how the rows differ."""
    return qa.duplicate_transaction_ids(Sources(spark, source_dir).pay_transactions)


def ledger_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every ledger row; write the clean ledger and the quarantine (with reasons).

    The checked ledger is scanned and written once, split by outcome: the
    clean rows become the ``ledger_clean`` table and the failing rows, with
    their first failing reason, the ``ledger_quarantine`` table. Returns the
    row count per reason, read back from what was written.
    """
    store = TableStore.for_sources(spark, source_dir)
    checked = qa.with_ledger_reason(Sources(spark, source_dir).pay_transactions).withColumn(
        "outcome", F.when(F.col("reason") == qa.VALID, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    store.publish_split(checked, "outcome", {"clean": "ledger_clean", "quarantine": "ledger_quarantine"})
    written = store.written("ledger_clean").unionByName(store.written("ledger_quarantine"))
    return written.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))


def clean_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows that passed every check (written by ledger_validation)."""
    return TableStore.for_sources(spark, source_dir).read("ledger_clean").drop("reason")


def quarantined_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows that failed a check, with the first failing reason (written by ledger_validation)."""
    return TableStore.for_sources(spark, source_dir).read("ledger_quarantine")


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late app events arrive, per partition date."""
    return qa.late_arrival_profile(Sources(spark, source_dir).app_events)


def upi_link_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily UPI-number linking funnel in the app."""
    return qa.upi_link_funnel(Sources(spark, source_dir).app_events)


def usage_ledger_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, on how many user-days the usage table and the ledger agree that a payment was made."""
    a = Analysis(spark, source_dir)
    return qa.usage_ledger_agreement(a.src.fc_usage_base_static, a.rule_activity("any_transaction"), a.cfg)


def payments_under_block(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each time a user was blocked for risk, with the savings payments that still went out."""
    src = Sources(spark, source_dir)
    return blocks.payments_under_block(src.pay_transactions, src.risk_indicators)


def text_near_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored spellings that the analysis misreads because of case or stray blanks, with the rows each concerns."""
    return spellings.text_near_misses(Sources(spark, source_dir))
