"""Ledger leg jobs: the sender and receiver sides of qualifying ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.config import DEFAULT_CONFIG
from uptake.operators import ledger as le
from uptake.sources import Sources


def savings_debit_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sender-side savings legs in the period."""
    return le.debit_legs(Sources(spark, source_dir).pay_transactions, DEFAULT_CONFIG.savings_account_types)


def savings_credit_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receiver-side savings legs in the period."""
    return le.credit_legs(Sources(spark, source_dir).pay_transactions, DEFAULT_CONFIG.savings_account_types)


def savings_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sides of qualifying rows on savings accounts, as one bag."""
    return le.savings_legs(Sources(spark, source_dir).pay_transactions)


def tpap_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sides of qualifying rows on linked third-party app accounts."""
    return le.tpap_legs(Sources(spark, source_dir).pay_transactions)
