"""Data-quality checks on the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.functions import utc_date

# Ledger checks, in the order they are applied; the first failing one is the
# row's reason.
LEDGER_CHECKS = (
    ("missing_transaction_id", lambda: F.col("transaction_id").isNull()),
    ("missing_status", lambda: F.col("transaction_status").isNull()),
    ("missing_direction", lambda: F.col("credit_debit").isNull()),
    ("missing_initiator_flag", lambda: F.col("user_initiated_txn_flag").isNull()),
    ("missing_parties", lambda: F.col("actor_from_id").isNull() & F.col("actor_to_id").isNull()),
)
VALID = "valid"


def with_ledger_reason(txns: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing ledger check, or 'valid'."""
    reason = None
    for name, check in LEDGER_CHECKS:
        failing = check()
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    return txns.withColumn("reason", reason.otherwise(F.lit(VALID)))


def duplicate_transaction_ids(txns: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: rows, distinct whole rows, statuses, directions.

    Repeated ids are found first from the id column alone (counts combine
    map-side); only their rows are then compared whole, so the wide shuffle of
    full rows covers the few repeated ids rather than the whole ledger.
    """
    ids = txns.where(F.col("transaction_id").isNotNull())
    repeated = ids.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)
    rows = ids.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
    whole = rows.groupBy(*txns.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = whole.groupBy("transaction_id").agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("transaction_status").alias("statuses"),
        F.countDistinct("credit_debit").alias("directions"),
    )
    return per_id


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Per partition date: deliveries, how many arrived over an hour / a day late, the worst delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return (
        events.withColumn("delay_us", delay_us)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(F.col("delay_us") > 3600 * 1_000_000, 1)).alias("late_1h"),
            F.count(F.when(F.col("delay_us") > 86400 * 1_000_000, 1)).alias("late_1d"),
            F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def upi_link_funnel(events: DataFrame) -> DataFrame:
    """Daily UPI-number linking funnel: users who started, completed and removed a link.

    Per (day, user) the earliest initiate and the latest link time decide
    whether a link followed an initiate that day; redelivered events repeat
    the same content and change no count.
    """
    e = events.where((F.col("flow_name") == "pay") & F.col("user_id").isNotNull()).withColumn(
        "day", utc_date(F.col("timestamp"))
    )
    init, link, unlink = (F.col("event") == v for v in ("UpiNumberInitiateLink", "UpiNumberLinked", "UpiNumberUnlinked"))
    per_user = (
        e.where(init | link | unlink)
        .groupBy("day", "user_id")
        .agg(
            F.min(F.when(init, F.col("timestamp"))).alias("first_init"),
            F.max(F.when(link, F.col("timestamp"))).alias("last_link"),
            F.max(unlink.cast("int")).alias("unlinked"),
        )
    )
    return per_user.groupBy("day").agg(
        F.count("first_init").alias("initiated_users"),
        F.count("last_link").alias("linked_users"),
        F.sum("unlinked").cast("long").alias("unlinked_users"),
        F.count(F.when(F.col("last_link") >= F.col("first_init"), 1)).alias("linked_after_initiate"),
    )


def latest_ledger_versions(txns: DataFrame, *by: str) -> DataFrame:
    """One current row per transaction id (and each value of the columns `by`): latest update time, its status, number of versions.

    One aggregation: the maximum of (update time, status) picks the latest
    time and, among rows at that time, the greatest non-NULL status (NULL
    sorts lowest). Rows carry a ``row_versions`` count so that resolved rows
    and new rows merge with the same rule.
    """
    rows = txns if "row_versions" in txns.columns else txns.withColumn("row_versions", F.lit(1).cast("long"))
    latest = (
        rows.where(F.col("transaction_id").isNotNull())
        .groupBy(*by, "transaction_id")
        .agg(
            F.max(F.struct("updated_at_ist", "transaction_status")).alias("v"),
            F.sum("row_versions").cast("long").alias("row_versions"),
        )
    )
    return latest.select(
        *by,
        "transaction_id",
        F.col("v.updated_at_ist").alias("updated_at_ist"),
        F.col("v.transaction_status").alias("transaction_status"),
        "row_versions",
    )


def latest_risk_status(risk: DataFrame) -> DataFrame:
    """Per user, the most recent risk decision (ties: greatest status, then latest block date; NULL lowest)."""
    best = risk.groupBy("actor_id").agg(
        F.max(F.struct("updated_at_ist", "risk_status", "latest_risk_blocked_date")).alias("m")
    )
    return best.select(
        "actor_id",
        F.col("m.risk_status").alias("risk_status"),
        F.col("m.latest_risk_blocked_date").alias("latest_risk_blocked_date"),
        F.col("m.updated_at_ist").alias("updated_at_ist"),
    )


def first_last_use(activity: DataFrame) -> DataFrame:
    """Per (actor, feature): first and last use day. Idempotent under re-merging."""
    if "first_use_date" in activity.columns:
        rows = activity
    else:
        rows = activity.select(
            "actor_id", "feature_name",
            F.col("feature_activity_date").alias("first_use_date"),
            F.col("feature_activity_date").alias("last_use_date"),
        )
    return rows.groupBy("actor_id", "feature_name").agg(
        F.min("first_use_date").alias("first_use_date"), F.max("last_use_date").alias("last_use_date")
    )


def usage_ledger_agreement(usage: DataFrame, ledger_days: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month: user-days with payments in both the usage table and the ledger, and in one of them only.

    `ledger_days` has actor_id and feature_activity_date. Both sides are reduced to
    one row per user-day in the same grouping, so nothing is joined.
    """
    days = usage.where(F.lower("product") == "pay").select("actor_id", F.col("daily_date").alias("day"), F.lit(True).alias("used")).unionByName(
        ledger_days.select("actor_id", F.col("feature_activity_date").alias("day"), F.lit(False).alias("used"))
    )
    kept = days.where(F.col("actor_id").isNotNull() & F.col("day").between(F.lit(cfg.start), F.lit(cfg.end)))
    sides = kept.groupBy("actor_id", "day").agg(F.max("used").alias("usage"), F.max(~F.col("used")).alias("ledger"))
    return sides.groupBy(F.trunc("day", "month").alias("activity_month")).agg(
        F.count_if(F.col("usage") & F.col("ledger")).alias("days_both"),
        F.count_if(~F.col("ledger")).alias("days_usage_only"),
        F.count_if(~F.col("usage")).alias("days_ledger_only"),
    )
