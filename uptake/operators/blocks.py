"""Whether risk blocks hold: the periods in which users were blocked, and what they still paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.operators.ledger import is_debit_leg


def blocked_periods(risk: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """(actor_id, blocked_from, blocked_until): each unbroken time of blocking decisions per user.

    A decision holds until the next one. Of several with one time, the greatest
    status counts. Decisions without a user or a time are left out.
    """
    states = risk.where("actor_id is not null and updated_at_ist is not null").groupBy("actor_id", "updated_at_ist").agg(
        F.coalesce(F.upper(F.max("risk_status")).isin(*cfg.blocked_statuses), F.lit(False)).alias("blocks")
    )
    by_time = Window.partitionBy("actor_id").orderBy("updated_at_ist")
    changes = states.withColumn("before", F.lag("blocks", 1, False).over(by_time)).where("blocks != before")
    return (
        changes.withColumn("blocked_until", F.lead("updated_at_ist").over(by_time))
        .where("blocks").select("actor_id", F.col("updated_at_ist").alias("blocked_from"), "blocked_until")
    )


def payments_under_block(txns: DataFrame, risk: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each blocked period with the savings payments that the user sent in it, zero if none."""
    periods = blocked_periods(risk, cfg)
    sent = txns.where(is_debit_leg(cfg.savings_account_types, cfg)).select(
        F.col("actor_from_id").alias("actor_id"), F.coalesce("debited_at_ist", "server_created_at_ist").alias("sent_at"), "transaction_id", "transaction_amount"
    )
    during = (F.col("sent_at") >= F.col("blocked_from")) & (F.col("blocked_until").isNull() | (F.col("sent_at") < F.col("blocked_until")))
    # An inner join, so that a very busy sender can be split over tasks.
    paid = (
        sent.join(periods, "actor_id").where(during)
        .groupBy("actor_id", "blocked_from", "transaction_id", "transaction_amount").agg(F.lit(1))
        .groupBy("actor_id", "blocked_from").agg(F.countDistinct("transaction_id").alias("transactions"), F.sum("transaction_amount").alias("amount"))
    )
    return periods.join(paid, ["actor_id", "blocked_from"], "left").select(
        "actor_id", "blocked_from", "blocked_until", F.coalesce("transactions", F.lit(0).cast("long")).alias("transactions"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
