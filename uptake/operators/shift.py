"""Whether adopters of linked-app features move their transactions away from savings accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.functions import day_offset
from uptake.operators.cohort import restrict_to_cohort
from uptake.operators.features import DEFAULT_RULES, FeatureRule
from uptake.operators.ledger import ledger_legs


def adopter_channel_shift(
    txns: DataFrame, cohort: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG, rules: Sequence[FeatureRule] = DEFAULT_RULES
) -> DataFrame:
    """Per feature of linked-app accounts: adopters' savings and app transactions before and after first use.

    The ledger is read once and reduced to one row per user and day, with the
    transactions on both kinds of account and the features used that day. A user's
    first uses are then minima over their own days, so nothing is joined.
    """
    rules = [r for r in rules if r.source == "tpap"]
    legs = ledger_legs(txns, cfg.savings_account_types + cfg.tpap_account_types, cfg).where("actor_id is not null")
    savings, app = (F.col("account_from_type").isin(*types) for types in (cfg.savings_account_types, cfg.tpap_account_types))
    used = [f"used_{k}" for k in range(len(rules))]
    # The transaction is part of the key, so that a very busy account is spread over many tasks.
    transactions = legs.groupBy("actor_id", "txn_date", "transaction_id").agg(
        F.max(savings).alias("savings"), F.max(app).alias("app"),
        *[F.max(F.coalesce(app & r.predicate(cfg, legs.schema), F.lit(False))).alias(u) for r, u in zip(rules, used, strict=True)],
    )
    known = F.col("transaction_id").isNotNull()
    days = transactions.groupBy("actor_id", "txn_date").agg(
        F.count_if(F.col("savings") & known).alias("savings"), F.count_if(F.col("app") & known).alias("app"), *[F.max(u).alias(u) for u in used]
    )
    own = Window.partitionBy("actor_id")
    first = [F.struct(F.lit(r.label).alias("feature_name"), F.min(F.when(F.col(u), F.col("txn_date"))).over(own).alias("day")) for r, u in zip(rules, used, strict=True)]
    around = restrict_to_cohort(days, cohort).select("txn_date", "savings", "app", F.array(*first).alias("first")).select("*", F.explode("first").alias("use")).where("use.day is not null")
    off = day_offset(F.col("txn_date"), F.col("use.day"))

    def total(column: str, window, name: str):
        return F.coalesce(F.sum(F.when(off.between(window.lo, window.hi), F.col(column))), F.lit(0)).cast("long").alias(name)

    sums = around.groupBy("use.feature_name").agg(
        F.count_if(off == 0).alias("adopters"),
        total("savings", cfg.before, "savings_before"), total("savings", cfg.after, "savings_after"),
        total("app", cfg.before, "app_before"), total("app", cfg.after, "app_after"),
    )

    def share(when: str):
        return F.expr(f"try_divide(app_{when}, app_{when} + savings_{when})").alias(f"app_share_{when}")

    return sums.select("*", share("before"), share("after")).withColumn("share_change", F.expr("app_share_after - app_share_before"))
