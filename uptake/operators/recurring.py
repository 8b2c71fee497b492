"""Payments that users make by hand month after month.

The ledger is read once: each row is reduced to whether it is a payment and
whether its pair of payer and payee has a standing instruction. Months are then
compared per pair, at most one row for each; the payments themselves are only
joined to the run found, never gathered per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.operators.cohort import restrict_to_cohort
from uptake.operators.features import standing_instruction
from uptake.operators.ledger import is_debit_leg
from uptake.functions import leg_date, month_start
from uptake.sources.scratch import stored


def longest_runs(months: DataFrame, keys: list[str], least: int = 3) -> DataFrame:
    """The longest unbroken series of calendar months per key (of equally long ones, the latest), if it has `least` or more.

    `months` has one row for each key and month (`txn_month`, the first day).
    Adds run_start, run_end (its last month) and run_months.
    """
    number = F.year("txn_month") * 12 + F.month("txn_month")
    # Within a run, a month's number and its place in the list grow alike.
    island = number - F.row_number().over(Window.partitionBy(*keys).orderBy("txn_month"))
    runs = months.withColumn("island", island).groupBy(*keys, "island").agg(
        F.count("*").cast("int").alias("run_months"), F.min("txn_month").alias("run_start"), F.max("txn_month").alias("run_end")
    )
    best = runs.groupBy(*keys).agg(F.max(F.struct("run_months", "run_start", "run_end")).alias("run"))
    return best.select(*keys, "run.*").where(F.col("run_months") >= least)


def recurring_payment_candidates(txns: DataFrame, cohort: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG, least: int = 3) -> DataFrame:
    """Per payer in the cohort and payee: the longest run of months with a payment, its transactions and amount.

    Payments are savings debit legs to another known party. Pairs with a standing
    instruction on any ledger row, whatever its status, are left out.
    """
    pair = ["actor_id", "payee_id"]
    paid = is_debit_leg(cfg.savings_account_types, cfg)
    day = leg_date(F.col("debited_at_ist"), F.col("server_created_at_ist"))
    rows = txns.where("actor_from_id != actor_to_id").select(
        F.col("actor_from_id").alias("actor_id"), F.col("actor_to_id").alias("payee_id"),
        F.coalesce(standing_instruction(txns.schema), F.lit(False)).alias("standing"),
        F.when(paid, F.struct(month_start(day).alias("txn_month"), "transaction_id", "transaction_amount")).alias("payment"),
    )
    facts = stored(restrict_to_cohort(rows.where("standing or payment is not null").groupBy(*pair, "payment").agg(F.max("standing").alias("standing")), cohort))
    payments = facts.where("payment is not null").select(*pair, "payment.*")
    standing = facts.where("standing").select(*pair).distinct()
    runs = longest_runs(payments.select(*pair, "txn_month").distinct(), pair, least).join(standing, pair, "left_anti")
    inside = payments.join(runs, pair).where(F.col("txn_month").between(F.col("run_start"), F.col("run_end")))
    amounts = inside.select(*pair, "run_start", "run_months", "transaction_id", "transaction_amount").distinct()
    single = amounts.groupBy(*pair, "run_start", "run_months", "transaction_id").agg(F.sum("transaction_amount").alias("amount"))
    return single.groupBy(*pair, "run_start", "run_months").agg(
        F.count("transaction_id").alias("transactions"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    )
