"""Savings activity marts and ledger summaries.

Counts of distinct transactions per actor are computed by first forming the
distinct (group, actor, transaction) rows -- a shuffle keyed on the transaction
too, so one very busy account (a collections account may book a tenth of all
rows) is spread over many tasks -- and then counting per group, which combines
map-side before the second, small shuffle. Only the counts are then restricted to
the cohort: a join of the legs by actor would gather the busy account in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig, DayWindow
from uptake.functions import day_offset, half_up_ratio, safe_ratio
from uptake.operators import impact as im
from uptake.operators.cohort import restrict_to_cohort


def _distinct_count(df: DataFrame, keys: list[str], item: str, name: str) -> DataFrame:
    return df.select(*keys, item).distinct().groupBy(*keys).agg(F.count(item).alias(name))


def actor_monthly_activity(legs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per (cohort actor, month): distinct transactions and distinct active days.

    Both come from one grouping: a transaction's days are bits of a number, one for each day of the month.
    """
    legs = legs.where(F.col("actor_id").isNotNull() & F.col("txn_month").isNotNull())
    keys = ["actor_id", "txn_month"]
    txns = legs.groupBy(*keys, "transaction_id").agg(F.expr("bit_or(shiftleft(1, day(txn_date) - 1))").alias("days"))
    monthly = txns.groupBy(*keys).agg(F.count("transaction_id").alias("txn_count"), F.expr("bigint(bit_count(bit_or(days)))").alias("active_days"))
    return restrict_to_cohort(monthly, cohort)


def monthly_active_transactors(monthly: DataFrame) -> DataFrame:
    """Per month: active users, distinct (actor, transaction) pairs and active user-days."""
    return monthly.groupBy("txn_month").agg(
        F.count("actor_id").alias("active_users"),
        F.sum("txn_count").cast("long").alias("transactions"),
        F.sum("active_days").cast("long").alias("active_user_days"),
    )


def top_receiving_actors(credit_legs: DataFrame, k: int = 100) -> DataFrame:
    """The `k` receivers with the most distinct credited transactions, with their share.

    A top-k (not a global sort) picks the rows; the share's denominator is a
    scalar subquery over all receivers.
    """
    counts = _distinct_count(credit_legs.where(F.col("actor_id").isNotNull()), ["actor_id"], "transaction_id", "txn_count")
    total = counts.select(F.sum("txn_count")).scalar()
    top = counts.orderBy(F.col("txn_count").desc(), F.col("actor_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("txn_count").desc(), F.col("actor_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "actor_id",
        "txn_count",
        (F.col("txn_count").cast("double") / total).alias("share"),
    )


def daily_ledger_summary(txns: DataFrame) -> DataFrame:
    """Per creation day and payment protocol: bookings, transactions, successful ones and their value."""
    ok = F.col("transaction_status") == "SUCCESS"
    per_txn = (
        txns.withColumn("day", F.to_date("server_created_at_ist"))
        .groupBy("day", "payment_protocol", "transaction_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.when(ok, F.col("transaction_amount"))).alias("success_amount"),
            F.max(F.when(ok, 1).otherwise(0)).alias("successful"),
        )
    )
    return per_txn.groupBy("day", "payment_protocol").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("transaction_id").alias("transactions"),
        F.sum("successful").cast("long").alias("successful"),
        F.coalesce(F.sum("success_amount"), F.lit(0)).cast("decimal(38,2)").alias("success_amount"),
    )


def cross_attach_custom_windows(adoptions: DataFrame, daily: DataFrame, before: DayWindow, after: DayWindow) -> DataFrame:
    """The cross-attach report for caller-chosen windows (column names without a window tag)."""
    counts = im.window_counts(
        adoptions.select("actor_id", "feature_name", "feature_first_activity_date"),
        daily, before, after, "txn_before", "txn_after",
    )
    return im.cross_attach_impact(counts, "txn_before", "txn_after", tag="")


def daily_amounts(legs: DataFrame) -> DataFrame:
    """Per (actor, day): sum of amounts over distinct (transaction, amount) pairs."""
    return (
        legs.where(F.col("actor_id").isNotNull() & F.col("txn_date").isNotNull())
        .select("actor_id", "txn_date", "transaction_id", "transaction_amount")
        .distinct()
        .groupBy("actor_id", "txn_date")
        .agg(F.sum("transaction_amount").alias("txn_count"))
    )


def cross_attach_amounts(adoptions: DataFrame, amounts: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cross-attach comparison by money: amounts in the before and after windows per feature."""
    a = adoptions.select("actor_id", "feature_name", "feature_first_activity_date").alias("a")
    d = amounts.select(F.col("actor_id").alias("d_actor"), F.col("txn_date").alias("d_date"), F.col("txn_count").alias("amt"))
    off = day_offset(F.col("d_date"), F.col("a.feature_first_activity_date"))
    cond = (F.col("a.actor_id") == F.col("d_actor")) & (
        off.between(cfg.before.lo, cfg.before.hi) | off.between(cfg.after.lo, cfg.after.hi)
    )
    per = a.join(d, cond, "left").groupBy("actor_id", "feature_name", "feature_first_activity_date").agg(
        F.coalesce(F.sum(F.when(off.between(cfg.before.lo, cfg.before.hi), F.col("amt"))), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(off.between(cfg.after.lo, cfg.after.hi), F.col("amt"))), F.lit(0)).alias("after"),
    )
    g = per.groupBy("feature_name").agg(
        F.count("actor_id").alias("users"),
        F.count(F.lit(1)).alias("n"),
        F.sum("before").cast("decimal(38,2)").alias("amount_before"),
        F.sum("after").cast("decimal(38,2)").alias("amount_after"),
    )

    def cents(c: str):
        return (F.col(c) * 100).cast("decimal(38,0)")

    return g.select(
        "feature_name", "users", "amount_before", "amount_after",
        half_up_ratio(cents("amount_before"), F.col("n") * 100).alias("avg_amount_before_per_user"),
        half_up_ratio(cents("amount_after"), F.col("n") * 100).alias("avg_amount_after_per_user"),
    ).orderBy(F.col("feature_name").asc_nulls_first())


def cross_attach_by_adoption_month(pre_post: DataFrame) -> DataFrame:
    """Cross-attach totals per feature and month of first use, plus an all-months row."""
    rows = pre_post.where(F.col("feature_name").isNotNull()).withColumn(
        "fa_month", F.trunc("feature_first_activity_date", "month")
    )

    g = rows.groupingSets([["feature_name", "fa_month"], ["feature_name"]], "feature_name", "fa_month").agg(
        F.when(F.grouping("fa_month") == 0, "month").otherwise("all").alias("level"),
        F.count("actor_id").alias("users"),
        F.count(F.lit(1)).alias("n"),
        F.sum("txn_count_30_60_days_before").cast("long").alias("txns_before"),
        F.sum("txn_count_30_60_days_after").cast("long").alias("txns_after"),
    )
    return g.select(
        "feature_name", "fa_month", "level", "users", "txns_before", "txns_after",
        half_up_ratio(F.col("txns_after") - F.col("txns_before"), F.col("n")).alias("avg_change_per_user"),
    )


def leg_date_mismatch(txns: DataFrame) -> DataFrame:
    """Per creation month: successful rows whose debit and credit dates differ."""
    ok = txns.where(F.col("transaction_status") == "SUCCESS")
    both = F.col("debited_at_ist").isNotNull() & F.col("credited_at_ist").isNotNull()
    differ = both & (F.to_date("debited_at_ist") != F.to_date("credited_at_ist"))
    g = ok.groupBy(F.trunc(F.to_date("server_created_at_ist"), "month").alias("created_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(both, 1)).alias("both_times"),
        F.count(F.when(differ, 1)).alias("mismatched"),
    )
    return g.withColumn("share", safe_ratio(F.col("mismatched"), F.col("both_times")))


def monthly_transactor_movements(active: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per calendar month of the period: users active in it, split by whether they are new, retained or returned, and users lapsed since the month before.

    `active` has distinct (actor_id, txn_month). Each active month also says whether
    its user is missing in the next one, so a user gives at most two rows per month.
    """
    by_month = Window.partitionBy("actor_id").orderBy("txn_month")
    last, following = F.lag("txn_month").over(by_month), F.add_months("txn_month", 1)
    state = F.when(last.isNull(), "new").when(last == F.add_months("txn_month", -1), "retained").otherwise("returned")
    stays = F.coalesce(F.lead("txn_month").over(by_month) == following, F.lit(False))
    moves = active.select("txn_month", state.alias("state"), stays.alias("stays")).select(F.explode(F.array(
        F.struct("txn_month", "state"), F.when(~F.col("stays"), F.struct(following.alias("txn_month"), F.lit("lapsed").alias("state"))),
    )).alias("move")).where("move is not null").groupBy("move.txn_month").agg(
        *[F.count_if(F.col("move.state") == s).alias(f"{s}_users") for s in ("new", "retained", "returned", "lapsed")]
    )
    first, end = F.trunc(F.lit(cfg.start), "month"), F.trunc(F.lit(cfg.end), "month")
    months = active.sparkSession.range(1).select(F.explode(F.sequence(first, end, F.expr("interval 1 month"))).alias("txn_month"))
    counts = months.join(moves, "txn_month", "left").na.fill(0)
    return counts.select(
        "txn_month", (F.col("new_users") + F.col("retained_users") + F.col("returned_users")).alias("active_users"),
        "new_users", "retained_users", "returned_users", "lapsed_users",
    )
