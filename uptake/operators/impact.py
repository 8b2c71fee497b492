"""Impact of adoption on savings activity.

Anchors are first uses (one per user and feature). Each anchor is paired with
the user's daily savings transaction counts whose day offset from the anchor
falls in a window; the pairing is an equi-join on the user with the window as
part of the join condition, so an anchor without activity survives a left join
with zero counts. Daily counts are computed before the join, so a user's
fan-out is bounded by the number of days, not the number of legs.

Two reports are built on this:

* the cross-attach report compares all adopters of a feature, 30-60 days
  before and after first use, averaging over every adopter row;
* the delayed-adopter report keeps first uses at least 90 days after sign-up
  and compares the 61-90 day windows, averaging over users active in each
  window. Its ``M2_percentage_change`` is the *before* average as a percentage
  of the *after* average (2.0 before and 2.5 after gives 80), not a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig, DayWindow
from uptake.functions import day_offset, half_up_ratio
from uptake.functions.ratios import wide
from uptake.operators.cohort import restrict_to_cohort

ADOPTION_COLUMNS = ("actor_id", "feature_name", "feature_first_activity_date", "fa_month")


# ---------------------------------------------------------------- daily counts

def daily_counts_from_details(details: DataFrame) -> DataFrame:
    """Distinct transactions per (actor_id, txn_date) of a pay_details table.

    NULL-padded rows of users without legs give (actor_id, NULL, 0). The
    distinct (actor, day, transaction) triples are formed first and shuffled on
    all three columns, so a busy actor-day is spread over many tasks; the
    per-day counts then combine map-side.
    """
    return (
        details.select("actor_id", "txn_date", "transaction_id")
        .distinct()
        .groupBy("actor_id", "txn_date")
        .agg(F.count("transaction_id").alias("txn_count"))
    )


def daily_txn_counts(cohort: DataFrame, savings_legs: DataFrame) -> DataFrame:
    """Daily distinct savings transactions of cohort users, without building pay_details.

    Equal to :func:`daily_counts_from_details` over the pay_details table: legs
    are reduced to daily counts first and only then restricted to the cohort
    (so the join sees one row per actor and day, never a busy actor's raw
    legs), and cohort users without legs get (actor_id, NULL, 0). Both parts
    read the same daily counts, so the ledger is scanned once.
    """
    legs = savings_legs.where(F.col("actor_id").isNotNull())
    all_daily = daily_counts_from_details(legs)
    daily = restrict_to_cohort(all_daily, cohort)
    inactive = (
        cohort.select("actor_id")
        .distinct()
        .join(all_daily.select("actor_id"), "actor_id", "left_anti")
        .select("actor_id", F.lit(None).cast("date").alias("txn_date"), F.lit(0).cast("long").alias("txn_count"))
    )
    return daily.unionByName(inactive)


def daily_txn_counts_from_facts(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """:func:`daily_txn_counts` from the savings-transaction rows of ``leg_facts``
    (already distinct per actor, day and transaction).

    One left join from the cohort's users to the per-day counts gives both the
    active days and the (actor_id, NULL, 0) rows of users without legs.
    """
    txns = facts.where(~F.col("is_label"))
    # The day is returned as an aggregate of its own group, so a "day is not
    # NULL" filter that window joins downstream imply stays above this
    # aggregation and the facts' shared exchange is still reused.
    all_daily = txns.groupBy("actor_id", "txn_date").agg(
        F.max("txn_date").alias("day"), F.count("transaction_id").alias("txn_count")
    )
    users = cohort.select("actor_id").distinct()
    return users.join(all_daily.drop("txn_date"), "actor_id", "left").select(
        "actor_id", F.col("day").alias("txn_date"), F.coalesce(F.col("txn_count"), F.lit(0)).cast("long").alias("txn_count")
    )


# ------------------------------------------------------------------- anchors

def first_adoptions(feature_base: DataFrame) -> DataFrame:
    """One anchor per (actor, feature): first use and its month.

    From the feature table; users without features keep one NULL anchor, and
    the doubling from two sign-up days disappears.
    """
    return (
        feature_base.select("actor_id", "feature_name", "feature_first_activity_date")
        .distinct()
        .withColumn("fa_month", F.trunc("feature_first_activity_date", "month"))
        .select(*ADOPTION_COLUMNS)
    )


def first_adoptions_from_activity(cohort: DataFrame, activity: DataFrame) -> DataFrame:
    """:func:`first_adoptions` computed from cohort and activity directly.

    A left join from the cohort's users to their first uses keeps one NULL
    anchor for users without any feature.
    """
    firsts = activity.groupBy("actor_id", "feature_name").agg(
        F.min("feature_first_activity_date").alias("feature_first_activity_date")
    )
    users = cohort.select("actor_id").distinct()
    return (
        users.join(firsts, "actor_id", "left")
        .withColumn("fa_month", F.trunc("feature_first_activity_date", "month"))
        .select(*ADOPTION_COLUMNS)
    )


def delayed_adopters(adoptions: DataFrame, onboarded: DataFrame, min_days: int = 90) -> DataFrame:
    """Anchors with a feature whose first use is `min_days` or more after a sign-up day.

    With two sign-up days, either may qualify.
    """
    a, o = adoptions.alias("a"), onboarded.alias("o")
    cond = (F.col("a.actor_id") == F.col("o.actor_id")) & (
        day_offset(F.col("a.feature_first_activity_date"), F.col("o.onb_date")) >= min_days
    )
    # An anchor has a feature exactly when it has a first-use day (users
    # without features carry one anchor with both NULL); testing the day keeps
    # the filter on an aggregate output, above the shared ledger aggregation.
    return (
        a.where(F.col("a.feature_first_activity_date").isNotNull())
        .join(o, cond, "left_semi")
        .select(*ADOPTION_COLUMNS)
    )


# ------------------------------------------------------------- window pairing

def align_to_adoption(adoptions: DataFrame, daily: DataFrame, windows: list[DayWindow], how: str = "left") -> DataFrame:
    """Pair each anchor with its user's daily counts whose day offset falls in any window.

    A keyed range join: equality on the user plus the window test in the join
    condition (never in a later filter), so with ``how="left"`` an anchor
    without activity keeps one row with NULL day columns. Adds ``day_offset``;
    the daily columns come back as ``d_actor_id``, ``d_txn_date``, ``d_txn_count``.
    """
    a = adoptions.alias("a")
    d = daily.select(
        F.col("actor_id").alias("d_actor_id"), F.col("txn_date").alias("d_txn_date"), F.col("txn_count").alias("d_txn_count")
    )
    off = day_offset(F.col("d_txn_date"), F.col("a.feature_first_activity_date"))
    in_any = None
    for w in windows:
        t = off.between(w.lo, w.hi)
        in_any = t if in_any is None else (in_any | t)
    return a.join(d, (F.col("a.actor_id") == F.col("d_actor_id")) & in_any, how).withColumn("day_offset", off)


def _window_sum(w: DayWindow) -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("day_offset").between(w.lo, w.hi), F.col("d_txn_count"))), F.lit(0)
    ).cast("long")


def window_counts(
    adoptions: DataFrame,
    daily: DataFrame,
    before: DayWindow,
    after: DayWindow,
    before_name: str,
    after_name: str,
) -> DataFrame:
    """Per anchor, summed daily counts in the before and after windows (0 when none)."""
    joined = align_to_adoption(adoptions, daily, [before, after], "left")
    return joined.groupBy("actor_id", "feature_name", "feature_first_activity_date").agg(
        _window_sum(after).alias(after_name),
        _window_sum(before).alias(before_name),
    )


def pre_post_counts(adoptions: DataFrame, daily: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Savings transactions 30-60 days after and before each first use."""
    return window_counts(
        adoptions.select("actor_id", "feature_name", "feature_first_activity_date"),
        daily,
        cfg.before,
        cfg.after,
        "txn_count_30_60_days_before",
        "txn_count_30_60_days_after",
    ).select("actor_id", "feature_name", "feature_first_activity_date",
             "txn_count_30_60_days_after", "txn_count_30_60_days_before")


def cross_attach_impact(
    counts: DataFrame,
    before_col: str = "txn_count_30_60_days_before",
    after_col: str = "txn_count_30_60_days_after",
    tag: str = "30_60_days_",
) -> DataFrame:
    """Per feature (NULL its own group): totals, per-row averages and change.

    ``N`` is the number of anchor rows of the feature; anchors are unique per
    (actor, feature), so counting non-NULL actors gives the distinct users
    without a distinct-aggregate shuffle. Ratios are exact and rounded half
    away from zero to two decimals; the percentage is NULL unless the before
    total is positive.
    """
    agg = counts.groupBy("feature_name").agg(
        F.count("actor_id").alias("users"),
        F.count(F.lit(1)).alias("n"),
        F.sum(before_col).cast("long").alias("b"),
        F.sum(after_col).cast("long").alias("a"),
    )
    b, a, n = F.col("b"), F.col("a"), F.col("n")
    return agg.select(
        "feature_name",
        F.col("users").alias("total_users_with_feature"),
        b.alias(f"total_txns_{tag}before"),
        a.alias(f"total_txns_{tag}after"),
        half_up_ratio(b, n).alias(f"avg_txns_{tag}before_per_user"),
        half_up_ratio(a, n).alias(f"avg_txns_{tag}after_per_user"),
        (a - b).alias("net_change_in_txns"),
        half_up_ratio(a - b, n).alias("avg_change_per_user"),
        half_up_ratio((a - b) * F.lit(100), b).alias("percentage_change_per_user"),
    ).orderBy(F.col("feature_name").asc_nulls_first())


def adoption_day_offsets(delayed: DataFrame, daily: DataFrame, span: int = 90) -> DataFrame:
    """Each delayed anchor with the user's daily counts within `span` days either side."""
    # Days without a date (users without legs) fall out of the window test itself.
    joined = align_to_adoption(
        delayed.select("actor_id", "feature_name", "feature_first_activity_date"),
        daily,
        [DayWindow(-span, span)],
        "inner",
    )
    return joined.select(
        "actor_id",
        "feature_name",
        "feature_first_activity_date",
        F.col("d_txn_date").alias("txn_date"),
        F.col("day_offset").cast("int").alias("day_offset"),
        F.col("d_txn_count").cast("long").alias("txn_count"),
    )


def label_relative_window(offsets: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label each day offset 'M2' (61..90 after) or '-M2' (90..61 before); drop other days."""
    off = F.col("day_offset")
    label = (
        F.when(off.between(cfg.delayed_after.lo, cfg.delayed_after.hi), F.lit("M2"))
        .when(off.between(cfg.delayed_before.lo, cfg.delayed_before.hi), F.lit("-M2"))
    )
    return offsets.withColumn("mx_months", label).where(F.col("mx_months").isNotNull())


def window_activity(offsets: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transactions per (feature, window, actor) in the 'M2' and '-M2' windows."""
    return (
        label_relative_window(offsets, cfg)
        .groupBy("feature_name", "mx_months", "actor_id")
        .agg(F.sum("txn_count").cast("long").alias("txn_count"))
    )


def delayed_adoption_impact(activity: DataFrame) -> DataFrame:
    """The delayed-adopter report from :func:`window_activity` rows.

    Averages are over users active in each window (rows are unique per
    feature, window and actor, so users are counted without a distinct
    aggregate). ``M2_percentage_change`` = 100 * (before average) / (after
    average), NULL unless both windows have users and the before total is
    positive.
    """
    is_after = F.col("mx_months") == "M2"
    is_before = F.col("mx_months") == "-M2"
    agg = activity.groupBy("feature_name").agg(
        F.coalesce(F.sum(F.when(is_after, F.col("txn_count"))), F.lit(0)).cast("long").alias("ta"),
        F.count(F.when(is_after, F.col("actor_id"))).alias("ua"),
        F.coalesce(F.sum(F.when(is_before, F.col("txn_count"))), F.lit(0)).cast("long").alias("tb"),
        F.count(F.when(is_before, F.col("actor_id"))).alias("ub"),
    )
    ta, ua, tb, ub = F.col("ta"), F.col("ua"), F.col("tb"), F.col("ub")
    pct = F.when((ub > 0) & (ua > 0) & (tb > 0), half_up_ratio(wide(tb) * wide(ua) * F.lit(100), wide(ub) * wide(ta)))
    return agg.select(
        "feature_name",
        ta.alias("M2_txns"),
        ua.alias("M2_users"),
        half_up_ratio(ta, ua).alias("M2_avg_txns"),
        tb.alias("-M2_txns"),
        ub.alias("-M2_users"),
        half_up_ratio(tb, ub).alias("-M2_avg_txns"),
        pct.alias("M2_percentage_change"),
    ).orderBy(F.col("feature_name").asc_nulls_first())
