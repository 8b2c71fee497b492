"""Adoption analytics over first-use anchors and feature activity.

Distinct counts over few, large groups (per feature, per month) are written as
two aggregation levels: first one row per (group, actor) -- shuffled on the
actor too, so no single task receives a whole group -- then counts per group,
which combine map-side. Anchors are unique per (actor, feature), so counting
anchor rows counts distinct actors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.functions import day_offset, safe_ratio


def _flag(c: Column) -> Column:
    return F.max(F.when(c, 1).otherwise(0))


def feature_pair_overlap(adoptions: DataFrame) -> DataFrame:
    """Per unordered pair of features: users adopting both and which came first.

    Pairs are formed within each actor's anchors, at most one per feature, so
    an actor contributes at most (labels choose 2) pairs whatever the data size.
    """
    a = adoptions.where(F.col("feature_name").isNotNull()).select(
        "actor_id", "feature_name", "feature_first_activity_date"
    )
    x = a.select("actor_id", F.col("feature_name").alias("feature_a"), F.col("feature_first_activity_date").alias("da"))
    y = a.select("actor_id", F.col("feature_name").alias("feature_b"), F.col("feature_first_activity_date").alias("db"))
    pairs = x.join(y, "actor_id").where(F.col("feature_a") < F.col("feature_b"))
    counts = pairs.groupBy("feature_a", "feature_b").agg(
        F.count("actor_id").alias("users_both"),
        F.count(F.when(F.col("da") < F.col("db"), 1)).alias("a_first"),
        F.count(F.when(F.col("db") < F.col("da"), 1)).alias("b_first"),
        F.count(F.when(F.col("da") == F.col("db"), 1)).alias("same_day"),
    )
    per_feature = a.groupBy("feature_name").agg(F.count("actor_id").alias("users"))
    ua = per_feature.select(F.col("feature_name").alias("feature_a"), F.col("users").alias("users_a"))
    ub = per_feature.select(F.col("feature_name").alias("feature_b"), F.col("users").alias("users_b"))
    return counts.join(ua, "feature_a").join(ub, "feature_b").select(
        "feature_a", "feature_b", "users_both", "a_first", "b_first", "same_day", "users_a", "users_b"
    )


def adoption_order_transitions(adoptions: DataFrame) -> DataFrame:
    """Per (from_feature, to_feature): users whose next adoption day after
    from_feature's first use includes to_feature."""
    a = adoptions.where(F.col("feature_name").isNotNull()).select(
        "actor_id", "feature_name", F.col("feature_first_activity_date").alias("d")
    )
    days = a.select("actor_id", "d").distinct()
    nxt = days.withColumn("next_d", F.lead("d").over(Window.partitionBy("actor_id").orderBy("d")))
    src = a.join(nxt, ["actor_id", "d"]).where(F.col("next_d").isNotNull()).select(
        "actor_id", F.col("feature_name").alias("from_feature"), "next_d"
    )
    dst = a.select("actor_id", F.col("feature_name").alias("to_feature"), F.col("d").alias("next_d"))
    return (
        src.join(dst, ["actor_id", "next_d"])
        .groupBy("from_feature", "to_feature")
        .agg(F.count("actor_id").alias("users"))
    )


def time_to_first_use(feature_base: DataFrame) -> DataFrame:
    """Per feature: days from sign-up to first use (min, lower median, max) and
    the share of first uses before sign-up."""
    rows = (
        feature_base.where(F.col("feature_name").isNotNull())
        .select("actor_id", "onb_date", "feature_name", "feature_first_activity_date")
        .distinct()
        .withColumn("days", day_offset(F.col("feature_first_activity_date"), F.col("onb_date")))
    )
    return rows.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("days").cast("int").alias("min_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
        (F.count(F.when(F.col("days") < 0, 1)) / F.count(F.lit(1))).alias("share_before_onboarding"),
    )


def adoption_by_onboarding_month(cohort: DataFrame, feature_base: DataFrame) -> DataFrame:
    """Per sign-up month and feature: adopters, adopters within 30 days, adoption rate."""
    sizes = cohort.select("onb_month", "actor_id").distinct().groupBy("onb_month").agg(
        F.count("actor_id").alias("cohort_users")
    )
    within = day_offset(F.col("feature_first_activity_date"), F.col("onb_date")).between(0, 30)
    per_actor = (
        feature_base.where(F.col("feature_name").isNotNull())
        .groupBy("onb_month", "feature_name", "actor_id")
        .agg(_flag(within).alias("in_30d"))
    )
    counts = per_actor.groupBy("onb_month", "feature_name").agg(
        F.count("actor_id").alias("adopters"), F.sum("in_30d").cast("long").alias("adopters_30d")
    )
    return counts.join(sizes, "onb_month").select(
        "onb_month", "feature_name", "cohort_users", "adopters", "adopters_30d",
        (F.col("adopters") / F.col("cohort_users")).alias("adoption_rate"),
    )


def acquisition_channel(acquisition: DataFrame) -> DataFrame:
    """Channel (and platform) per actor: those of the earliest sign-up (ties: smallest non-NULL channel)."""
    first = (
        acquisition.where(F.col("account_created_at_ist").isNotNull())
        .groupBy("actor_id")
        .agg(F.min(F.struct(
            F.col("account_created_at_ist").alias("t"),
            F.col("acquisition_channel").isNull().alias("missing"),
            F.col("acquisition_channel").alias("channel"),
            F.col("platform").alias("platform"),
        )).alias("m"))
    )
    return first.select("actor_id", F.col("m.channel").alias("channel"), F.col("m.platform").alias("platform"))


def adoption_by_channel(cohort: DataFrame, acquisition: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Per acquisition channel and feature: adopters among cohort users and the rate."""
    members = (
        cohort.select("actor_id").distinct()
        .join(acquisition_channel(acquisition), "actor_id", "left")
        .select("actor_id", F.coalesce("channel", F.lit("UNKNOWN")).alias("channel"))
    )
    sizes = members.groupBy("channel").agg(F.count("actor_id").alias("cohort_users"))
    adopters = (
        adoptions.where(F.col("feature_name").isNotNull())
        .select("actor_id", "feature_name")
        .join(members, "actor_id")
        .groupBy("channel", "feature_name")
        .agg(F.count("actor_id").alias("adopters"))
    )
    return adopters.join(sizes, "channel").select(
        "channel", "feature_name", "cohort_users", "adopters",
        (F.col("adopters") / F.col("cohort_users")).alias("adoption_rate"),
    )


def feature_monthly_active_users(activity: DataFrame) -> DataFrame:
    """Per feature and month: active users, new users and active user-days."""
    month = F.trunc("feature_activity_date", "month")
    per_actor = (
        activity.withColumn("activity_month", month)
        .groupBy("feature_name", "activity_month", "actor_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            _flag(F.trunc("feature_first_activity_date", "month") == F.col("activity_month")).alias("is_new"),
        )
    )
    return per_actor.groupBy("feature_name", "activity_month").agg(
        F.count("actor_id").alias("active_users"),
        F.sum("is_new").cast("long").alias("new_users"),
        F.sum("days").cast("long").alias("active_days"),
    )


def post_adoption_retention_curve(adoptions: DataFrame, daily: DataFrame, weeks: int = 13) -> DataFrame:
    """Per feature and week 0..weeks-1 after first use: share of adopters with savings activity."""
    a = adoptions.where(F.col("feature_name").isNotNull()).select("actor_id", "feature_name", "feature_first_activity_date")
    sizes = a.groupBy("feature_name").agg(F.count("actor_id").alias("adopters"))
    d = daily.where((F.col("txn_count") > 0) & F.col("txn_date").isNotNull()).select(
        F.col("actor_id").alias("d_actor"), "txn_date"
    )
    off = day_offset(F.col("txn_date"), F.col("feature_first_activity_date"))
    active = (
        a.join(d, (F.col("actor_id") == F.col("d_actor")) & off.between(0, 7 * weeks - 1))
        .select("feature_name", "actor_id", F.floor(off / 7).cast("int").alias("week"))
        .distinct()
        .groupBy("feature_name", "week")
        .agg(F.count("actor_id").alias("retained"))
    )
    grid = sizes.select("feature_name", "adopters", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    return grid.join(active, ["feature_name", "week"], "left").select(
        "feature_name",
        F.col("week").cast("int").alias("week"),
        "adopters",
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("adopters")).alias("retention"),
    )


def window_coverage_audit(adoptions: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per feature: adopters whose comparison windows lie fully inside the period."""
    first = F.col("feature_first_activity_date")

    def inside(days: int) -> Column:
        return (F.date_sub(first, days) >= F.lit(cfg.start)) & (F.date_add(first, days) <= F.lit(cfg.end))

    out = adoptions.where(F.col("feature_name").isNotNull()).groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("adopters"),
        F.count(F.when(inside(60), 1)).alias("full_30_60"),
        F.count(F.when(inside(90), 1)).alias("full_61_90"),
    )
    return out.withColumn("share_full_30_60", safe_ratio(F.col("full_30_60"), F.col("adopters")))


def feature_uptake_curve(
    cohort: DataFrame, adoptions: DataFrame, days: tuple[int, ...] = (30, 90, 180, 365), cfg: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per feature and day: users followed that long since joining, and the share who started the feature by then (Kaplan-Meier).

    Users are followed from their first sign-up to their first use, or to the
    period's end. Those who used a feature before joining are left out of its
    curve. Users are never paired with features they don't use: how many are
    followed for a number of days is the count of all users, less those with the
    feature, plus the latter up to their first use. All three are histograms by day.
    """
    users = cohort.groupBy("actor_id").agg(F.min("onb_date").alias("joined"))
    whole = F.date_diff(F.lit(cfg.end), "joined")
    starts = adoptions.where("feature_name is not null").join(users, "actor_id").select(
        "feature_name", whole.alias("whole"), F.date_diff("feature_first_activity_date", "joined").alias("used")
    )
    seen = starts.where("used <= whole")
    # One entry for each day of the period at most.
    everyone = users.groupBy(whole.alias("t")).agg(F.count("*").alias("followed")).agg(F.collect_list(F.struct("t", "followed"))).scalar()
    zero = F.lit(0).cast("long")
    marks = F.transform(F.array(*map(F.lit, days)), lambda t: F.struct(t.alias("t"), zero.alias("followed")))
    followed = (
        starts.select("feature_name").distinct()
        .select("feature_name", F.explode(F.concat(everyone, marks)).alias("d")).select("feature_name", "d.*", zero.alias("started"))
        .unionByName(seen.groupBy("feature_name", F.col("whole").alias("t")).agg((-F.count("*")).alias("followed")).withColumn("started", zero))
        .unionByName(seen.where("used >= 0").groupBy("feature_name", F.col("used").alias("t")).agg(F.count("*").alias("followed"), F.count("*").alias("started")))
    )
    by_day = followed.groupBy("feature_name", "t").agg(F.sum("followed").alias("followed"), F.sum("started").alias("started"))
    at_risk = by_day.withColumn("users", F.sum("followed").over(Window.partitionBy("feature_name").orderBy(F.desc("t"))))
    upto = at_risk.select("*", F.explode(F.array(*map(F.lit, days))).alias("day")).where("t <= day")
    curve = upto.groupBy("feature_name", "day").agg(
        F.sum(F.when(F.col("t") == F.col("day"), F.col("users"))).alias("users_followed"),
        F.product(F.when(F.col("started") > 0, 1 - F.col("started") / F.col("users")).otherwise(1.0)).alias("unstarted"),
    )
    return curve.select("feature_name", "day", "users_followed", F.when(F.col("users_followed") > 0, 1 - F.col("unstarted")).alias("uptake"))


def feature_adoption_funnel(cohort: DataFrame, activity: DataFrame) -> DataFrame:
    """Per feature: users who tried it, used it on 2 or more days and in 2 or more months, and their shares of the cohort."""
    users = activity.groupBy("feature_name", "actor_id").agg(
        F.min("feature_activity_date").alias("first"), F.max("feature_activity_date").alias("last")
    )
    # Two different first and last days, or months, are all that the stages need.
    reached = {
        "tried": F.lit(True), "2_days": F.col("first") < F.col("last"), "2_months": F.trunc("first", "month") < F.trunc("last", "month"),
    }
    counts = users.groupBy("feature_name").agg(*[F.count_if(test).alias(f"users_{stage}") for stage, test in reached.items()])
    total = cohort.select(F.count_distinct("actor_id")).scalar()
    shares = [F.try_divide(F.col(f"users_{stage}"), F.col("cohort_users")).alias(f"share_{stage}") for stage in reached]
    return counts.select("feature_name", total.alias("cohort_users"), *[f"users_{s}" for s in reached]).select("*", *shares)
