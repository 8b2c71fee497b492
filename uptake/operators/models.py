"""Predictive and estimation jobs built on the adoption relations.

Features are aggregated per user and day before any join with the users they
describe, so a busy account adds at most one row per day. Models are Spark ML
pipelines (vector assembly, scaling, logistic regression), trained with
distributed gradient steps; scoring is a plain DataFrame transform.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.functions import day_offset, utc_date
from uptake.operators.features import UPI_MAPPER_EVENTS, pay_usage

# ------------------------------------------------------------------ helpers


def holdout_flag(actor: Column, buckets: int = 5) -> Column:
    """Deterministic train/holdout split by user: the holdout is ``actor_id mod buckets == 0``."""
    return F.pmod(actor, F.lit(buckets)) == 0


def _fit_logistic(train: DataFrame, feature_cols: list[str], category: str | None = None, label_col: str = "label"):
    """A fitted pipeline over numeric columns and, if given, one indicator per value of `category`."""
    named = []
    if category:
        named = [
            StringIndexer(inputCol=category, outputCol="category_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="category_index", outputCol="category_is", handleInvalid="keep"),
        ]
        feature_cols = [*feature_cols, "category_is"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=25, regParam=0.01)
    return Pipeline(stages=[*named, assembler, scaler, lr]).fit(train)


def _score(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("score", vector_to_array(F.col("probability"))[1])


def area_under_roc(scored: DataFrame, label_col: str = "label") -> float | None:
    """AUC of ``score`` against a 0/1 label, None when a class is missing."""
    counts = scored.groupBy(label_col).count().collect()
    if len(counts) < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=label_col, metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(label_col, F.col(label_col).cast("double")))


# ------------------------------------------------------ adoption propensity

PROPENSITY_FEATURES = [
    "legs", "active_days", "qr_legs", "timeline_legs", "intent_legs", "upi_legs", "tpap_legs",
    "log_amount", "usage_rows", "usage_features", "upi_events", "app_events",
    "tier_1", "tier_2", "tier_3", "android", "ios", "referral", "paid_social", "partner",
]


def _daily_leg_features(legs: DataFrame, cfg: AnalysisConfig) -> DataFrame:
    ui = F.lower(F.col("ui_entry_point"))
    is_savings = F.col("account_from_type").isin(*cfg.savings_account_types)
    return legs.where(F.col("actor_id").isNotNull()).groupBy("actor_id", F.col("txn_date").alias("day")).agg(
        F.count(F.when(is_savings, 1)).alias("legs"),
        F.count(F.when(ui.contains("qr"), 1)).alias("qr_legs"),
        F.count(F.when(F.col("ui_entry_point") == "TIMELINE", 1)).alias("timeline_legs"),
        F.count(F.when(ui.contains("intent"), 1)).alias("intent_legs"),
        F.count(F.when(F.col("payment_protocol") == "UPI", 1)).alias("upi_legs"),
        F.count(F.when(~is_savings, 1)).alias("tpap_legs"),
        F.sum(F.when(is_savings, F.col("transaction_amount"))).cast("double").alias("amount"),
    )


def propensity_frame(
    cohort: DataFrame,
    legs: DataFrame,
    usage: DataFrame,
    events: DataFrame,
    users: DataFrame,
    acquisition_channels: DataFrame,
    qr_days: DataFrame,
    last_onboarding: dt.date = dt.date(2024, 12, 31),
    cfg: AnalysisConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row per early cohort (actor_id, onb_date): first-month features and the label.

    Label: a savings QR payment day from onb_date + 31 to onb_date + 180.
    Features only use rows dated before onb_date + 31; a user row is dated by its
    onb_success_date. The KYC level is left out: only its current value is stored.
    """
    base = cohort.where(F.col("onb_date") <= F.lit(last_onboarding)).select("actor_id", "onb_date")
    horizon = F.date_add(F.col("onb_date"), 31)

    def before_horizon(daily: DataFrame, aggs: list[Column]) -> DataFrame:
        b = base.alias("b")
        joined = b.join(daily.alias("x"), (F.col("b.actor_id") == F.col("x.actor_id")) & (F.col("x.day") < horizon))
        return joined.groupBy("b.actor_id", "b.onb_date").agg(*aggs)

    leg_daily = _daily_leg_features(legs, cfg)
    leg_feats = before_horizon(leg_daily, [
        F.sum("legs").alias("legs"), F.count(F.when(F.col("legs") > 0, 1)).alias("active_days"),
        F.sum("qr_legs").alias("qr_legs"), F.sum("timeline_legs").alias("timeline_legs"),
        F.sum("intent_legs").alias("intent_legs"), F.sum("upi_legs").alias("upi_legs"),
        F.sum("tpap_legs").alias("tpap_legs"), F.log1p(F.coalesce(F.sum("amount"), F.lit(0.0))).alias("log_amount"),
    ])
    usage_daily = pay_usage(usage).groupBy("actor_id", F.col("daily_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("feature").alias("features")
    )
    usage_feats = before_horizon(usage_daily, [F.sum("rows").alias("usage_rows"), F.max("features").alias("usage_features")])
    event_daily = events.where(F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("actor_id"), utc_date(F.col("timestamp")).alias("day")
    ).agg(F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("event").isin(*UPI_MAPPER_EVENTS), 1)).alias("upi"))
    event_feats = before_horizon(event_daily, [F.sum("events").alias("app_events"), F.sum("upi").alias("upi_events")])

    q = qr_days.select(F.col("actor_id").alias("q_actor"), F.col("feature_activity_date").alias("q_day"))
    b = base.alias("b")
    off = day_offset(F.col("q_day"), F.col("b.onb_date"))
    labels = b.join(q, (F.col("b.actor_id") == F.col("q_actor")) & off.between(31, 180), "left_semi").select(
        "actor_id", "onb_date", F.lit(1).alias("label")
    )

    tiers = before_horizon(
        users.select("actor_id", "city_tier", F.col("onb_success_date").alias("day")),
        [F.max((F.col("city_tier") == f"TIER_{k}").cast("int")).alias(f"tier_{k}") for k in (1, 2, 3)],
    )
    channel = acquisition_channels.select(
        "actor_id",
        (F.lower(F.col("platform")) == "android").cast("int").alias("android"),
        (F.lower(F.col("platform")) == "ios").cast("int").alias("ios"),
        (F.col("channel") == "REFERRAL").cast("int").alias("referral"),
        (F.col("channel") == "PAID_SOCIAL").cast("int").alias("paid_social"),
        (F.col("channel") == "PARTNER").cast("int").alias("partner"),
    )
    frame = (
        base.join(leg_feats, ["actor_id", "onb_date"], "left")
        .join(usage_feats, ["actor_id", "onb_date"], "left")
        .join(event_feats, ["actor_id", "onb_date"], "left")
        .join(labels, ["actor_id", "onb_date"], "left")
        .join(tiers, ["actor_id", "onb_date"], "left")
        .join(channel, "actor_id", "left")
    )
    return frame.na.fill(0, PROPENSITY_FEATURES + ["label"])


def adoption_propensity(frame: DataFrame) -> DataFrame:
    """Train on users outside the holdout; the frame with everyone's `score` and `holdout`.

    Training passes over `frame` many times: give it a stored one.
    """
    frame = frame.withColumn("holdout", holdout_flag(F.col("actor_id")))
    model = _fit_logistic(frame.where(~F.col("holdout")), PROPENSITY_FEATURES)
    return _score(model, frame).select("actor_id", "onb_date", "label", "holdout", "score")


# ------------------------------------------------------------ churn model

CHURN_FEATURES = ["days_30", "txns_30", "txns_90", "days_since_onboarding", "features_before"]


def churn_frame(adoptions: DataFrame, daily: DataFrame, onboarded: DataFrame, data_end: dt.date) -> DataFrame:
    """Per first use: activity before it and whether the user stopped transacting after it.

    ``churned`` is 1 when the user has no savings transaction on days 1..90
    after first use, NULL when those 90 days extend past `data_end` or when there
    was nothing to stop: no savings transaction from 90 days before to first use.
    """
    a = adoptions.where(F.col("feature_name").isNotNull()).select("actor_id", "feature_name", "feature_first_activity_date")
    d = daily.where(F.col("txn_date").isNotNull() & (F.col("txn_count") > 0)).select(
        F.col("actor_id").alias("d_actor"), "txn_date", "txn_count"
    )
    off = day_offset(F.col("txn_date"), F.col("feature_first_activity_date"))
    joined = a.join(d, (F.col("actor_id") == F.col("d_actor")) & off.between(-90, 90), "left")
    per = joined.groupBy("actor_id", "feature_name", "feature_first_activity_date").agg(
        F.count(F.when(off.between(-30, -1), 1)).alias("days_30"),
        F.coalesce(F.sum(F.when(off.between(-30, -1), F.col("txn_count"))), F.lit(0)).alias("txns_30"),
        F.coalesce(F.sum(F.when(off.between(-90, -1), F.col("txn_count"))), F.lit(0)).alias("txns_90"),
        F.count(F.when(off.between(-90, 0), 1)).alias("days_up_to"),
        F.count(F.when(off.between(1, 90), 1)).alias("days_after"),
    )
    onb = onboarded.groupBy("actor_id").agg(F.min("onb_date").alias("onb_date"))
    earlier = Window.partitionBy("actor_id").orderBy(F.unix_date("feature_first_activity_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    out = (
        per.join(onb, "actor_id", "left")
        .withColumn("days_since_onboarding",
                    F.coalesce(day_offset(F.col("feature_first_activity_date"), F.col("onb_date")), F.lit(0)))
        .withColumn("features_before", F.count(F.lit(1)).over(earlier))
        .withColumn("churned", F.when((F.date_add("feature_first_activity_date", 90) <= F.lit(data_end)) & (F.col("days_up_to") > 0),
                                      (F.col("days_after") == 0).cast("int")))
    )
    return out.na.fill(0, CHURN_FEATURES)


def churn_model(frame: DataFrame) -> DataFrame:
    """Train on observed first uses of users outside the holdout; every first use with its `churn_score` and `holdout`.

    Training passes over `frame` many times: give it a stored one.
    """
    frame = frame.withColumn("holdout", holdout_flag(F.col("actor_id")))
    observed = frame.where(F.col("churned").isNotNull()).withColumnRenamed("churned", "label")
    model = _fit_logistic(observed.where(~F.col("holdout")), CHURN_FEATURES, category="feature_name")
    return _score(model, frame).select(
        "actor_id", "feature_name", "feature_first_activity_date", "churned", "holdout", F.col("score").alias("churn_score")
    )


# -------------------------------------------------------- anomaly scores

def transaction_anomaly_scores(legs: DataFrame, min_history: int = 5, threshold: float = 3.0) -> DataFrame:
    """Per (actor, day) of savings activity: z-scores of the day's transactions
    and amount against the user's earlier active days."""
    daily = (
        legs.where(F.col("actor_id").isNotNull())
        .select("actor_id", "txn_date", "transaction_id", "transaction_amount")
        .distinct()
        .groupBy("actor_id", "txn_date")
        .agg(F.count("transaction_id").alias("txn_count"), F.sum("transaction_amount").cast("double").alias("amount"))
    )
    hist = Window.partitionBy("actor_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)

    def z(col: str) -> Column:
        # A steady history still varies by chance: at least by the square root of its mean, and by one.
        mean = F.avg(col).over(hist)
        return (F.col(col) - mean) / F.greatest(F.stddev_samp(col).over(hist), F.sqrt(F.abs(mean)), F.lit(1.0))

    scored = daily.select(
        "actor_id", "txn_date", "txn_count", "amount",
        F.count(F.lit(1)).over(hist).alias("prior_days"),
        z("txn_count").alias("count_zscore"),
        z("amount").alias("amount_zscore"),
    )
    score = F.greatest(F.abs("count_zscore"), F.abs("amount_zscore"))
    return scored.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.coalesce((F.col("prior_days") >= min_history) & (score > threshold), F.lit(False))
    )


# ------------------------------------------------------- matched uplift

def _bucket(c: Column) -> Column:
    """Logarithmic classes without a top: 0, 1-2, 3-6, 7-14, and so on."""
    return F.when(c <= 0, 0).otherwise(F.floor(F.log2(c + F.lit(1.0))).cast("int"))


def monthly_pseudo_windows(cohort: DataFrame, daily: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Before/after counts of every cohort user around the 15th of each month of the period.

    These are the control observations: a user's activity around a date on
    which nothing in particular happened to them. Each daily row lands in the
    windows of at most a few month anchors, so the work is linear in the rows.
    """
    months = cohort.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(cfg.start), F.lit(cfg.end), F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    users = cohort.groupBy("actor_id").agg(F.min("onb_month").alias("onb_month"))
    d = daily.where(F.col("txn_date").isNotNull())
    # Candidate anchors of a day: months whose 15th lies within the windows.
    reach = max(abs(cfg.before.lo), abs(cfg.after.hi))
    cand = d.select(
        "actor_id", "txn_date", "txn_count",
        F.explode(F.sequence(
            F.trunc(F.date_sub("txn_date", reach + 14), "month"),
            F.trunc(F.date_add("txn_date", reach), "month"),
            F.expr("INTERVAL 1 MONTH"),
        )).alias("m"),
    ).join(months, "m", "left_semi")
    off = day_offset(F.col("txn_date"), F.date_add("m", 14))
    windows = cand.groupBy("actor_id", "m").agg(
        F.sum(F.when(off.between(cfg.before.lo, cfg.before.hi), F.col("txn_count")).otherwise(0)).alias("before"),
        F.sum(F.when(off.between(cfg.after.lo, cfg.after.hi), F.col("txn_count")).otherwise(0)).alias("after"),
    )
    user_months = users.select("actor_id", "onb_month", F.explode(F.sequence(
        F.lit(cfg.start), F.lit(cfg.end), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return user_months.join(windows, ["actor_id", "m"], "left").na.fill(0, ["before", "after"])


def matched_adoption_uplift(pre_post: DataFrame, cohort: DataFrame, controls: DataFrame) -> DataFrame:
    """Per feature: adopters' change in savings transactions minus that of matched non-adopters.

    Strata are (month of first use, sign-up month, activity bucket in the
    before window). Controls of a stratum are cohort users' month windows in
    that month and bucket, excluding users who adopted the feature by the end
    of that month's after window; their statistics are all users' sums minus
    the adopters', so no user-by-feature grid is built.
    """
    onb = cohort.groupBy("actor_id").agg(F.min("onb_month").alias("onb_month"))
    adopters = (
        pre_post.where(F.col("feature_name").isNotNull())
        .join(onb, "actor_id")
        .select(
            "actor_id", "feature_name", "onb_month",
            F.trunc("feature_first_activity_date", "month").alias("m"),
            "feature_first_activity_date",
            F.col("txn_count_30_60_days_before").alias("before"),
            F.col("txn_count_30_60_days_after").alias("after"),
        )
        .withColumn("bucket", _bucket(F.col("before")))
    )
    ctl = controls.withColumn("bucket", _bucket(F.col("before"))).withColumn("change", F.col("after") - F.col("before"))
    strata = ["m", "onb_month", "bucket"]
    all_stats = ctl.groupBy(*strata).agg(F.count(F.lit(1)).alias("n_all"), F.sum("change").alias("sum_all"))
    # Month windows of adopters who had already adopted by the end of that window.
    adopted_by = adopters.select("actor_id", "feature_name", "feature_first_activity_date").join(ctl, "actor_id").where(
        F.col("feature_first_activity_date") <= F.date_add(F.col("m"), 74)
    )
    excluded = adopted_by.groupBy("feature_name", *strata).agg(
        F.count(F.lit(1)).alias("n_ex"), F.sum("change").alias("sum_ex")
    )
    feature_strata = adopters.select("feature_name", *strata).distinct()
    control_stats = (
        feature_strata.join(all_stats, strata, "left")
        .join(excluded, ["feature_name", *strata], "left")
        .select(
            "feature_name", *strata,
            (F.coalesce("n_all", F.lit(0)) - F.coalesce("n_ex", F.lit(0))).alias("controls"),
            (F.coalesce("sum_all", F.lit(0)) - F.coalesce("sum_ex", F.lit(0))).alias("control_change_sum"),
        )
    )
    matched = adopters.join(control_stats, ["feature_name", *strata]).withColumn(
        "control_change", F.when(F.col("controls") > 0, F.col("control_change_sum") / F.col("controls"))
    )
    return matched.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("adopters"),
        F.count("control_change").alias("matched_adopters"),
        F.avg(F.when(F.col("control_change").isNotNull(), F.col("after") - F.col("before"))).alias("adopter_change"),
        F.avg("control_change").alias("control_change"),
        F.avg(F.col("after") - F.col("before") - F.col("control_change")).alias("uplift"),
        F.sum(F.when(F.col("control_change").isNotNull(), F.col("controls"))).alias("control_windows"),
    ).orderBy("feature_name")


# ------------------------------------------------------ sampled estimate

def sampled_cross_attach_estimate(pre_post: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Cross-attach estimates from a sample of cohort users, with 95% intervals.

    Users (not rows) are sampled, by a hash of their id: every run takes the same
    ones, and the planner applies the test to the ledger before any shuffle.
    Totals are scaled by 1/fraction. Their intervals allow for the users left out:
    each was taken with the same chance, so a total's variance is estimated by
    (1 - fraction) / fraction^2 times the sampled sum of squares. The interval of
    the average change is the normal interval over the sampled first uses.
    """
    rows = pre_post.where(F.pmod(F.xxhash64("actor_id"), F.lit(1000)) < round(1000 * fraction)).withColumn(
        "change", F.col("txn_count_30_60_days_after") - F.col("txn_count_30_60_days_before")
    )
    g = rows.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("sampled_users"),
        F.sum("txn_count_30_60_days_before").alias("b"),
        F.sum("txn_count_30_60_days_after").alias("a"),
        F.sum(F.col("txn_count_30_60_days_before").cast("double") ** 2).alias("b2"),
        F.sum(F.col("txn_count_30_60_days_after").cast("double") ** 2).alias("a2"),
        F.avg("change").alias("avg_change_per_user"),
        F.stddev_samp("change").alias("sd"),
    )

    def bounds(total: str, squares: str | Column, name: str) -> list[Column]:
        """The interval of a scaled total, which is never below what the sample holds."""
        within = F.lit(1.96 * (1 - fraction) ** 0.5) * F.sqrt(squares)
        return [
            F.greatest(F.col(total).cast("double"), (F.col(total) - within) / fraction).alias(f"{name}_ci_low"),
            ((F.col(total) + within) / fraction).alias(f"{name}_ci_high"),
        ]

    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("sampled_users"))
    return g.select(
        "feature_name",
        "sampled_users",
        F.lit(fraction).alias("sample_fraction"),
        F.round(F.col("sampled_users") / F.lit(fraction)).cast("long").alias("estimated_users"),
        F.round(F.col("b") / F.lit(fraction)).cast("long").alias("estimated_txns_before"),
        F.round(F.col("a") / F.lit(fraction)).cast("long").alias("estimated_txns_after"),
        "avg_change_per_user",
        (F.col("avg_change_per_user") - half).alias("avg_change_ci_low"),
        (F.col("avg_change_per_user") + half).alias("avg_change_ci_high"),
        *bounds("sampled_users", "sampled_users", "users"),
        *bounds("b", "b2", "txns_before"),
        *bounds("a", "a2", "txns_after"),
    ).orderBy(F.col("feature_name").asc_nulls_first())

