"""Approximate aggregates stay within their bounds; models beat chance on held-out users."""

import math
import os

from pyspark.sql import functions as F

from tests.builders import D0, day, signup, sources, txn, user
from tests.helpers import duck
from uptake.operators import models as mo
from uptake.operators.adoption import acquisition_channel
from uptake.operators.features import RULES_BY_NAME, rule_activity
from uptake.operators.ledger import ledger_legs
from uptake.plans import approximate, models
from uptake.plans.analysis import Analysis
from uptake.sources.scratch import stored


def test_approx_daily_transactors_within_five_percent(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    got = {r.txn_date: (r.users, r.legs) for r in approximate.approx_daily_transactors(spark, src).collect()}
    exact = Analysis(spark, src).savings_legs.where(F.col("actor_id").isNotNull()).groupBy("txn_date").agg(
        F.countDistinct("actor_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        users, legs = got[r.txn_date]
        assert legs == r.n and abs(users - r.u) <= 0.05 * r.u


def test_approx_feature_reach_within_five_percent(spark, data_root):
    src = os.path.join(data_root, "odd")
    a = Analysis(spark, src)
    got = {(r.feature_name, r.activity_month): r.users for r in approximate.approx_feature_reach(spark, src).collect()}
    exact = a.activity.groupBy("feature_name", F.trunc("feature_activity_date", "month").alias("m")).agg(
        F.countDistinct("actor_id").alias("u")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r.feature_name, r.m)] - r.u) <= 0.05 * r.u


def test_approx_quantiles_rank_error(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    rows = approximate.approx_amount_quantiles(spark, src).collect()
    _, exact = duck("SELECT payment_protocol, list(CAST(transaction_amount AS DOUBLE) ORDER BY transaction_amount) "
                    "FROM pay_transactions WHERE transaction_status = 'SUCCESS' GROUP BY 1", src)
    values = {p: v for p, v in exact}
    assert len(rows) == len(values)
    for r in rows:
        vals = values[r.payment_protocol]
        n = len(vals)
        assert r.rows == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = sum(x < v for x in vals) + 1, sum(x <= v for x in vals)
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_propensity_model_beats_chance(spark, data_root):
    src = os.path.join(data_root, "sf0.1")
    a = Analysis(spark, src)
    cfg, txns = a.cfg, a.src.pay_transactions
    frame = mo.propensity_frame(
        a.cohort, ledger_legs(txns, cfg.savings_account_types + cfg.tpap_account_types, cfg),
        a.src.fc_usage_base_static, a.src.app_events, a.src.user_base_fact,
        acquisition_channel(a.src.acquisition_details),
        rule_activity(RULES_BY_NAME["savings_qr"], txns, None, None, a.cohort, cfg),
    )
    scores = mo.adoption_propensity(stored(frame))
    auc = mo.area_under_roc(scores.where("holdout"))
    assert auc is not None and auc >= 0.6
    assert scores.count() == a.cohort.where(F.col("onb_date") <= "2024-12-31").count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_churn_model_beats_chance(spark, data_root):
    a = Analysis(spark, os.path.join(data_root, "sf0.1"))
    scores = mo.churn_model(stored(mo.churn_frame(a.adoptions, a.daily, a.onboarded, a.cfg.end)))
    auc = mo.area_under_roc(scores.where("holdout and churned is not null").withColumnRenamed("churn_score", "score"), "churned")
    assert auc is not None and auc >= 0.6


def test_propensity_ignores_user_rows_dated_later(spark):
    a = Analysis(spark, sources=sources(
        spark, acquisition=[signup(1, D0), signup(2, D0)],
        users=[user(1, onb_success_date=day(0), city_tier="TIER_1"), user(2, onb_success_date=day(31), city_tier="TIER_1")],
    ))
    legs = ledger_legs(a.src.pay_transactions, ("SAVINGS",), a.cfg)
    frame = mo.propensity_frame(
        a.cohort, legs, a.src.fc_usage_base_static, a.src.app_events, a.src.user_base_fact,
        acquisition_channel(a.src.acquisition_details), a.rule_activity("savings_qr"), cfg=a.cfg,
    )
    assert {r.actor_id: r.tier_1 for r in frame.collect()} == {1: 1, 2: 0}


def test_only_users_who_transacted_can_churn(spark):
    first = [txn(actor, D0, account_from_type="TPAP ACCOUNT", ui_entry_point="TIMELINE") for actor in (1, 2, 3)]
    a = Analysis(spark, sources=sources(
        spark, acquisition=[signup(actor, D0) for actor in (1, 2, 3)], users=[user(actor) for actor in (1, 2, 3)],
        txns=[*first, txn(2, day(-5)), txn(3, day(-5)), txn(3, day(90))],
    ))
    rows = mo.churn_frame(a.adoptions, a.daily, a.onboarded, a.cfg.end).where("feature_name = 'Pay - TPAP - UPI - Phone Number'").collect()
    assert {r.actor_id: r.churned for r in rows} == {1: None, 2: 1, 3: 0}


def test_anomaly_scores_match_direct_computation(spark, data_root):
    src = os.path.join(data_root, "odd")
    rows = models.transaction_anomaly_scores(spark, src).collect()
    by_actor = {}
    for r in rows:
        by_actor.setdefault(r.actor_id, []).append(r)
    for actor_rows in list(by_actor.values())[:200]:
        actor_rows.sort(key=lambda r: r.txn_date)
        for i, r in enumerate(actor_rows):
            assert r.prior_days == i
            prior = [x.txn_count for x in actor_rows[:i]]
            if len(prior) >= 2:
                mean = sum(prior) / len(prior)
                sd = math.sqrt(sum((x - mean) ** 2 for x in prior) / (len(prior) - 1))
                # A steady history counts as varying by the square root of its mean, and by one.
                assert abs(r.count_zscore - (r.txn_count - mean) / max(sd, math.sqrt(mean), 1)) < 1e-9


def test_sampled_estimate_brackets_full_report(spark, data_root):
    src = os.path.join(data_root, "sf0.1")
    est = {r.feature_name: r for r in models.sampled_cross_attach_estimate(spark, src).collect()}
    full = {r.feature_name: r for r in Analysis(spark, src).cross_attach_report().collect()}
    assert set(est) <= set(full)
    inside = sum(
        1 for f, r in est.items()
        if r.avg_change_ci_low is not None and r.avg_change_ci_low - 0.01 <= full[f].avg_change_per_user <= r.avg_change_ci_high + 0.01
    )
    assert inside >= 0.8 * len(est)
    held = [
        r.txns_before_ci_low <= full[f].total_txns_30_60_days_before <= r.txns_before_ci_high
        and r.users_ci_low <= full[f].total_users_with_feature <= r.users_ci_high
        for f, r in est.items()
    ]
    assert sum(held) >= 0.8 * len(est)


def test_matched_uplift_has_a_row_per_feature(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    rows = models.matched_adoption_uplift(spark, src).collect()
    features = {r.feature_name for r in Analysis(spark, src).adoptions.where(F.col("feature_name").isNotNull()).collect()}
    assert {r.feature_name for r in rows} == features
    for r in rows:
        assert r.matched_adopters <= r.adopters
        if r.uplift is not None:
            assert abs(r.uplift - (r.adopter_change - r.control_change)) < 1e-9
