"""Edge cases of the legs, cohort, feature rules and reports (all rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, DayWindow
from uptake.operators import features as fe
from uptake.operators import impact as im
from uptake.operators import ledger as le
from uptake.plans.analysis import Analysis
from tests.builders import at, signup, sources, txn, user

JAN10 = dt.date(2024, 1, 10)


def _analysis(spark, cfg=DEFAULT_CONFIG, **tables):
    return Analysis(spark, cfg=cfg, sources=sources(spark, **tables))


def test_direction_tests_are_negative(spark):
    rows = [
        txn(1, JAN10, actor_to_id=2, account_to_type="SAVINGS", credit_debit="Both"),
        txn(1, JAN10, actor_to_id=2, account_to_type="SAVINGS", credit_debit=None),
        txn(1, JAN10, actor_to_id=2, account_to_type="SAVINGS", credit_debit=" DEBIT"),
    ]
    legs = le.savings_legs(sources(spark, txns=rows).pay_transactions).collect()
    both = [r for r in legs if r.credit_debit == "Both"]
    assert sorted(r.actor_id for r in both) == [1, 2]
    assert not [r for r in legs if r.credit_debit is None]
    # ' DEBIT' is not 'DEBIT' once upper-cased, so the receiver gets a leg too.
    assert sorted(r.actor_id for r in legs if r.credit_debit == " DEBIT") == [1, 2]


def test_credit_direction_test_is_case_sensitive(spark):
    rows = [
        txn(9, JAN10, actor_to_id=1, account_to_type="SAVINGS", account_from_type="EXTERNAL",
            credit_debit="Credit", ui_entry_point="QR_CODE"),
        txn(9, JAN10, actor_to_id=2, account_to_type="SAVINGS", account_from_type="EXTERNAL",
            credit_debit="CREDIT", ui_entry_point="QR_CODE"),
    ]
    a = _analysis(spark, txns=rows, acquisition=[signup(1, JAN10), signup(2, JAN10)], users=[user(1), user(2)])
    qr = a.rule_activity("savings_qr").collect()
    assert [r.actor_id for r in qr] == [2]


def test_period_tests_the_month_start(spark):
    cfg = DEFAULT_CONFIG.with_(start=dt.date(2024, 1, 15), end=dt.date(2024, 2, 15))
    rows = [txn(1, dt.date(2024, 1, 20)), txn(1, dt.date(2024, 2, 20))]
    legs = le.savings_legs(sources(spark, txns=rows).pay_transactions, cfg).collect()
    assert [r.txn_date for r in legs] == [dt.date(2024, 2, 20)]


def test_cohort_exclusions(spark):
    users = [
        user(1, current_kyc_level="Min KYC", onb_success_date=None),   # stays: no onboarding date
        user(2, current_kyc_level="Min KYC", onb_success_date=JAN10),  # excluded
        user(3, current_kyc_level="min kyc", onb_success_date=JAN10),  # stays: exact match only
        user(4, account_closed_flag=1),                                # excluded
        user(5, account_closed_flag=None),                             # stays
    ]
    risk = [
        {"actor_id": 6, "risk_status": "02. Fraud_Blocked", "latest_risk_blocked_date": dt.date(2024, 1, 1)},
        {"actor_id": 7, "risk_status": "03. CLEAR", "latest_risk_blocked_date": dt.date(2024, 1, 1)},
        {"actor_id": 8, "risk_status": "01. LEA_BLOCKED", "latest_risk_blocked_date": None},
    ]
    acq = [signup(a, JAN10) for a in range(1, 9)] + [signup(9, dt.date(2023, 9, 30))]
    a = _analysis(spark, acquisition=acq, users=users, risk=risk)
    assert sorted(r.actor_id for r in a.cohort.collect()) == [1, 3, 5, 7, 8]


def test_second_signup_doubles_rows_not_reports(spark):
    rows = [txn(1, JAN10 + dt.timedelta(days=d), ui_entry_point="QR_CODE") for d in (0, 40, 80)]
    once = _analysis(spark, txns=rows, acquisition=[signup(1, JAN10)], users=[user(1)])
    twice = _analysis(spark, txns=rows, acquisition=[signup(1, JAN10), signup(1, dt.date(2024, 1, 20)),
                                                     signup(1, JAN10)], users=[user(1)])
    assert twice.pay_details.count() == 2 * once.pay_details.count()
    assert twice.feature_base.count() == 2 * once.feature_base.count()
    assert once.cross_attach_report().collect() == twice.cross_attach_report().collect()
    assert once.delayed_adopter_report().collect() == twice.delayed_adopter_report().collect()


def test_credit_card_rule_needs_wider_account_types(spark):
    rows = [txn(1, JAN10, account_from_type="CREDIT CARD")]
    kw = dict(txns=rows, acquisition=[signup(1, JAN10)], users=[user(1)])
    assert _analysis(spark, **kw).rule_activity("tpap_credit_card").count() == 0
    wide = DEFAULT_CONFIG.with_(tpap_account_types=("TPAP ACCOUNT", "CREDIT CARD"))
    assert _analysis(spark, **kw).rule_activity("tpap_credit_card", wide).count() == 1


def test_upi_mapper_needs_both_dates(spark):
    utc = dt.timezone.utc
    events = [
        {"event_id": "e1", "user_id": 1, "event": "UpiNumberUnlinked", "timestamp": dt.datetime(2025, 1, 30, 1, tzinfo=utc),
         "date": dt.date(2025, 1, 30), "flow_name": "pay", "received_at": dt.datetime(2025, 1, 30, 2, tzinfo=utc)},
        {"event_id": "e2", "user_id": 2, "event": "UpiNumberUnlinked", "timestamp": dt.datetime(2025, 1, 30, 1, tzinfo=utc),
         "date": dt.date(2025, 1, 29), "flow_name": "pay", "received_at": dt.datetime(2025, 1, 30, 2, tzinfo=utc)},
        {"event_id": "e3", "user_id": 3, "event": "upinumberlinked", "timestamp": dt.datetime(2025, 2, 1, 1, tzinfo=utc),
         "date": dt.date(2025, 2, 1), "flow_name": "pay", "received_at": dt.datetime(2025, 2, 1, 2, tzinfo=utc)},
    ]
    a = _analysis(spark, events=events, acquisition=[signup(i, JAN10) for i in (1, 2, 3)], users=[user(i) for i in (1, 2, 3)])
    rows = a.rule_activity("upi_mapper").collect()
    assert [(r.actor_id, r.feature_activity_date) for r in rows] == [(1, dt.date(2025, 1, 30))]


def test_tags_mentioning_standing(spark):
    rows = [
        txn(1, JAN10, tags=["Outstanding_Bill"]),
        txn(2, JAN10, tags=["MERCHANT", "Standing Order"]),
        txn(3, JAN10, tags=None),
        txn(4, JAN10, tags=[]),
        txn(5, JAN10, tags=["MERCHANT", None]),
    ]
    a = _analysis(spark, txns=rows, acquisition=[signup(i, JAN10) for i in range(1, 6)], users=[user(i) for i in range(1, 6)])
    assert sorted(r.actor_id for r in a.rule_activity("standing_instructions").collect()) == [1, 2]


def test_tags_as_text_or_struct(spark):
    text = spark.createDataFrame([("standing order",), ("none",), (None,)], "tags string")
    assert text.where(fe._tags_mention("standing", text.schema)).count() == 1
    st = spark.createDataFrame([(("x", None),), (("y", "z"),)], "tags struct<standing:string,other:string>")
    # A struct's field names are part of its text, NULL fields included.
    assert st.where(fe._tags_mention("standing", st.schema)).count() == 2


def test_old_usage_is_an_adoption_but_not_delayed(spark):
    usage = [{"actor_id": 1, "daily_date": dt.date(2020, 1, 1), "product": "Pay", "feature": "Pay - Any", "usage_count": 1}]
    a = _analysis(spark, usage=usage, acquisition=[signup(1, JAN10)], users=[user(1)])
    anchors = a.adoptions.collect()
    assert [(r.feature_name, r.feature_first_activity_date) for r in anchors] == [("Pay - Any", dt.date(2020, 1, 1))]
    assert a.delayed.count() == 0
    assert [tuple(r)[:4] for r in a.pre_post.collect()] == [(1, "Pay - Any", dt.date(2020, 1, 1), 0)]


def test_self_transfer_counts(spark):
    same_day = txn(1, JAN10, transaction_id="SELF-1", actor_to_id=1, account_to_type="SAVINGS", credit_debit="Both",
                   debited_at_ist=at(JAN10, 10), credited_at_ist=at(JAN10, 11))
    late = JAN10 + dt.timedelta(days=5)
    across = txn(1, late, transaction_id="SELF-2", actor_to_id=1, account_to_type="SAVINGS", credit_debit="Both",
                 debited_at_ist=dt.datetime(late.year, late.month, late.day, 23, 59, 59),
                 credited_at_ist=at(late + dt.timedelta(days=1), 0))
    a = _analysis(spark, txns=[same_day, across], acquisition=[signup(1, JAN10)], users=[user(1)])
    daily = sorted((r.txn_date, r.txn_count) for r in a.daily.collect())
    assert daily == [(JAN10, 1), (late, 1), (late + dt.timedelta(days=1), 1)]


def test_leg_date_uses_settlement_then_creation(spark):
    rows = [
        txn(1, dt.date(2024, 2, 1), debited_at_ist=dt.datetime(2024, 1, 31, 23, 59, 59)),
        txn(1, dt.date(2024, 2, 1), debited_at_ist=None),
    ]
    legs = le.savings_legs(sources(spark, txns=rows).pay_transactions).collect()
    assert sorted(r.txn_date for r in legs) == [dt.date(2024, 1, 31), dt.date(2024, 2, 1)]


def test_exact_rounding(spark):
    schema = "actor_id bigint, feature_name string, feature_first_activity_date date, " \
             "txn_count_30_60_days_after long, txn_count_30_60_days_before long"
    first = dt.date(2024, 6, 1)
    rows = [(i, "F", first, 2 if i == 0 else 1, 0) for i in range(200)]
    rows += [(1000 + i, "G", first, 4 if i == 0 else 0, 49 if i == 0 else 0) for i in range(24)]
    report = {r.feature_name: r for r in im.cross_attach_impact(spark.createDataFrame(rows, schema)).collect()}
    assert report["F"].avg_txns_30_60_days_after_per_user == 1.01
    assert report["G"].avg_change_per_user == -1.88
    assert report["G"].percentage_change_per_user == -91.84


def test_overlapping_labels(spark):
    usage = [{"actor_id": 1, "daily_date": JAN10, "product": "PAY", "feature": "Pay - Debit - Off App - P2M - ENACH", "usage_count": 1}]
    rows = [txn(1, JAN10, ui_entry_point="INTENT_QR")]
    a = _analysis(spark, txns=rows, usage=usage, acquisition=[signup(1, JAN10)], users=[user(1)])
    labels = {r.feature_name for r in a.activity.collect()}
    assert labels == {
        "Pay - Debit - Off App - P2M - ENACH", "Pay - Off app", "Pay - P2M",
        "Pay - FiFed - UPI - QR Scan", "Pay - Intent", "Pay - via timeline (FiFed and TPAP)",
    }


def test_empty_inputs_keep_schemas(spark):
    a = _analysis(spark)
    outputs = [a.pay_details, a.feature_base, a.cross_attach_report(), a.delayed_adopter_report()]
    assert [o.count() for o in outputs] == [0, 0, 0, 0]
    assert len(a.pay_details.columns) == 19 and len(a.feature_base.columns) == 6
    assert len(outputs[2].columns) == 9 and len(outputs[3].columns) == 8


def test_custom_windows_exclude_day_zero(spark):
    adoptions = spark.createDataFrame([(1, "F", dt.date(2024, 6, 1))], "actor_id bigint, feature_name string, feature_first_activity_date date")
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 6, 1), 5), (1, dt.date(2024, 5, 31), 1), (1, dt.date(2024, 7, 1), 2), (1, dt.date(2024, 7, 2), 7)],
        "actor_id bigint, txn_date date, txn_count long",
    )
    counts = im.window_counts(adoptions, daily, DayWindow(-30, -1), DayWindow(1, 30), "b", "a").collect()[0]
    assert (counts.b, counts.a) == (1, 2)




def test_custom_rules_extend_the_feature_table(spark):
    rule = fe.FeatureRule("rtgs", "savings", "Pay - RTGS", lambda cfg, s: F.col("payment_protocol") == "RTGS")
    rows = [txn(1, JAN10, payment_protocol="RTGS")]
    a = Analysis(spark, sources=sources(spark, txns=rows, acquisition=[signup(1, JAN10)], users=[user(1)]),
                 rules=fe.DEFAULT_RULES + (rule,))
    labels = {r.feature_name for r in a.activity.collect()}
    assert "Pay - RTGS" in labels and "Pay - Bank transfer (non UPI)" in labels
    report = {r.feature_name for r in a.cross_attach_report().collect()}
    assert "Pay - RTGS" in report


def test_config_rejects_inconsistent_values():
    import pytest

    with pytest.raises(ValueError):
        DEFAULT_CONFIG.with_(start=dt.date(2025, 1, 1), end=dt.date(2024, 1, 1))
    with pytest.raises(ValueError):
        DEFAULT_CONFIG.with_(savings_account_types=())
    with pytest.raises(ValueError):
        DEFAULT_CONFIG.with_(blocked_statuses=("02. fraud_blocked",))
