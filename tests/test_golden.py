"""A hand-worked case for both derived tables and both reports.

Day 0 is 2024-06-01. Each actor pays by QR on day 0 and from the home screen on
the listed days; users 5-7 are excluded (closed, minimum KYC, fraud-blocked
before the cutoff), users 8 and 9 stay (block without a date, block after the
cutoff).
"""

import datetime as dt

import pytest

from uptake.operators import features as fe
from uptake.plans.analysis import Analysis
from tests.builders import day, signup, sources, txn, user

QR = "Pay - FiFed - UPI - QR Scan"
ANY = "Pay - via timeline (FiFed and TPAP)"


@pytest.fixture(scope="module")
def golden(spark):
    jan10, mar3, mar4 = dt.date(2024, 1, 10), dt.date(2024, 3, 3), dt.date(2024, 3, 4)
    plan = {
        1: (jan10, [-91, -90, -61, -60, -30, -29, 29, 30, 30, 60, 61, 70, 90, 91]),
        2: (mar3, [75, 75]),
        3: (mar4, [30, 75]),
        5: (jan10, []),
        6: (jan10, []),
        7: (jan10, []),
    }
    txns = []
    for actor, (_, other_days) in plan.items():
        txns.append(txn(actor, day(0), ui_entry_point="QR_CODE"))
        txns += [txn(actor, day(o)) for o in other_days]
    acquisition = [signup(a, d) for a, (d, _) in plan.items()] + [signup(a, jan10) for a in (4, 8, 9)]
    users = [user(a) for a in range(1, 10) if a not in (5, 6)]
    users += [user(5, account_closed_flag=1), user(6, current_kyc_level="Min KYC", onb_success_date=jan10)]
    risk = [
        {"actor_id": 7, "risk_status": "02. FRAUD_BLOCKED", "latest_risk_blocked_date": dt.date(2025, 5, 30)},
        {"actor_id": 8, "risk_status": "02. FRAUD_BLOCKED", "latest_risk_blocked_date": None},
        {"actor_id": 9, "risk_status": "02. FRAUD_BLOCKED", "latest_risk_blocked_date": dt.date(2025, 5, 31)},
    ]
    return Analysis(spark, sources=sources(spark, txns=txns, acquisition=acquisition, users=users, risk=risk))


def test_cohort(golden):
    assert sorted(r.actor_id for r in golden.cohort.collect()) == [1, 2, 3, 4, 8, 9]


def test_derived_table_sizes(golden):
    assert golden.pay_details.count() == 24
    assert golden.feature_base.count() == 25
    labels = {r.feature_name for r in golden.activity.select("feature_name").distinct().collect()}
    assert labels == {QR, ANY}


def test_cross_attach_report(golden):
    rows = [tuple(r) for r in golden.cross_attach_report().collect()]
    assert rows == [
        (None, 3, 0, 0, 0.0, 0.0, 0, 0.0, None),
        (QR, 3, 2, 4, 0.67, 1.33, 2, 0.67, 100.0),
        (ANY, 3, 0, 3, 0.0, 1.0, 3, 1.0, None),
    ]


def test_delayed_adopter_report(golden):
    report = golden.delayed_adopter_report()
    assert report.columns == [
        "feature_name", "M2_txns", "M2_users", "M2_avg_txns", "-M2_txns", "-M2_users", "-M2_avg_txns", "M2_percentage_change",
    ]
    assert [tuple(r) for r in report.collect()] == [
        (QR, 5, 2, 2.5, 2, 1, 2.0, 80.0),
        (ANY, 2, 1, 2.0, 0, 0, None, None),
    ]


def test_timeline_order(golden):
    rows = fe.feature_timeline(golden.feature_base).collect()
    keys = [(r.actor_id, r.feature_activity_date or dt.date.min) for r in rows]
    assert keys == sorted(keys)
