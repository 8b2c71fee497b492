"""Adopters' savings and linked-app transactions around first use, on hand-worked rows."""

from tests.builders import D0, day, signup, sources, txn
from uptake.operators.shift import adopter_channel_shift
from uptake.plans.analysis import Analysis


def test_shift_around_first_use(spark):
    app = {"account_from_type": "TPAP ACCOUNT"}
    phone = {**app, "ui_entry_point": "TIMELINE"}
    both_ways = txn(1, day(-30), transaction_id="B")
    a = Analysis(spark, sources=sources(spark, acquisition=[signup(1, D0), signup(1, day(2)), signup(2, D0)], txns=[
        txn(1, D0, **phone), txn(1, day(9), **phone), both_ways, both_ways, {**both_ways, **app}, txn(1, day(-60)), txn(1, day(-61)), txn(1, day(-29)),
        txn(1, day(30), **app), txn(1, day(60), **app), txn(1, day(61), **app), txn(1, day(45)),
        txn(2, D0, **phone), txn(3, D0, **phone), txn(3, day(40), **app), txn(2, D0, **app, ui_entry_point="QR_SCAN"),
    ]))
    found = {r.feature_name: r[1:] for r in adopter_channel_shift(a.src.pay_transactions, a.cohort).collect()}
    assert found == {
        "Pay - TPAP - UPI - Phone Number": (2, 2, 1, 1, 2, 1 / 3, 2 / 3, 2 / 3 - 1 / 3),
        "Pay - TPAP - UPI - QR Scan": (1, 0, 0, 0, 0, None, None, None),
    }
