"""Monthly training rows on hand-worked activity."""

import datetime as dt
from decimal import Decimal

from tests.builders import signup, sources, txn, user
from uptake.operators.snapshots import actor_monthly_snapshots
from uptake.plans.analysis import Analysis


def test_known_before_and_made_after_a_month_start(spark):
    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)

    def paid(d, amount):
        return txn(1, d, transaction_amount=Decimal(amount), payment_protocol="NEFT")

    a = Analysis(spark, sources=sources(spark, acquisition=[signup(1, dt.date(2024, 5, 31)), signup(2, june)], users=[user(1), user(2)], txns=[
        paid(june - dt.timedelta(91), 1), paid(june - dt.timedelta(90), 2), paid(june - dt.timedelta(30), 4), paid(june, 8),
        paid(june + dt.timedelta(89), 16), paid(june + dt.timedelta(90), 32),
    ]))
    rows = {(r.actor_id, r.snapshot_date): tuple(r)[2:] for r in actor_monthly_snapshots(a.savings_legs, a.label_adoptions, a.cohort).collect()}
    # Bank transfers count as two features: their own and any transaction.
    assert rows[1, june] == (1, 1, 2, Decimal(6), 30, 2, 2)
    assert rows[1, july] == (31, 1, 2, Decimal(12), 30, 2, 2)
    assert (2, june) not in rows and rows[2, july] == (30, 0, 0, Decimal(0), None, 0, 0)
    assert max(d for _, d in rows) == dt.date(2025, 4, 1)
