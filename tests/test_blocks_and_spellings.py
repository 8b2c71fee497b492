"""Payments during risk blocks, and misread spellings, on hand-worked rows."""

from decimal import Decimal

from tests.builders import D0, at, day, sources, txn
from uptake.operators.blocks import payments_under_block
from uptake.operators.spellings import text_near_misses

LEA, FRAUD = "01. LEA_BLOCKED", "02. fraud_blocked"


def decision(actor, d, status, hour=10):
    return {"actor_id": actor, "risk_status": status, "updated_at_ist": at(d, hour)}


def test_payments_in_each_blocked_period(spark):
    five = Decimal("5.00")
    repeated = txn(1, day(2), transaction_id="R", transaction_amount=five)
    src = sources(spark, risk=[
        # Two blocks in a row are one period; at day 4 the greater status of two, which does not block, counts.
        decision(1, D0, LEA), decision(1, day(1), FRAUD), decision(1, day(4), LEA), decision(1, day(4), "03. CLEARED"), decision(1, day(6), LEA),
        decision(1, day(6), LEA), decision(2, D0, None), decision(3, D0, FRAUD), {"actor_id": 4, "risk_status": LEA}, decision(None, D0, LEA),
    ], txns=[
        txn(1, day(-1), transaction_amount=five), txn(1, D0, transaction_amount=five), repeated, repeated, txn(1, day(4), transaction_amount=five),
        txn(1, day(7)), txn(2, day(1)), txn(1, day(3), transaction_status="FAILED"), txn(1, day(3), credit_debit="CREDIT"), txn(None, day(3)),
    ])
    found = {(r.actor_id, r.blocked_from): (r.blocked_until, r.transactions, r.amount) for r in payments_under_block(src.pay_transactions, src.risk_indicators).collect()}
    assert found == {
        (1, at(D0)): (at(day(4)), 2, Decimal("10.00")),
        (1, at(day(6))): (None, 1, Decimal(0)),
        (3, at(D0)): (None, 0, Decimal(0)),
    }


def test_misread_spellings(spark):
    src = sources(
        spark,
        txns=[txn(1, D0, transaction_status=s, credit_debit=c) for s, c in [("Success", "debit"), ("Success", " Debit"), ("SUCCESS", None), ("SUCCESSFUL", "BOTH")]],
        risk=[decision(1, D0, "01. lea_blocked"), decision(1, D0, "01. LEA_BLOCKED ")],
        usage=[{"product": "PAY", "feature": "pay - debit - off app - p2m - enach"}, {"product": "pay\t", "feature": "Pay - Any"}],
    )
    found = {(r.column_name, r.expected, r.stored_value): r.row_count for r in text_near_misses(src).collect()}
    enach = "pay - debit - off app - p2m - enach"
    assert found == {
        ("transaction_status", "SUCCESS", "Success"): 2,
        ("credit_debit", "DEBIT", " Debit"): 1,
        ("risk_status", "01. LEA_BLOCKED", "01. LEA_BLOCKED "): 1,
        ("feature", "Pay - Debit - Off App - P2M - ENACH", enach): 1,
        ("feature", "Off App", enach): 1,
        ("feature", "P2M", enach): 1,
        ("product", "pay", "pay\t"): 1,
    }
