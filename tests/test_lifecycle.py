"""Hand-worked cases of late ledger rows, uptake curves, user movements, recurring payments, agreement of sources, campaigns and feature rules.

All users and payments are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.builders import signup, sources, txn, user
from uptake.operators import activity as ac
from uptake.operators import adoption as ad
from uptake.operators import campaign as ca
from uptake.operators import quality as qa
from uptake.operators.recurring import recurring_payment_candidates
from uptake.plans.analysis import Analysis
from uptake.plans.campaign import campaign_hits, next_feature_campaign
from uptake.plans.tables import LEDGER_CLOSED, MonthlyPayDetails
from uptake.sources import TableStore
from pyspark.sql import functions as F

JAN = dt.date(2024, 1, 10)


def month(number: int, day: int = 5) -> dt.date:
    """Day of a month counted from January 2024."""
    return dt.date(2024 + (number - 1) // 12, (number - 1) % 12 + 1, day)


def bag(df):
    return sorted(map(str, df.collect()))


def test_late_rows_rewrite_only_their_months(spark, tmp_path):
    late = dt.datetime(2025, 7, 3)
    txns = [txn(1, month(2)), txn(1, month(2)), txn(1, month(3)), txn(2, month(4)), txn(9, month(5), updated_at_ist=late)]
    txns += [txn(1, month(3), updated_at_ist=late), txn(3, month(6), updated_at_ist=late), txn(2, month(4), updated_at_ist=late, transaction_status="FAILED")]
    src = sources(spark, txns=txns, acquisition=[signup(a, JAN) for a in (1, 2, 3, 4)] + [signup(2, month(2))], users=[user(a) for a in (1, 2, 3, 4)])
    a = Analysis(spark, sources=src)
    is_late = F.col("updated_at_ist") >= F.lit(LEDGER_CLOSED)
    store = TableStore(spark, str(tmp_path))
    table = MonthlyPayDetails(store, a.cohort)
    table.build(src.pay_transactions.where(~is_late))
    first, files = bag(table.read()), {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    assert len(first) == 2 + 1 + 2 + 2
    assert table.add_late(src.pay_transactions, is_late) == [month(3, 1), month(6, 1), None]
    # User 3 has a leg now; user 4 still has none. Only three months were written.
    assert bag(table.read()) == bag(a.pay_details) != first
    assert {f: f.stat().st_mtime_ns for f in files} == files
    written = {f.parent.name for f in set(tmp_path.rglob("*.parquet")) - set(files) if "txn_month" in f.parent.name}
    assert written == {"txn_month=2024-03-01", "txn_month=2024-06-01", "txn_month=__HIVE_DEFAULT_PARTITION__"}
    assert table.add_late(src.pay_transactions, is_late) == [month(3, 1), month(6, 1)]
    assert bag(table.read()) == bag(a.pay_details)
    assert table.add_late(src.pay_transactions, F.lit(False)) == []


def test_uptake_allows_for_recent_joiners(spark):
    """Days followed: 1, 2 and 3 start after 10, 20 and 40 days; 4 is followed for 25, 5 for 500; 6 used it before joining."""
    end = dt.date(2025, 6, 30)
    joined = {1: month(1), 2: month(1), 3: month(1), 4: end - dt.timedelta(25), 5: end - dt.timedelta(500), 6: month(1)}
    cohort = spark.createDataFrame([(a, d) for a, d in joined.items()] + [(1, month(9))], "actor_id long, onb_date date")
    uses = [(a, "X", joined[a] + dt.timedelta(n)) for a, n in ((1, 10), (2, 20), (3, 40), (6, -1))] + [(5, "Y", dt.date(2025, 7, 1)), (4, None, None)]
    adoptions = spark.createDataFrame(uses, "actor_id long, feature_name string, feature_first_activity_date date")
    found = {(r.feature_name, r.day): (r.users_followed, r.uptake) for r in ad.feature_uptake_curve(cohort, adoptions, days=(5, 30, 90, 900)).collect()}
    half = 1 - (1 - 1 / 5) * (1 - 1 / 4)
    assert found["X", 5] == (5, 0.0)
    assert found["X", 30] == (2, pytest.approx(half, abs=1e-12))
    assert found["X", 90] == (1, pytest.approx(1 - (1 - half) * (1 - 1 / 2), abs=1e-12))
    assert found["X", 900] == (0, None)
    assert found["Y", 5] == (6, 0.0)


def test_every_user_moves_once_a_month(spark):
    months = {1: (1, 2, 3), 2: (1, 3), 3: (2,), 4: (18,)}
    active = spark.createDataFrame([(a, month(m, 1)) for a, ms in months.items() for m in ms], "actor_id long, txn_month date")
    rows = {r.txn_month: tuple(r)[1:] for r in ac.monthly_transactor_movements(active).collect()}
    assert len(rows) == 21
    assert rows[month(1, 1)] == (2, 2, 0, 0, 0)
    assert rows[month(2, 1)] == (2, 1, 1, 0, 1)
    assert rows[month(3, 1)] == (2, 0, 1, 1, 1)
    assert rows[month(4, 1)] == (0, 0, 0, 0, 2)
    assert rows[month(18, 1)] == (1, 1, 0, 0, 0)
    order = sorted(rows)
    for before, after in zip(order, order[1:]):
        assert rows[before][0] == rows[after][2] + rows[after][4]


def test_recurring_payments(spark):
    def paid(payer, payee, months, **kw):
        return [txn(payer, month(m), actor_to_id=payee, transaction_amount=Decimal(10), **kw) for m in months]

    txns = paid(1, 50, (1, 2, 3, 5, 6, 7)) + paid(1, 51, (1, 2, 4, 5)) + paid(1, 52, (11, 12, 13, 14)) + paid(1, 1, (1, 2, 3))
    txns += paid(2, 50, (1, 2, 3)) + paid(2, 50, (9,), tags=["Outstanding_Bill"], transaction_status="FAILED")
    txns += paid(3, 50, (1, 2, 3)) + paid(3, 50, (9,), tags=["Standing Order"], transaction_status="FAILED") + paid(1, None, (1, 2, 3)) + paid(8, 50, (1, 2, 3))
    again = txn(1, month(12), actor_to_id=52, transaction_amount=Decimal(7), transaction_id="twice")
    txns += [again, again, {**again, "transaction_amount": Decimal(8)}]
    src = sources(spark, txns=txns, acquisition=[signup(a, JAN) for a in (1, 2, 3)], users=[user(1)])
    a = Analysis(spark, sources=src)
    found = {tuple(r) for r in recurring_payment_candidates(src.pay_transactions, a.cohort).collect()}
    assert {(r[0], r[1], r[2], r[3], r[4], float(r[5])) for r in found} == {(1, 50, month(5, 1), 3, 3, 30.0), (1, 52, month(11, 1), 4, 5, 55.0)}


def test_usage_and_ledger_days(spark):
    usage = spark.createDataFrame(
        [(1, month(1), "Pay"), (1, month(1), "PAY"), (1, month(2), "pay"), (2, month(2), "Invest"), (None, month(2), "Pay"), (3, month(2), "Pay "), (1, dt.date(2025, 7, 1), "Pay")],
        "actor_id long, daily_date date, product string",
    )
    ledger = spark.createDataFrame([(1, month(1)), (2, month(1)), (2, month(2)), (None, month(2))], "actor_id long, feature_activity_date date")
    assert {tuple(r) for r in qa.usage_ledger_agreement(usage, ledger).collect()} == {(month(1, 1), 1, 0, 1), (month(2, 1), 0, 1, 1)}


def test_offers_follow_past_starts(spark):
    """Users with A took up B in the past half-year and never C, though C is as common."""
    day = [dt.date(2024, 7, 1), dt.date(2025, 1, 1)]
    rows = [(a, "A", dt.date(2024, 6, 20)) for a in range(1200)] + [(a, "B", dt.date(2024, 9, 1)) for a in range(400)]
    rows += [(a, "C", dt.date(2024, 6, 1)) for a in range(800, 1200)] + [(a, None, None) for a in range(3)]
    activity = spark.createDataFrame(rows, "actor_id long, feature_name string, feature_activity_date date")
    uses = ca.uses_before(activity, spark.createDataFrame([(a, JAN) for a in range(1200)], "actor_id long, onb_date date"), *day)
    users = ca.users_at(uses, 1, day[1])
    offers = ca.next_features(users, ca.adoption_rates(ca.users_at(uses, 0, day[0]), *day, users)).collect()
    by_user = {}
    for r in sorted(offers, key=lambda r: r.feature_rank):
        by_user.setdefault(r.actor_id, []).append(r)
    assert [r.feature_name for r in by_user[500]] == ["B", "C"] and by_user[500][0].score > by_user[500][1].score
    assert [r.feature_name for r in by_user[1]] == ["C"] and [r.feature_name for r in by_user[900]] == ["B"]


def test_campaign_matches_popularity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    offers = next_feature_campaign(spark, folder)
    hits = {r.ranking: r.hits for r in campaign_hits(spark, folder).collect()}
    assert hits["campaign"] >= 0.95 * hits["popularity"] > 0
    lists = offers.groupBy("actor_id").agg(F.sort_array(F.collect_list(F.struct("feature_rank", "score", "feature_name"))).alias("o")).select("o").collect()
    for (o,) in lists:
        assert [r.feature_rank for r in o] == list(range(1, len(o) + 1)) and len({r.feature_name for r in o}) == len(o)
        assert all(1 >= x.score >= y.score >= 0 for x, y in zip(o, [*o[1:], o[-1]], strict=True))


RULES = [
    # rule, feature, and source rows with whether they count
    ("savings_phone", "Pay - FiFed - UPI - Phone Number", [({"ui_entry_point": "TIMELINE"}, True), ({"ui_entry_point": "timeline"}, False), ({"ui_entry_point": "TIMELINE", "credit_debit": "Credit"}, False)]),
    ("add_funds", "Pay - Self transfer - Add Funds to Fi", [({"add_funds_method": "TPAP Add Funds"}, True), ({"add_funds_method": "UPI Add Funds"}, False)]),
    ("tpap_phone", "Pay - TPAP - UPI - Phone Number", [({"ui_entry_point": "TIMELINE", "account_from_type": "TPAP ACCOUNT"}, True), ({"ui_entry_point": "TIMELINE"}, False)]),
    ("tpap_qr", "Pay - TPAP - UPI - QR Scan", [({"ui_entry_point": "Qr_Gallery_Scan", "account_from_type": "TPAP ACCOUNT"}, True), ({"ui_entry_point": "HOME", "account_from_type": "TPAP ACCOUNT"}, False)]),
    ("on_app", "Pay - On app", [("Pay - Debit - On App - P2M", True), ("Pay - on app - p2m", False)]),
    ("p2p", "Pay - P2P", [("Pay - Debit - Off App - P2P", True), ("Pay - Debit - Off App - P2M", False)]),
]


@pytest.mark.parametrize("rule, feature, cases", RULES, ids=[r[0] for r in RULES])
def test_feature_rules_by_hand(spark, rule, feature, cases):
    txns = [txn(1, month(k + 2), **row) for k, (row, _) in enumerate(cases) if isinstance(row, dict)]
    usage = [{"actor_id": 1, "daily_date": month(k + 2), "product": "Pay", "feature": row, "usage_count": 1} for k, (row, _) in enumerate(cases) if isinstance(row, str)]
    a = Analysis(spark, sources=sources(spark, txns=txns, usage=usage, acquisition=[signup(1, JAN)], users=[user(1)]))
    want = [(1, month(k + 2), feature) for k, (_, counts) in enumerate(cases) if counts]
    assert [(r.actor_id, r.feature_activity_date, r.feature_name) for r in a.rule_activity(rule).collect()] == want
