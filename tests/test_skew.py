"""A hot account on the leg side is split by adaptive execution, not sent to one task.

The ledger is made up for the test: one receiving account takes a third of
all rows. Broadcasting is disabled so the join must shuffle, and the skew
thresholds are lowered to the size of this small input.
"""

import datetime as dt

from tests.builders import signup, sources, txn, user
from uptake.operators import activity as ac
from uptake.plans.analysis import Analysis

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_receiver_is_split(spark):
    day = dt.date(2024, 3, 1)
    hot = 7
    rows = []
    for i in range(3000):
        sender = 100 + i % 200
        if i % 3 == 0:
            rows.append(txn(sender, day, actor_to_id=hot, account_to_type="SAVINGS", credit_debit="Both"))
        else:
            rows.append(txn(sender, day))
    actors = [hot] + list(range(100, 300))
    a = Analysis(spark, sources=sources(spark, txns=rows, acquisition=[signup(x, day) for x in actors],
                                        users=[user(x) for x in actors]))
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        details = a.pay_details
        rows_out = details.collect()
        assert sum(1 for r in rows_out if r.actor_id == hot) == 1000
        plan = details._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_busy_account_is_counted_before_the_cohort_join(spark):
    """Legs meet no shuffle by actor alone until they are one row per user and month or day."""
    day = dt.date(2024, 3, 1)
    rows = [txn(100 + i % 20, day, actor_to_id=7, account_to_type="SAVINGS", credit_debit="Both") for i in range(60)]
    a = Analysis(spark, sources=sources(spark, txns=rows, acquisition=[signup(7, day)], users=[user(7)]))
    monthly = ac.actor_monthly_activity(a.savings_legs, a.cohort)
    assert [(r.actor_id, r.txn_count, r.active_days) for r in monthly.collect()] == [(7, 60, 1)]
    for found in (monthly, ac.daily_amounts(a.savings_legs)):
        plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
        joins = [k for k, line in enumerate(plan) if "Join LeftSemi" in line]
        assert all(k < min(i for i, line in enumerate(plan) if "Aggregate" in line) for k in joins)
