"""Properties that must hold on any input."""

import os

import pytest
from pyspark.sql import functions as F

from uptake.operators import ledger as le
from uptake.operators.features import ANY_TRANSACTION
from uptake.plans.analysis import Analysis
from uptake.sources import SOURCE_SCHEMAS, Sources


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Analysis(spark, os.path.join(data_root, "odd"))


def _actors(df):
    return {r.actor_id for r in df.select("actor_id").distinct().collect()}


def test_derived_tables_hold_exactly_the_cohort(odd):
    cohort = _actors(odd.cohort)
    assert _actors(odd.pay_details) == cohort
    assert _actors(odd.feature_base) == cohort


def test_first_use_never_after_activity(odd):
    assert odd.activity.where(F.col("feature_first_activity_date") > F.col("feature_activity_date")).count() == 0


def test_any_leg_feature_has_no_before_activity(odd):
    rows = odd.pre_post.where(F.col("feature_name") == ANY_TRANSACTION)
    assert rows.count() > 0
    assert rows.where(F.col("txn_count_30_60_days_before") > 0).count() == 0


def test_legs_are_both_sides(odd):
    txns = odd.src.pay_transactions
    both = le.savings_legs(txns)
    sides = le.debit_legs(txns).unionByName(le.credit_legs(txns))
    assert both.exceptAll(sides).count() == 0 and sides.exceptAll(both).count() == 0


def test_repeated_input_rows_change_no_report(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "odd"))
    doubled = Sources.from_frames(spark, {n: src.table(n).unionByName(src.table(n)) for n in SOURCE_SCHEMAS})
    once, twice = Analysis(spark, sources=src), Analysis(spark, sources=doubled)
    assert once.cross_attach_report().collect() == twice.cross_attach_report().collect()
    assert once.delayed_adopter_report().collect() == twice.delayed_adopter_report().collect()


def test_results_do_not_depend_on_partition_count(spark, data_root):
    src = os.path.join(data_root, "odd")
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(Analysis(spark, src).cross_attach_report().collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
