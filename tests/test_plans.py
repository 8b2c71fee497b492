"""Physical plan checks: no Python in the hot path, no cartesian products,
filters and column pruning at the ledger scan, one ledger scan per feature table."""

import os

import pytest

from tests.jobs import job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _ledger_scans(df) -> list[str]:
    """Formatted-plan sections of the Parquet scans of the ledger that the
    (final, when adaptive execution has run) plan contains."""
    import re

    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    tree, _, details = text.partition("\n\n")
    if "== Final Plan ==" in tree:
        tree = tree.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    ids = set(re.findall(r"Scan parquet\s+\((\d+)\)", tree))
    sections = [s.strip() for s in details.split("\n\n")]
    return [s for s in sections
            if re.match(r"\((\d+)\) Scan parquet", s) and re.match(r"\((\d+)\)", s).group(1) in ids
            and "pay_transactions" in s]


@pytest.mark.parametrize("name", [
    "cross_attach_report", "delayed_adopter_report", "pay_details_table", "feature_activity",
    "feature_pair_overlap", "adoption_order_transitions", "post_adoption_retention_curve",
    "daily_ledger_summary", "top_receiving_actors", "cross_attach_amounts", "upi_link_funnel",
])
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(job(name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_feature_activity_scans_the_ledger_once_with_pushdown(spark, data_root):
    df = job("feature_activity")(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    scans = _ledger_scans(df)
    assert len(scans) == 1
    assert "EqualTo(transaction_status,SUCCESS)" in scans[0]
    assert "raw_notification_details" not in scans[0]


def test_report_does_not_read_payload_columns(spark, data_root):
    df = job("cross_attach_report")(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    scans = _ledger_scans(df)
    assert scans and all("raw_notification_details" not in s for s in scans)


@pytest.mark.parametrize("name", ["cross_attach_report", "delayed_adopter_report"])
def test_reports_scan_the_ledger_once(spark, data_root, name):
    df = job(name)(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert len(_ledger_scans(df)) == 1
