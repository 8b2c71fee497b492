"""Streaming jobs give the same result however the input is split into files
and batches, and after a restart from their checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.builders import at, day, frame, txn
from tests.helpers import assert_same_bag, duck
from uptake.plans.maintenance import ledger_latest_version_upsert
from uptake.plans.sql import statement
from uptake.sources import TableStore
from uptake.streaming import jobs

TABLES = ("pay_transactions", "acquisition_details", "user_base_fact", "risk_indicators", "fc_usage_base_static", "app_events")


def _split_copy(src_dir: str, parts: int, order_by: dict[str, str]) -> str:
    """Copy the sources, storing each streamed table as a folder of `parts` files in arrival order."""
    out = tempfile.mkdtemp(prefix="uptake-stream-src-")
    for t in TABLES:
        table = pq.read_table(os.path.join(src_dir, f"{t}.parquet"))
        if t in order_by:
            table = table.sort_by(order_by[t])
            os.makedirs(os.path.join(out, f"{t}.parquet"))
            step = -(-table.num_rows // parts)
            for i in range(parts):
                pq.write_table(table.slice(i * step, step), os.path.join(out, f"{t}.parquet", f"part-{i:03d}.parquet"))
                # Files are picked up in modification order.
                os.utime(os.path.join(out, f"{t}.parquet", f"part-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
        else:
            pq.write_table(table, os.path.join(out, f"{t}.parquet"))
    return out


@pytest.mark.parametrize("name", ["app_events_dedup_stream", "upi_mapper_first_use_stream",
                                  "ledger_daily_counts_stream", "usage_daily_feature_stream"])
def test_batched_stream_equals_reference(spark, data_root, name):
    src = os.path.join(data_root, "odd")
    split = _split_copy(src, 4, {"app_events": "received_at", "pay_transactions": "updated_at_ist",
                                 "fc_usage_base_static": "daily_date"})
    run = getattr(jobs, name)
    ctx = jobs.StreamContext(spark, split, name, TableStore(spark, tempfile.mkdtemp(prefix="uptake-sink-")))
    result = run(spark, split, ctx=ctx, max_files_per_trigger=1)
    expected = duck(statement(name), src)
    assert_same_bag(result, expected)
    # A restart with nothing new changes nothing.
    assert_same_bag(run(spark, split, ctx=ctx, max_files_per_trigger=1), expected)


def _deliver(folder: str, name: str, rows, age: int = 0) -> None:
    """Write rows as one file, dated `age` days before the newest."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(rows.toArrow(), path)
    os.utime(path, (1_700_000_000 - 86_400 * age,) * 2)


def test_upsert_takes_rewritten_and_old_files(spark, tmp_path):
    ledger = str(tmp_path / "pay_transactions.parquet")
    rows = lambda ids, status="SUCCESS": frame(spark, "pay_transactions", [txn(1, day(0), transaction_id=i, transaction_status=status) for i in ids])
    now = lambda: {r.transaction_id: (r.transaction_status, r.row_versions) for r in ledger_latest_version_upsert(spark, str(tmp_path)).collect()}
    _deliver(ledger, "a.parquet", rows(["x", "y", "y"]))
    assert now() == {"x": ("SUCCESS", 1), "y": ("SUCCESS", 2)}
    _deliver(ledger, "b.parquet", rows(["x", "z"]), age=30)
    assert now() == {"x": ("SUCCESS", 2), "y": ("SUCCESS", 2), "z": ("SUCCESS", 1)}
    _deliver(ledger, "a.parquet", rows(["x", "w", "w", "w"], "REVERSED"))
    assert now() == now() == {"x": ("SUCCESS", 2), "w": ("REVERSED", 3), "z": ("SUCCESS", 1)}


def test_tied_deliveries_and_old_files(spark, tmp_path):
    """Two deliveries at the same time: the smaller row counts, in one batch or two."""
    event = lambda user: frame(spark, "app_events", [{"event_id": "e", "user_id": user, "event": "ScreenViewed", "received_at": at(day(0)), "date": day(0), "timestamp": at(day(0))}])
    for users, sink in (((9, 3), "first"), ((3, 9), "second")):
        source = tmp_path / sink
        ctx = jobs.StreamContext(spark, str(source), sink, TableStore(spark, str(tmp_path / f"{sink}-sink")))
        for k, user in enumerate(users):
            _deliver(str(source / "app_events.parquet"), f"{k}.parquet", event(user), age=20 * k)
            found = jobs.app_events_dedup_stream(spark, str(source), ctx=ctx)
        assert [r.user_id for r in found.collect()] == [3]


@pytest.mark.parametrize("name, table", [("app_events_dedup_stream", "app_events"), ("ledger_daily_counts_stream", "pay_transactions"), ("usage_daily_feature_stream", "fc_usage_base_static")])
def test_streams_without_qualifying_rows(spark, tmp_path, name, table):
    rows = [txn(1, day(0), transaction_status="FAILED")] if table == "pay_transactions" else []
    _deliver(str(tmp_path / f"{table}.parquet"), "a.parquet", frame(spark, table, rows))
    assert getattr(jobs, name)(spark, str(tmp_path)).collect() == []
