"""Durable tables: atomic replacement, idempotent merges and the refresh job."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import D0, day, frame, signup
from tests.helpers import assert_same_bag, duck
from uptake.plans import maintenance, tables
from uptake.plans.sql import statement
from uptake.sources import TableStore


def test_publish_replaces(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))
    store.publish(spark.range(5), "t")
    store.publish(spark.range(3), "t")
    assert store.read("t").count() == 3


def test_merge_is_idempotent_per_batch(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))

    def add_counts(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    batch = spark.createDataFrame([(1, 2), (2, 3)], "k long, n long")
    store.merge("c", batch, add_counts, batch_id="b1")
    store.merge("c", batch, add_counts, batch_id="b1")
    store.merge("c", batch, add_counts, batch_id="b2")
    assert sorted(tuple(r) for r in store.read_merged("c", add_counts).collect()) == [(1, 4), (2, 6)]


def test_merge_compacts_deltas(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))

    def smallest(df):
        return df.groupBy("k").agg(F.min("v").alias("v"))

    for i in range(5):
        store.merge("m", spark.createDataFrame([(1, 10 - i), (2 + i, 5)], "k long, v long"), smallest, compact_after=3)
    assert store.exists("m") and len(store.deltas("m")) < 3
    assert sorted(tuple(r) for r in store.read_merged("m", smallest).collect()) == [(1, 6), (2, 5), (3, 5), (4, 5), (5, 5), (6, 5)]


def test_merge_during_compaction_is_kept(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))

    def total(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    def total_while_another_merges(df):
        store.merge("c", spark.createDataFrame([(1, 100)], "k long, n long"), total)
        return total(df)

    store.merge("c", spark.createDataFrame([(1, 1)], "k long, n long"), total)
    store.merge("c", spark.createDataFrame([(1, 2), (2, 5)], "k long, n long"), total)
    store.compact("c", total_while_another_merges)
    assert sorted(map(tuple, store.read_merged("c", total).collect())) == [(1, 103), (2, 5)]
    store.compact("c", total)
    assert store.deltas("c") == []
    assert sorted(map(tuple, store.read_merged("c", total).collect())) == [(1, 103), (2, 5)]


def test_append_new_skips_seen_rows_with_nulls(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))
    rows = spark.createDataFrame([(1, None), (2, "x")], "k long, v string")
    store.append_new("s", rows, key=["k", "v"])
    store.append_new("s", rows, key=["k", "v"])
    assert store.read_appended("s").count() == 2


def test_append_new_writes_one_file_per_partition(spark):
    """Rows of a day that come from many tasks end in one file; null days and keys are kept, and nothing is stored twice."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))
    rows = spark.createDataFrame([(k, None if k % 4 == 0 else k % 4) for k in range(80)] + [(None, 1)], "k long, day int").repartition(8)
    for _ in range(2):
        store.append_new("s", rows, key=["k", "day"], partition_by=["day"])
    stored = store.read_appended("s")
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    assert len(stored.inputFiles()) == 4


def test_refresh_twice_gives_same_outputs(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    first = {r.output_name: r.row_count for r in tables.feature_adoption_refresh(spark, src).collect()}
    second = {r.output_name: r.row_count for r in tables.feature_adoption_refresh(spark, src).collect()}
    assert first == second
    assert set(first) == {"pay_details", "pay_features_base", "cross_attach_report", "delayed_adopter_report"}
    store = TableStore.for_sources(spark, src, area="refresh")
    assert_same_bag(store.read("cross_attach_report"), duck(statement("cross_attach_report"), src))
    assert_same_bag(store.read("delayed_adopter_report"), duck(statement("delayed_adopter_report"), src))


def test_upserts_are_stable_on_rerun(spark, data_root):
    src = os.path.join(data_root, "odd")
    for job, name in [
        (maintenance.ledger_latest_version_upsert, "ledger_latest_version_upsert"),
        (maintenance.risk_latest_status, "risk_latest_status"),
        (maintenance.feature_first_use_merge, "feature_first_use_merge"),
    ]:
        job(spark, src)
        assert_same_bag(job(spark, src), duck(statement(name), src))


def test_ledger_upsert_takes_each_new_file_once(spark, data_root):
    from uptake.operators import quality as qa
    from uptake.sources import Sources

    txns = Sources(spark, os.path.join(data_root, "odd")).pay_transactions
    src = tempfile.mkdtemp(prefix="uptake-arrivals-")
    late = F.abs(F.hash("transaction_id", "updated_at_ist")) % 2 == 1
    for part in (~late, late):
        txns.where(part).coalesce(1).write.mode("append").parquet(os.path.join(src, "pay_transactions.parquet"))
        maintenance.ledger_latest_version_upsert(spark, src)
    found = maintenance.ledger_latest_version_upsert(spark, src)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, qa.latest_ledger_versions(txns).collect()), key=str)


def test_first_use_merge_reads_only_new_files(spark):
    src = tempfile.mkdtemp(prefix="uptake-arrivals-")

    def arrive(name, rows):
        frame(spark, name, rows).coalesce(1).write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))

    def used(actor, d):
        return {"actor_id": actor, "daily_date": d, "product": "pay", "feature": "Pay - Any"}

    def merged():
        return {r.actor_id: (r.first_use_date, r.last_use_date) for r in maintenance.feature_first_use_merge(spark, src).where("feature_name = 'Pay - Any'").collect()}

    arrive("acquisition_details", [signup(1, D0)])
    for name in ("pay_transactions", "user_base_fact", "risk_indicators", "app_events"):
        arrive(name, [])
    arrive("fc_usage_base_static", [used(1, day(5)), used(2, day(5)), used(None, day(5))])
    assert merged() == {1: (day(5), day(5))}
    # User 2 joins later; their earlier use still counts.
    arrive("acquisition_details", [signup(2, day(6))])
    arrive("fc_usage_base_static", [used(1, day(3))])
    assert merged() == {1: (day(3), day(5)), 2: (day(5), day(5))}
    store = TableStore.for_sources(spark, src)
    assert [spark.read.parquet(path).count() for path in store.deltas("feature_first_use")] == [3, 1]
    assert merged() == {1: (day(3), day(5)), 2: (day(5), day(5))}
    assert len(store.deltas("feature_first_use")) == 2


def test_merges_do_not_depend_on_batching(spark, data_root):
    """Merging the ledger in three parts equals resolving it at once."""
    from uptake.operators import quality as qa
    from uptake.sources import Sources

    txns = Sources(spark, os.path.join(data_root, "odd")).pay_transactions
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))
    parts = txns.withColumn("part", F.abs(F.hash("transaction_id", "updated_at_ist")) % 3)
    for p in (2, 0, 1):
        batch = qa.latest_ledger_versions(parts.where(F.col("part") == p).drop("part"))
        store.merge("current", batch, qa.latest_ledger_versions, batch_id=f"part-{p}")
    whole = qa.latest_ledger_versions(txns)
    merged = store.read_merged("current", qa.latest_ledger_versions)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_materialize_and_read_sources(spark, data_root):
    from uptake.sources import materialize, read_sources

    src = read_sources(spark, os.path.join(data_root, "sf0.001"))
    by_name = read_sources(spark, {n: os.path.join(data_root, "sf0.001", f"{n}.parquet") for n in (
        "pay_transactions", "acquisition_details", "user_base_fact", "risk_indicators", "fc_usage_base_static", "app_events")})
    assert src.acquisition_details.count() == by_name.acquisition_details.count()
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))
    stored = materialize(src.acquisition_details, store, "acq")
    assert stored.count() == src.acquisition_details.count()
    assert stored.columns == src.acquisition_details.columns


def test_uncommitted_version_is_invisible(spark):
    """A write stopped before its commit (files present, no commit record) is never read."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="uptake-store-"))
    store.publish(spark.range(4), "t")
    spark.range(100).write.parquet(os.path.join(store.location("t"), "v-99999999T999999999999-stopped"))
    assert store.read("t").count() == 4
    store.publish(spark.range(7), "t")
    assert store.read("t").count() == 7


def test_clean_and_quarantine_split_the_ledger(spark, data_root):
    from uptake.plans import quality
    from uptake.sources import Sources

    src = os.path.join(data_root, "odd")
    counts = {r.reason: r.row_count for r in quality.ledger_validation(spark, src).collect()}
    total = Sources(spark, src).pay_transactions.count()
    assert sum(counts.values()) == total
    clean, quarantined = quality.clean_ledger(spark, src), quality.quarantined_ledger(spark, src)
    assert clean.count() == counts.get("valid", 0) and clean.count() + quarantined.count() == total
    assert quarantined.where(F.col("reason") == "valid").count() == 0


def test_feature_table_is_written_in_timeline_order(spark, data_root):
    import glob

    import pyarrow.parquet as pq

    from uptake.plans import features

    src = os.path.join(data_root, "sf0.001")
    features.pay_features_base_table(spark, src)
    path = TableStore.for_sources(spark, src).current("pay_features_base")
    keys = []
    for part in sorted(glob.glob(os.path.join(path.replace("file:", ""), "part-*.parquet"))):
        t = pq.read_table(part, columns=["actor_id", "feature_activity_date"]).to_pylist()
        for r in t:
            day = r["feature_activity_date"]
            # NULL days sort first within an actor.
            keys.append((r["actor_id"], day is not None, day.toordinal() if day else 0))
    assert keys and keys == sorted(keys)
