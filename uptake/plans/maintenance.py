"""Jobs that keep current-state tables up to date by merging new rows.

Each table is resolved with one associative rule (latest version wins, first
use only moves earlier), so the stored result does not depend on the order or
batching of arrivals. Merges commit only the resolved batch (merge on read,
with periodic compaction), so a run costs what its input costs. Where the rule
adds counts, each input file is merged only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import quality as qa
from uptake.operators.cohort import restrict_to_cohort
from uptake.operators.features import feature_activity
from uptake.plans.analysis import Analysis
from uptake.sources import SOURCE_SCHEMAS, Sources, TableStore, materialize
from uptake.sources.reader import table_path


def _files(spark: SparkSession, source_dir: str, source: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a source, and its files: path, short name, and a stamp of their size and time."""
    rows = spark.read.schema(SOURCE_SCHEMAS[source]).parquet(table_path(source_dir, source))
    return rows, rows.select(
        F.col("_metadata.file_path").alias("path"), F.xxhash64("_metadata.file_path").cast("string").alias("file"),
        F.xxhash64("_metadata.file_size", "_metadata.file_modification_time").alias("stamp"),
    ).distinct()


def _unread(files: DataFrame, store: TableStore, seen: str) -> dict[str, str]:
    """Path and short name of the files that the table `seen` doesn't list as they are now, whatever their date."""
    new = files.join(store.read(seen), ["file", "stamp"], "left_anti") if store.exists(seen) else files
    return {r.path: r.file for r in new.select("path", "file").collect()}


def ledger_latest_version_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge ledger rows into one current row per transaction id (latest version wins).

    The table keeps each ledger file's versions apart. A file is known by its path,
    size and time: new ones are added, whatever their date, and one written anew
    replaces its earlier rows, so the counts of row versions stay exact. Unchanged
    files are not read again. A file that is gone keeps its rows.
    """
    store = TableStore.for_sources(spark, source_dir)
    ledger, found = _files(spark, source_dir, "pay_transactions")
    merged = store.exists("ledger_files")
    files = materialize(found, store, "ledger_files_now")
    names = _unread(files, store, "ledger_files")
    rows = ledger.where(F.col("_metadata.file_path").isin(*names)).select("*", F.xxhash64("_metadata.file_path").cast("string").alias("file"))
    versions = qa.latest_ledger_versions(rows, "file").hint("rebalance", "file")
    if not merged:
        store.publish(versions, "current_ledger_files", partition_by=["file"], count_rows=False)
    elif names:
        store.replace_parts(versions, "current_ledger_files", "file", list(names.values()), compact_after=8)
    if names or not merged:
        store.publish(files, "ledger_files", count_rows=False)
    return qa.latest_ledger_versions(store.read_parts("current_ledger_files", "file", versions.schema))


def risk_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the most recent risk decision per user into the current-risk table."""
    store = TableStore.for_sources(spark, source_dir)
    batch = qa.latest_risk_status(Sources(spark, source_dir).risk_indicators)
    store.merge("current_risk", batch, qa.latest_risk_status)
    return store.read_merged("current_risk", qa.latest_risk_status)


def feature_first_use_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the activity in new source files into the stored first/last-use table.

    Only files that are new or were written anew since the last merge are read. A
    first use only moves earlier and a last use only later, so a file merged twice
    changes nothing, and rows that a rewritten file no longer holds still count.
    The table covers every user. It is read through the current cohort: users who
    join it bring their earlier activity along, and users who leave it drop out.
    """
    store = TableStore.for_sources(spark, source_dir)
    sources = {name: _files(spark, source_dir, name) for name in ("pay_transactions", "fc_usage_base_static", "app_events")}
    merged = store.exists("first_use_files")
    files = materialize(reduce(DataFrame.unionByName, [found for _, found in sources.values()]), store, "first_use_files_now")
    names = _unread(files, store, "first_use_files")
    if names or not merged:
        txns, usage, events = (rows.where(F.col("_metadata.file_path").isin(*names)) for rows, _ in sources.values())
        store.merge("feature_first_use", qa.first_last_use(feature_activity(txns, usage, events, None)), qa.first_last_use)
        store.publish(files, "first_use_files", count_rows=False)
    return restrict_to_cohort(store.read_merged("feature_first_use", qa.first_last_use), Analysis(spark, source_dir).cohort)
