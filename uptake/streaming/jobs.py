"""Streaming jobs.

Each job reads a source folder as a file stream (new files are new input),
checkpoints its progress under the shared storage folder, and writes through
``foreachBatch`` into a durable sink that is merged idempotently:

* insert-only sinks keep the set of distinct rows seen so far and append only
  unseen ones (an anti join against the stored rows, pruned to the partitions
  the batch touches), so a batch replayed after a failure adds nothing;
* keyed sinks commit each batch's per-key minimum as a delta of a stored
  table that readers resolve with the same minimum (merge on read, with
  periodic compaction), so replays and any split of arrivals into batches
  give the same table.

The final results are then read from the sinks. Because sinks are merged by
key rather than by watermark, late rows (old dates, redeliveries hours or days
later) are always counted; the price is state proportional to the distinct
keys, held in the sink tables rather than in executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.operators import cohort as co
from uptake.operators.features import RULES_BY_NAME, pay_usage
from uptake.operators.ledger import savings_legs
from uptake.functions import utc_date
from uptake.sources import SOURCE_SCHEMAS, Sources, TableStore
from uptake.sources.reader import table_path



def stream_source(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a file stream with its declared schema.

    A table stored as a folder is streamed as is; a table stored as a single
    local file is streamed from its folder with a file-name filter. Every file
    is read once, however old it is; one written anew under its old name is not
    read again, so new rows have to arrive in new files.
    """
    path = table_path(source_dir, name)
    # By default, files dated a week before the newest one are taken for processed and never read.
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_available(stream: DataFrame, handle, checkpoint: str) -> None:
    """Pass the files that arrived since the last run to `handle`, batch by batch, then stop."""
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class StreamContext:
    """Where a streaming job keeps its checkpoint and sinks."""

    def __init__(self, spark: SparkSession, source_dir: str, job: str, store: TableStore | None = None):
        self.store = store or TableStore.for_sources(spark, source_dir, area="streams")
        self.checkpoint = f"{self.store.location(job)}/_checkpoint"


# ------------------------------------------------------------------ dedup

def earliest_deliveries(events: DataFrame) -> DataFrame:
    """The earliest delivery of each event id; ties on ``received_at`` go to the smallest row.

    A minimum, so it may be applied to parts first and then to their results.
    """
    others = [c for c in SOURCE_SCHEMAS["app_events"].fieldNames() if c not in ("event_id", "received_at")]
    first = events.groupBy("event_id").agg(F.min(F.struct("received_at", *others)).alias("e"))
    return first.select("event_id", *[F.col(f"e.{c}").alias(c) for c in others], F.col("e.received_at").alias("received_at"))


def app_events_dedup_stream(spark: SparkSession, source_dir: str, ctx: StreamContext | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each app event once, dropping redeliveries however late they arrive.

    Each batch commits its earliest deliveries. Readers take the earliest of all,
    so neither the order of arrivals nor their split into batches matters, even
    for deliveries that tie.
    """
    ctx = ctx or StreamContext(spark, source_dir, "app_events_dedup")

    def handle(batch: DataFrame, _epoch: int) -> None:
        ctx.store.merge("app_events_earliest", batch, earliest_deliveries)

    run_available(stream_source(spark, source_dir, "app_events", max_files_per_trigger), handle, ctx.checkpoint)
    if not ctx.store.has_rows("app_events_earliest"):
        return spark.createDataFrame([], SOURCE_SCHEMAS["app_events"])
    return ctx.store.read_merged("app_events_earliest", earliest_deliveries).select(*SOURCE_SCHEMAS["app_events"].fieldNames())


# -------------------------------------------------------- UPI first use

def _min_per_actor(rows: DataFrame) -> DataFrame:
    return rows.groupBy("actor_id").agg(F.min("first_use_date").alias("first_use_date"))


def upi_mapper_first_use_stream(spark: SparkSession, source_dir: str, ctx: StreamContext | None = None,
                                cfg: AnalysisConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each cohort user's first day of UPI-number linking activity, from the event stream.

    The stored table keeps the first day of every user with matching events,
    folded batch by batch with a minimum, so late events with earlier days
    lower it. The cohort is applied when the table is read, so users who
    enter or leave the cohort between runs are handled without replaying
    events.
    """
    ctx = ctx or StreamContext(spark, source_dir, "upi_mapper_first_use")
    src = Sources(spark, source_dir)
    rule = RULES_BY_NAME["upi_mapper"]
    events = stream_source(spark, source_dir, "app_events", max_files_per_trigger)
    matching = events.where(rule.predicate(cfg, events.schema) & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("actor_id"), utc_date(F.col("timestamp")).alias("first_use_date")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        ctx.store.merge("upi_mapper_first_use", _min_per_actor(batch), _min_per_actor)

    run_available(matching, handle, ctx.checkpoint)
    if not ctx.store.has_rows("upi_mapper_first_use"):
        return spark.createDataFrame([], "actor_id bigint, first_use_date date")
    cohort = co.eligible_cohort(src.acquisition_details, src.user_base_fact, src.risk_indicators, cfg)
    return co.restrict_to_cohort(ctx.store.read_merged("upi_mapper_first_use", _min_per_actor), cohort)


# --------------------------------------------------- ledger daily counts

def ledger_daily_counts_stream(spark: SparkSession, source_dir: str, ctx: StreamContext | None = None,
                               cfg: AnalysisConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct savings transactions per (actor, day) from the ledger read as a stream.

    The sink holds distinct (day, actor, transaction) triples, partitioned by
    day; a late or re-emitted row is counted on its own day exactly once.
    """
    ctx = ctx or StreamContext(spark, source_dir, "ledger_daily_counts")
    legs = savings_legs(stream_source(spark, source_dir, "pay_transactions", max_files_per_trigger), cfg)
    triples = legs.where(F.col("actor_id").isNotNull()).select("txn_date", "actor_id", "transaction_id")

    def handle(batch: DataFrame, _epoch: int) -> None:
        ctx.store.append_new("ledger_txn_days", batch.distinct(), key=["txn_date", "actor_id", "transaction_id"],
                             partition_by=["txn_date"])

    run_available(triples, handle, ctx.checkpoint)
    return (
        ctx.store.read_appended("ledger_txn_days", triples.schema)
        .groupBy("actor_id", "txn_date")
        .agg(F.count("transaction_id").alias("txn_count"))
    )


# ------------------------------------------------ usage daily features

USAGE_COLUMNS = ("actor_id", "daily_date", "product", "feature", "usage_count")


def usage_daily_feature_stream(spark: SparkSession, source_dir: str, ctx: StreamContext | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily distinct users and usage per pay usage feature, from the usage table read as a stream.

    The sink holds the distinct usage rows seen, partitioned by day, so exact
    repeats count once and rows for old days are counted whenever they arrive.
    """
    ctx = ctx or StreamContext(spark, source_dir, "usage_daily_feature")
    rows = pay_usage(stream_source(spark, source_dir, "fc_usage_base_static", max_files_per_trigger)).select(*USAGE_COLUMNS)

    def handle(batch: DataFrame, _epoch: int) -> None:
        ctx.store.append_new("usage_rows", batch.distinct(), key=list(USAGE_COLUMNS), partition_by=["daily_date"])

    run_available(rows, handle, ctx.checkpoint)
    stored = ctx.store.read_appended("usage_rows", rows.schema)
    per_user = stored.groupBy("daily_date", "feature", "actor_id").agg(F.sum("usage_count").alias("usage"))
    return per_user.groupBy("daily_date", "feature").agg(
        F.count("actor_id").alias("users"), F.sum("usage").cast("long").alias("usage")
    )


