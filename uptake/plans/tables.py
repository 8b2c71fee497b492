"""Jobs that read the sources with checks and write the derived tables and reports.

Written tables go to a :class:`~uptake.sources.TableStore` under the cluster's
shared storage folder, keyed by the input location. Every write is a new
version committed atomically, so a rerun replaces rather than appends, and a
stopped run leaves the last complete version visible.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.operators import cohort as co
from uptake.operators import features as fe
from uptake.operators import impact as im
from uptake.operators import ledger as le
from uptake.operators import restate as rs
from uptake.operators import snapshots
from uptake.plans.analysis import PAY_DETAILS_COLUMNS, Analysis, idle_details, matched_details
from uptake.sources import SOURCE_SCHEMAS, Sources, TableStore, materialize

#: Ledger rows updated from this moment on come too late for the first build of the table by month.
LEDGER_CLOSED = dt.datetime(2025, 7, 1)

_COUNTS = T.StructType([T.StructField("output_name", T.StringType()), T.StructField("row_count", T.LongType())])


def publish_pay_details(store: TableStore, cohort: DataFrame, savings_legs: DataFrame, name: str = "pay_details", **options) -> int | None:
    """Write pay_details as table `name`: first the users with legs, then those that are not among them. Reads the ledger once."""
    matched = matched_details(cohort, savings_legs)
    if options.get("partition_by"):
        matched = matched.hint("rebalance", *options["partition_by"])
    return store.publish(matched, name, rest=lambda written: idle_details(cohort, written), **options)


def pay_details_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write pay_details (cohort rows with their savings legs); return the stored rows."""
    store = TableStore.for_sources(spark, source_dir)
    a = Analysis(spark, source_dir)
    publish_pay_details(store, a.cohort, a.savings_legs, count_rows=False)
    return store.written("pay_details")


def derived_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write pay_details to its table location, replacing earlier contents, and read it back."""
    store = TableStore.for_sources(spark, source_dir, area="roundtrip")
    a = Analysis(spark, source_dir)
    publish_pay_details(store, a.cohort, a.savings_legs, count_rows=False)
    return store.read("pay_details")


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the six sources with their declared schemas (failing on a missing or
    mistyped required column) and count the rows of each."""
    src = Sources(spark, source_dir)
    src.validate_all()
    parts = [src.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("source"), "row_count") for name in SOURCE_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _concurrently(*steps):
    """Run independent Spark jobs from parallel driver threads; return their results in order.

    Spark schedules jobs from several threads side by side, so a job that
    leaves executor slots idle (a narrow stage, a small report) does not hold
    up the other.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def refresh(
    spark: SparkSession,
    sources: Sources,
    store: TableStore,
    cfg: AnalysisConfig = DEFAULT_CONFIG,
) -> list[tuple[str, int]]:
    """Build and write both derived tables and both reports; return rows written.

    The sources are checked before anything is written. The two tables are
    written concurrently, then the two reports are computed -- concurrently --
    from the written tables, as a downstream reader would see them.
    """
    sources.validate_all()
    analysis = Analysis(spark, cfg=cfg, sources=sources)
    details_rows, base_rows = _concurrently(
        lambda: publish_pay_details(store, analysis.cohort, analysis.savings_legs),
        lambda: store.publish(fe.feature_timeline(analysis.feature_base), "pay_features_base"),
    )

    details = store.written("pay_details")
    feature_base = store.written("pay_features_base")
    daily = im.daily_counts_from_details(details)
    adoptions = im.first_adoptions(feature_base)

    cross = im.cross_attach_impact(im.pre_post_counts(adoptions, daily, cfg))
    onboarded = co.onboarded_actors(sources.acquisition_details, cfg)
    delayed = im.delayed_adopters(adoptions, onboarded, cfg.delayed_min_days)
    span = max(abs(cfg.delayed_before.lo), abs(cfg.delayed_after.hi))
    report = im.delayed_adoption_impact(im.window_activity(im.adoption_day_offsets(delayed, daily, span), cfg))
    cross_rows, report_rows = _concurrently(
        lambda: store.publish(cross, "cross_attach_report"),
        lambda: store.publish(report, "delayed_adopter_report"),
    )
    return [
        ("pay_details", details_rows),
        ("pay_features_base", base_rows),
        ("cross_attach_report", cross_rows),
        ("delayed_adopter_report", report_rows),
    ]


def feature_adoption_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end refresh of the derived tables and reports; one row per output written."""
    store = TableStore.for_sources(spark, source_dir, area="refresh")
    written = refresh(spark, Sources(spark, source_dir), store)
    return spark.createDataFrame(written, _COUNTS)


class MonthlyPayDetails:
    """The pay_details table stored by month, so that late ledger rows rewrite only their months.

    `cohort` has to stay the same between :meth:`build` and :meth:`add_late`; after a change, build anew.
    """

    name = "pay_details_by_month"

    def __init__(self, store: TableStore, cohort: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG):
        self.store, self.cohort, self.cfg = store, cohort, cfg

    def build(self, txns: DataFrame) -> None:
        """Write the whole table from the ledger rows `txns`."""
        legs = le.savings_legs(txns, self.cfg)
        self.schema = matched_details(self.cohort, legs).schema
        publish_pay_details(self.store, self.cohort, legs, self.name, partition_by=["txn_month"], count_rows=False)

    def read(self) -> DataFrame:
        return self.store.read_parts(self.name, "txn_month", self.schema).select(*PAY_DETAILS_COLUMNS)

    def add_late(self, txns: DataFrame, late: Column) -> list[dt.date | None]:
        """Bring the table up to date with the rows of `txns` that are `late`; returns the months rewritten.

        Users whose first leg is late also leave the rows without a month.
        """
        touched = materialize(rs.late_users(txns, late, self.cohort, self.cfg), self.store, "late_users")
        months = [r.txn_month for r in touched.select("txn_month").distinct().orderBy("txn_month").collect()]
        if not months:
            return []
        rows = rs.month_details(txns, self.cohort, months, self.cfg).select(*PAY_DETAILS_COLUMNS)
        without = self.read().where("txn_month is null")
        if not without.join(touched, "actor_id", "left_semi").isEmpty():
            rows = rows.unionByName(without.join(touched, "actor_id", "left_anti"))
            months.append(None)
        self.store.replace_parts(rows.hint("rebalance", "txn_month"), self.name, "txn_month", months)
        return months


def pay_details_late_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build pay_details by month from the ledger as it stood on 1 July 2025, add the rows updated since, and report each month's change."""
    a = Analysis(spark, source_dir)
    txns = a.src.pay_transactions
    early = F.coalesce(F.col("updated_at_ist") < F.lit(LEDGER_CLOSED), F.lit(False))
    table = MonthlyPayDetails(TableStore.for_sources(spark, source_dir, area="late-refresh"), a.cohort, a.cfg)
    table.build(txns.where(early))
    before = table.read()
    table.add_late(txns, ~early)
    both = before.select("txn_month", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(table.read().select("txn_month", F.lit(0).alias("b"), F.lit(1).alias("a")))
    counts = both.groupBy("txn_month").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))
    return counts.withColumn("restated", F.col("rows_before") != F.col("rows_after"))


def actor_monthly_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the training table of all models: each cohort user's behaviour known at a month's start, and the 90 days after."""
    store = TableStore.for_sources(spark, source_dir)
    a = Analysis(spark, source_dir)
    rows = snapshots.actor_monthly_snapshots(a.savings_legs, a.label_adoptions, a.cohort, a.cfg)
    store.publish(rows, "actor_monthly_snapshots", partition_by=["snapshot_date"], count_rows=False)
    return store.read("actor_monthly_snapshots", rows.schema).select(rows.columns)
