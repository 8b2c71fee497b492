"""Source reads: declared schemas, case-insensitive names, clear failures."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from uptake.plans import tables
from uptake.sources import SourceSchemaError, Sources
from uptake.sources.reader import conform


def test_row_counts(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    counts = {r.source: r.row_count for r in tables.source_row_counts(spark, src).collect()}
    assert counts["pay_transactions"] == spark.read.parquet(os.path.join(src, "pay_transactions.parquet")).count()
    assert len(counts) == 6


def test_missing_required_column_fails(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "acquisition_details.parquet"))
    with pytest.raises(SourceSchemaError, match="account_created_at_ist"):
        conform(raw.drop("account_created_at_ist"), "acquisition_details")


def test_mistyped_column_fails(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "user_base_fact.parquet"))
    with pytest.raises(SourceSchemaError, match="account_closed_flag"):
        conform(raw.withColumn("account_closed_flag", F.col("account_closed_flag").cast("string")), "user_base_fact")


def test_names_match_regardless_of_case_and_extras_are_dropped(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "acquisition_details.parquet"))
    renamed = raw.withColumnRenamed("account_created_at_ist", "Account_created_at_ist").withColumn("extra", F.lit(1))
    out = conform(renamed, "acquisition_details")
    assert out.columns == ["actor_id", "account_created_at_ist", "acquisition_channel", "platform"]
    assert out.count() == raw.count()


def test_job_fails_before_writing_on_bad_source(spark, data_root):
    bad = tempfile.mkdtemp(prefix="uptake-bad-src-")
    for name in ("pay_transactions", "acquisition_details", "user_base_fact", "risk_indicators", "fc_usage_base_static", "app_events"):
        df = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        if name == "fc_usage_base_static":
            df = df.drop("feature")
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(SourceSchemaError):
        tables.feature_adoption_refresh(spark, bad)
    with pytest.raises(SourceSchemaError):
        Sources(spark, bad).validate_all()
