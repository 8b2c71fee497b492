"""Builders of small source tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from uptake.sources import SOURCE_SCHEMAS, Sources

D0 = dt.date(2024, 6, 1)


def day(offset: int) -> dt.date:
    return D0 + dt.timedelta(days=offset)


def at(d: dt.date, hour: int = 10) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, hour)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


_txn_seq = iter(range(1, 10**9))


def txn(actor_from, d: dt.date, **kw) -> dict:
    """A successful, user-initiated savings debit over UPI to an outside merchant."""
    row = {
        "transaction_id": kw.pop("transaction_id", f"T{next(_txn_seq)}"),
        "actor_from_id": actor_from,
        "actor_to_id": 990000000000,
        "account_from_type": "SAVINGS",
        "account_to_type": "EXTERNAL",
        "transaction_amount": None,
        "transaction_status": "SUCCESS",
        "credit_debit": "Debit",
        "debited_at_ist": at(d),
        "credited_at_ist": at(d),
        "server_created_at_ist": at(d),
        "updated_at_ist": at(d),
        "user_initiated_txn_flag": 1,
        "ui_entry_point": "HOME",
        "payment_protocol": "UPI",
        "add_funds_method": None,
        "tags": None,
        "order_workflow": "P2M_PAYMENT",
        "raw_notification_details": None,
        "domestic_international": "DOMESTIC",
        "on_app_flag": 1,
        "deemed_flag": 0,
    }
    row.update(kw)
    return row


def sources(spark: SparkSession, *, txns=(), acquisition=(), users=(), risk=(), usage=(), events=()) -> Sources:
    return Sources.from_frames(spark, {
        "pay_transactions": frame(spark, "pay_transactions", list(txns)),
        "acquisition_details": frame(spark, "acquisition_details", list(acquisition)),
        "user_base_fact": frame(spark, "user_base_fact", list(users)),
        "risk_indicators": frame(spark, "risk_indicators", list(risk)),
        "fc_usage_base_static": frame(spark, "fc_usage_base_static", list(usage)),
        "app_events": frame(spark, "app_events", list(events)),
    })


def signup(actor, d: dt.date, **kw) -> dict:
    return {"actor_id": actor, "account_created_at_ist": at(d, 9), **kw}


def user(actor, **kw) -> dict:
    return {"actor_id": actor, "onb_success_date": None, "current_kyc_level": "Full KYC", "account_closed_flag": 0, **kw}
