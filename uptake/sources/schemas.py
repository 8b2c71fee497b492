"""Declared schemas of the six source tables.

``*_ist`` times are wall-clock India times without a zone (``timestamp_ntz``);
app event times are UTC instants (``timestamp``). Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
NTZ, TS = T.TimestampNTZType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAY_TRANSACTIONS = _schema(
    ("transaction_id", S),
    ("actor_from_id", L),
    ("actor_to_id", L),
    ("account_from_type", S),
    ("account_to_type", S),
    ("transaction_amount", T.DecimalType(18, 2)),
    ("transaction_status", S),
    ("credit_debit", S),
    ("debited_at_ist", NTZ),
    ("credited_at_ist", NTZ),
    ("server_created_at_ist", NTZ),
    ("updated_at_ist", NTZ),
    ("user_initiated_txn_flag", I),
    ("ui_entry_point", S),
    ("payment_protocol", S),
    ("add_funds_method", S),
    ("tags", T.ArrayType(S, True)),
    ("order_workflow", S),
    ("raw_notification_details", S),
    ("domestic_international", S),
    ("on_app_flag", I),
    ("deemed_flag", I),
)

ACQUISITION_DETAILS = _schema(
    ("actor_id", L),
    ("account_created_at_ist", NTZ),
    ("acquisition_channel", S),
    ("platform", S),
)

USER_BASE_FACT = _schema(
    ("actor_id", L),
    ("onb_success_date", D),
    ("current_kyc_level", S),
    ("account_closed_flag", I),
    ("account_closed_date", D),
    ("city_tier", S),
)

RISK_INDICATORS = _schema(
    ("actor_id", L),
    ("risk_status", S),
    ("latest_risk_blocked_date", D),
    ("risk_reason", S),
    ("updated_at_ist", NTZ),
)

FC_USAGE_BASE_STATIC = _schema(
    ("actor_id", L),
    ("daily_date", D),
    ("product", S),
    ("feature", S),
    ("usage_count", I),
)

APP_EVENTS = _schema(
    ("event_id", S),
    ("user_id", L),
    ("event", S),
    ("properties", S),
    ("timestamp", TS),
    ("date", D),
    ("flow_name", S),
    ("received_at", TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "pay_transactions": PAY_TRANSACTIONS,
    "acquisition_details": ACQUISITION_DETAILS,
    "user_base_fact": USER_BASE_FACT,
    "risk_indicators": RISK_INDICATORS,
    "fc_usage_base_static": FC_USAGE_BASE_STATIC,
    "app_events": APP_EVENTS,
}

# Columns the core analysis reads from each source: the ledger legs, the
# cohort rules, the usage rules and the app-event rule. A source without one
# of these (or holding it with an incompatible type) is rejected.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "pay_transactions": (
        "transaction_id", "actor_from_id", "actor_to_id", "account_from_type",
        "account_to_type", "transaction_amount", "transaction_status", "credit_debit",
        "debited_at_ist", "credited_at_ist", "server_created_at_ist",
        "user_initiated_txn_flag", "ui_entry_point", "payment_protocol",
        "add_funds_method", "tags", "order_workflow", "raw_notification_details",
        "domestic_international", "on_app_flag", "deemed_flag",
    ),
    "acquisition_details": ("actor_id", "account_created_at_ist"),
    "user_base_fact": ("actor_id", "onb_success_date", "current_kyc_level", "account_closed_flag"),
    "risk_indicators": ("actor_id", "risk_status", "latest_risk_blocked_date"),
    "fc_usage_base_static": ("actor_id", "daily_date", "product", "feature"),
    "app_events": ("user_id", "event", "timestamp", "date", "flow_name"),
}
