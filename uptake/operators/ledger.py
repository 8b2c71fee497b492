"""Ledger legs.

The ledger books sender and receiver on one row. A *leg* is one side of a row:
the debit leg belongs to the sender (``actor_from_id``), dated by
``debited_at_ist``; the credit leg belongs to the receiver (``actor_to_id``),
dated by ``credited_at_ist``; either falls back to ``server_created_at_ist``.

Both legs come from a single scan: the filters shared by both sides
(status, initiator flag, direction present, one of the account types) are
applied first and reach the Parquet reader; each surviving row then yields a
two-element array of candidate legs, and ``explode`` keeps the qualifying ones.
Payload columns are carried alongside rather than packed into the array.

The direction tests are negative on purpose: a row whose upper-cased direction
is neither ``CREDIT`` nor ``DEBIT`` (``BOTH``, or a value with a stray blank)
gives both legs; a NULL direction gives none.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.functions import leg_date, month_start

# Output columns of every leg set, in order.
LEG_COLUMNS = (
    "actor_id",
    "transaction_id",
    "transaction_amount",
    "order_workflow",
    "credit_debit",
    "txn_month",
    "txn_date",
    "raw_notification_details",
    "domestic_international",
    "user_initiated_txn_flag",
    "ui_entry_point",
    "payment_protocol",
    "on_app_flag",
    "deemed_flag",
    "add_funds_method",
    "tags",
    "account_from_type",
)

_PAYLOAD = tuple(c for c in LEG_COLUMNS if c not in ("actor_id", "txn_month", "txn_date", "account_from_type"))


def _in_period(day: Column, cfg: AnalysisConfig) -> Column:
    # The period test is on the month start of the leg date.
    return month_start(day).between(F.lit(cfg.start), F.lit(cfg.end))


def _side_ok(direction_excluded: str, account: str, day: Column, types: tuple[str, ...], cfg: AnalysisConfig) -> Column:
    return (
        (F.upper(F.col("credit_debit")) != F.lit(direction_excluded))
        & F.col(account).isin(*types)
        & _in_period(day, cfg)
    )


def _made_by_user() -> Column:
    return (F.col("transaction_status") == "SUCCESS") & (F.col("user_initiated_txn_flag") == 1) & F.col("credit_debit").isNotNull()


def is_debit_leg(account_types: Iterable[str] = ("SAVINGS",), cfg: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    """Whether a ledger row gives a leg of :func:`debit_legs`."""
    day = leg_date(F.col("debited_at_ist"), F.col("server_created_at_ist"))
    return _made_by_user() & _side_ok("CREDIT", "account_from_type", day, tuple(account_types), cfg)


def _qualifying_rows(txns: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Rows that can give at least one leg; every test here is pushed to the scan."""
    return txns.where(
        _made_by_user()
        & (F.col("account_from_type").isin(*types) | F.col("account_to_type").isin(*types))
    )


def ledger_legs(
    txns: DataFrame,
    account_types: Iterable[str],
    cfg: AnalysisConfig = DEFAULT_CONFIG,
    sides: tuple[str, ...] = ("debit", "credit"),
) -> DataFrame:
    """All qualifying legs on accounts of `account_types`, as one bag.

    Repeated ledger rows give repeated legs. The credit leg reports the
    receiving account type in ``account_from_type``.
    """
    types = tuple(dict.fromkeys(account_types))
    if not types:
        raise ValueError("at least one account type is needed")
    debit_day = leg_date(F.col("debited_at_ist"), F.col("server_created_at_ist"))
    credit_day = leg_date(F.col("credited_at_ist"), F.col("server_created_at_ist"))
    candidates = []
    if "debit" in sides:
        candidates.append(
            F.when(
                _side_ok("CREDIT", "account_from_type", debit_day, types, cfg),
                F.struct(
                    F.col("actor_from_id").alias("actor_id"),
                    debit_day.alias("txn_date"),
                    F.col("account_from_type").alias("leg_account_type"),
                ),
            )
        )
    if "credit" in sides:
        candidates.append(
            F.when(
                _side_ok("DEBIT", "account_to_type", credit_day, types, cfg),
                F.struct(
                    F.col("actor_to_id").alias("actor_id"),
                    credit_day.alias("txn_date"),
                    F.col("account_to_type").alias("leg_account_type"),
                ),
            )
        )
    if not candidates:
        raise ValueError("sides must name 'debit' and/or 'credit'")
    # Explode the candidates and drop the empty ones afterwards (a plain filter
    # stays in generated code, unlike compacting the array first).
    legs = (
        _qualifying_rows(txns, types)
        .select(*_PAYLOAD, F.explode(F.array(*candidates)).alias("leg"))
        .where(F.col("leg").isNotNull())
        .select(
            F.col("leg.actor_id").alias("actor_id"),
            *_PAYLOAD,
            F.trunc(F.col("leg.txn_date"), "month").alias("txn_month"),
            F.col("leg.txn_date").alias("txn_date"),
            F.col("leg.leg_account_type").alias("account_from_type"),
        )
    )
    return legs.select(*LEG_COLUMNS)


def debit_legs(txns: DataFrame, account_types: Iterable[str] = ("SAVINGS",), cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sender-side legs: upper-cased direction not ``CREDIT``, from an account of `account_types`."""
    return ledger_legs(txns, account_types, cfg, sides=("debit",))


def credit_legs(txns: DataFrame, account_types: Iterable[str] = ("SAVINGS",), cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Receiver-side legs: upper-cased direction not ``DEBIT``, into an account of `account_types`."""
    return ledger_legs(txns, account_types, cfg, sides=("credit",))


def savings_legs(txns: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sender and receiver legs on savings accounts, repeats kept."""
    return ledger_legs(txns, cfg.savings_account_types, cfg)


def tpap_legs(txns: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG, account_types: Iterable[str] | None = None) -> DataFrame:
    """Sender and receiver legs on linked third-party app accounts, repeats kept."""
    return ledger_legs(txns, cfg.tpap_account_types if account_types is None else account_types, cfg)
