"""Stored spellings that the analysis misreads because of letter case or stray blanks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.operators.features import NAMED_USAGE_FEATURES, NON_UPI_PROTOCOLS, UPI_MAPPER_EVENTS
from uptake.sources import Sources


@dataclass(frozen=True)
class TextTest:
    """How the analysis tests a column: `equal`, `upper` or `lower` (equal after that change of case) or `contains`."""

    source: str
    column: str
    how: str
    expected: tuple[str, ...]


def text_tests(cfg: AnalysisConfig = DEFAULT_CONFIG) -> list[TextTest]:
    accounts = cfg.savings_account_types + cfg.tpap_account_types
    return [
        TextTest("pay_transactions", "transaction_status", "equal", ("SUCCESS",)),
        TextTest("pay_transactions", "account_from_type", "equal", accounts),
        TextTest("pay_transactions", "account_to_type", "equal", accounts),
        TextTest("pay_transactions", "ui_entry_point", "equal", ("TIMELINE",)),
        TextTest("pay_transactions", "payment_protocol", "equal", NON_UPI_PROTOCOLS),
        TextTest("pay_transactions", "add_funds_method", "equal", ("TPAP Add Funds",)),
        TextTest("pay_transactions", "credit_debit", "upper", ("CREDIT", "DEBIT")),
        TextTest("user_base_fact", "current_kyc_level", "equal", (cfg.min_kyc_level,)),
        TextTest("risk_indicators", "risk_status", "upper", cfg.blocked_statuses),
        TextTest("fc_usage_base_static", "product", "lower", ("pay",)),
        TextTest("fc_usage_base_static", "feature", "equal", NAMED_USAGE_FEATURES),
        TextTest("fc_usage_base_static", "feature", "contains", ("Off App", "On App", "P2P", "P2M")),
        TextTest("app_events", "flow_name", "equal", ("pay",)),
        TextTest("app_events", "event", "equal", UPI_MAPPER_EVENTS),
    ]


def _plain(text: Column) -> Column:
    """Without white space at either end, A-Z in lower case."""
    return F.translate(F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""), ascii_uppercase, ascii_lowercase)


def _passes(how: str, value: Column, expected: Column) -> Column:
    if how == "contains":
        return value.contains(expected)
    return {"equal": value, "upper": F.upper(value), "lower": F.lower(value)}[how] == expected


def text_near_misses(src: Sources, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """(source, column_name, expected, stored_value, row_count): values that fail a test, but not if case and outer blanks are ignored.

    Each source is read once and reduced to its distinct values with their counts before any test.
    """
    tests = text_tests(cfg)
    found = []
    for source in dict.fromkeys(t.source for t in tests):
        columns = list(dict.fromkeys(t.column for t in tests if t.source == source))
        values = (
            getattr(src, source).select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns])).alias("v"))
            .where("v.stored_value is not null").groupBy("v.column_name", "v.stored_value").agg(F.count("*").alias("row_count"))
        )
        missed = []
        for t in (t for t in tests if t.source == source):
            for expected in t.expected:
                value, near = F.col("stored_value"), _plain(F.lit(expected))
                loosely = _plain(value).contains(near) if t.how == "contains" else _plain(value) == near
                missed.append(F.when((F.col("column_name") == t.column) & ~_passes(t.how, value, F.lit(expected)) & loosely, F.lit(expected)))
        found.append(
            values.select(F.lit(source).alias("source"), "column_name", F.explode(F.array(*missed)).alias("expected"), "stored_value", "row_count")
            .where("expected is not null")
        )
    return reduce(DataFrame.unionByName, found)
