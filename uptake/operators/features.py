"""Feature rules and the feature table.

A feature is a label earned on a day by a ledger leg, a usage row or an app
event. Rules are data (:class:`FeatureRule`): a label, the source it reads and
a predicate. Several rules may match one row, so one day can carry several
labels.

Each source is scanned once for all of its rules: every row builds an array of
``when(rule, label)`` values, the array is exploded and the NULL entries are
dropped. The labelled rows of all sources are reduced to distinct (actor,
label, day) triples (partial aggregation map-side, so a busy actor's thousands
of legs on one day collapse before the shuffle), restricted to the cohort
once, and given the first day per actor and label by one window.

For the reports, :func:`leg_facts` labels ledger legs and lists each day's
savings transactions in the same pass, so the feature table and the daily
transaction counts share one ledger scan and one shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.functions import any_element_contains_ci, contains_ci, utc_date
from uptake.operators.cohort import restrict_to_cohort
from uptake.operators.ledger import ledger_legs

# Feature labels; they are output values and keep this exact spelling.
BANK_TRANSFER = "Pay - Bank transfer (non UPI)"
SAVINGS_PHONE = "Pay - FiFed - UPI - Phone Number"
SAVINGS_QR = "Pay - FiFed - UPI - QR Scan"
INTENT = "Pay - Intent"
NAMED_USAGE_FEATURES = (
    "Pay - Any",
    "Pay - Debit - P2M - COLLECT REQUEST",
    "Pay - Debit - Off App - P2M - ENACH",
    "Pay - Debit - UPI Autopay",
)
OFF_APP = "Pay - Off app"
ON_APP = "Pay - On app"
P2P = "Pay - P2P"
P2M = "Pay - P2M"
ADD_FUNDS = "Pay - Self transfer - Add Funds to Fi"
STANDING_INSTRUCTIONS = "Pay - Standing Instructions"
TPAP_CREDIT_CARD = "Pay - TPAP - Rupay CC"
TPAP_PHONE = "Pay - TPAP - UPI - Phone Number"
TPAP_QR = "Pay - TPAP - UPI - QR Scan"
UPI_MAPPER = "Pay - UPI Mapper"
ANY_TRANSACTION = "Pay - via timeline (FiFed and TPAP)"

# Source values the rules test.
NON_UPI_PROTOCOLS = ("IMPS", "NEFT", "RTGS")
UPI_MAPPER_EVENTS = ("UpiNumberLinked", "UpiNumberUnlinked", "UpiNumberInitiateLink")

ACTIVITY_COLUMNS = ("actor_id", "feature_activity_date", "feature_name", "feature_first_activity_date")

Predicate = Callable[[AnalysisConfig, T.StructType], Column]


@dataclass(frozen=True)
class FeatureRule:
    """One feature rule.

    ``source`` is ``savings`` or ``tpap`` (ledger legs on those account types),
    ``legs`` (both), ``usage`` (usage rows of the pay product) or ``events``
    (app events). ``label`` is the feature name; when it is None the rule's
    ``label_of`` column supplies the name from the row. ``cohort_only`` is
    False for a rule whose own output covers every actor.
    """

    name: str
    source: str
    label: str | None
    predicate: Predicate
    label_of: Callable[[], Column] | None = None
    cohort_only: bool = True

    def label_column(self) -> Column:
        return F.lit(self.label) if self.label is not None else self.label_of()


def _utc_midnight(day) -> dt.datetime:
    # "UTC date of the event on or after day" as a plain timestamp bound, so
    # the test reaches the Parquet reader.
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _not_credit() -> Column:
    # Exact, case-sensitive test: 'CREDIT' or 'credit' legs pass, NULL fails.
    return F.col("credit_debit") != F.lit("Credit")


def _tags_mention(needle: str, schema: T.StructType) -> Column:
    """Non-NULL tags whose text mentions `needle`, ignoring case.

    Arrays of strings are tested element by element, plain strings directly,
    other types (structs, maps) through their JSON text with NULL fields kept.
    """
    tags = F.col("tags")
    dtype = schema["tags"].dataType if "tags" in schema.fieldNames() else T.ArrayType(T.StringType())
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
        test = any_element_contains_ci(tags, needle)
    elif isinstance(dtype, T.StringType):
        test = contains_ci(tags, needle)
    else:
        test = contains_ci(F.to_json(tags, {"ignoreNullFields": "false"}), needle)
    return tags.isNotNull() & test


def standing_instruction(schema: T.StructType) -> Column:
    """Whether the tags of a ledger row mention a standing instruction."""
    return _tags_mention("standing", schema)


DEFAULT_RULES: tuple[FeatureRule, ...] = (
    FeatureRule("bank_transfer", "savings", BANK_TRANSFER,
                lambda cfg, s: F.col("payment_protocol").isin(*NON_UPI_PROTOCOLS)),
    FeatureRule("savings_phone", "savings", SAVINGS_PHONE,
                lambda cfg, s: (F.col("ui_entry_point") == "TIMELINE") & _not_credit()),
    FeatureRule("savings_qr", "savings", SAVINGS_QR,
                lambda cfg, s: contains_ci(F.col("ui_entry_point"), "qr") & _not_credit()),
    FeatureRule("intent", "savings", INTENT,
                lambda cfg, s: contains_ci(F.col("ui_entry_point"), "intent") & _not_credit()),
    FeatureRule("named_usage", "usage", None,
                lambda cfg, s: F.col("feature").isin(*NAMED_USAGE_FEATURES),
                label_of=lambda: F.col("feature")),
    FeatureRule("off_app", "usage", OFF_APP, lambda cfg, s: F.col("feature").contains("Off App")),
    FeatureRule("on_app", "usage", ON_APP, lambda cfg, s: F.col("feature").contains("On App")),
    FeatureRule("p2p", "usage", P2P, lambda cfg, s: F.col("feature").contains("P2P")),
    FeatureRule("p2m", "usage", P2M, lambda cfg, s: F.col("feature").contains("P2M")),
    FeatureRule("add_funds", "savings", ADD_FUNDS,
                lambda cfg, s: F.col("add_funds_method") == "TPAP Add Funds"),
    FeatureRule("standing_instructions", "savings", STANDING_INSTRUCTIONS,
                lambda cfg, s: standing_instruction(s)),
    FeatureRule("tpap_credit_card", "tpap", TPAP_CREDIT_CARD,
                lambda cfg, s: contains_ci(F.col("account_from_type"), "credit")),
    FeatureRule("tpap_phone", "tpap", TPAP_PHONE,
                lambda cfg, s: (F.col("ui_entry_point") == "TIMELINE") & _not_credit()),
    FeatureRule("tpap_qr", "tpap", TPAP_QR,
                lambda cfg, s: contains_ci(F.col("ui_entry_point"), "qr") & _not_credit()),
    FeatureRule("upi_mapper", "events", UPI_MAPPER,
                lambda cfg, s: (F.col("flow_name") == "pay")
                & F.col("event").isin(*UPI_MAPPER_EVENTS)
                & (F.col("timestamp") >= F.lit(_utc_midnight(cfg.upi_mapper_since)))
                & (F.col("date") >= F.lit(cfg.upi_mapper_since))),
    FeatureRule("any_transaction", "legs", ANY_TRANSACTION, lambda cfg, s: F.lit(True), cohort_only=False),
)

RULES_BY_NAME = {r.name: r for r in DEFAULT_RULES}

_LEG_SOURCES = ("savings", "tpap", "legs")


def _explode_labels(df: DataFrame, labelled: Sequence[Column], actor: Column, day: Column) -> DataFrame:
    return (
        df.select(actor.alias("actor_id"), day.alias("feature_activity_date"),
                  F.explode(F.array(*labelled)).alias("feature_name"))
        .where(F.col("feature_name").isNotNull())
    )


def classify_legs(legs: DataFrame, rules: Sequence[FeatureRule], cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame | None:
    """(actor_id, feature_activity_date, feature_name) per leg and matching leg rule."""
    rules = [r for r in rules if r.source in _LEG_SOURCES]
    if not rules:
        return None
    acct = F.col("account_from_type")
    in_class = {
        "savings": acct.isin(*cfg.savings_account_types),
        "tpap": acct.isin(*cfg.tpap_account_types),
        "legs": acct.isin(*cfg.savings_account_types) | acct.isin(*cfg.tpap_account_types),
    }
    labelled = [F.when(in_class[r.source] & r.predicate(cfg, legs.schema), r.label_column()) for r in rules]
    return _explode_labels(legs, labelled, F.col("actor_id"), F.col("txn_date"))


def pay_usage(usage: DataFrame) -> DataFrame:
    """Usage rows of the pay product (any case of 'pay')."""
    return usage.where(F.lower(F.col("product")) == "pay")


def classify_usage(usage: DataFrame, rules: Sequence[FeatureRule], cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame | None:
    """(actor_id, feature_activity_date, feature_name) per pay-product usage row and matching usage rule.

    Usage rules have no date bound: days before sign-up count.
    """
    rules = [r for r in rules if r.source == "usage"]
    if not rules:
        return None
    pay = pay_usage(usage)
    labelled = [F.when(r.predicate(cfg, pay.schema), r.label_column()) for r in rules]
    return _explode_labels(pay, labelled, F.col("actor_id"), F.col("daily_date"))


def classify_events(events: DataFrame, rules: Sequence[FeatureRule], cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame | None:
    """(actor_id, feature_activity_date, feature_name) per app event and matching event rule.

    The actor is the event's user; the day is the UTC date of the event time.
    """
    rules = [r for r in rules if r.source == "events"]
    if not rules:
        return None
    labelled = [F.when(r.predicate(cfg, events.schema), r.label_column()) for r in rules]
    return _explode_labels(events, labelled, F.col("user_id"), utc_date(F.col("timestamp")))


def leg_facts(txns: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG, rules: Sequence[FeatureRule] = DEFAULT_RULES) -> DataFrame:
    """Distinct per-day facts of the ledger from one scan.

    Rows ``(actor_id, txn_date, feature_name, transaction_id, is_label)`` are
    either a rule label earned that day (``is_label``, ``transaction_id``
    NULL) or a savings transaction of that day (``feature_name`` NULL); legs
    without an actor are dropped. Both the feature table and the daily
    transaction counts read this one relation, so the ledger is scanned and
    shuffled once for both: consumers split it on ``is_label``, an aggregate
    output, which the optimizer keeps above the shared aggregation, so both
    plans share one exchange. (Consumers should not filter on the grouping
    columns, which would be pushed below the aggregation and split the plans.)
    """
    types = tuple(dict.fromkeys(cfg.savings_account_types + cfg.tpap_account_types))
    legs = ledger_legs(txns, types, cfg).where(F.col("actor_id").isNotNull())
    acct = F.col("account_from_type")
    in_class = {
        "savings": acct.isin(*cfg.savings_account_types),
        "tpap": acct.isin(*cfg.tpap_account_types),
        "legs": acct.isin(*cfg.savings_account_types) | acct.isin(*cfg.tpap_account_types),
    }
    none = F.lit(None).cast("string")
    facts = [
        F.when(in_class[r.source] & r.predicate(cfg, legs.schema), F.struct(r.label_column().alias("l"), none.alias("t")))
        for r in rules if r.source in _LEG_SOURCES
    ]
    facts.append(F.when(in_class["savings"], F.struct(none.alias("l"), F.col("transaction_id").alias("t"))))
    return (
        legs.select("actor_id", "txn_date", F.explode(F.array(*facts)).alias("f"))
        .where(F.col("f").isNotNull())
        .select("actor_id", "txn_date", F.col("f.l").alias("feature_name"), F.col("f.t").alias("transaction_id"))
        .groupBy("actor_id", "txn_date", "feature_name", "transaction_id")
        .agg(F.max(F.col("feature_name").isNotNull()).alias("is_label"))
    )


def activity_from_facts(
    facts: DataFrame,
    usage: DataFrame | None,
    events: DataFrame | None,
    cohort: DataFrame,
    cfg: AnalysisConfig = DEFAULT_CONFIG,
    rules: Sequence[FeatureRule] = DEFAULT_RULES,
) -> DataFrame:
    """:func:`feature_activity` with the ledger part taken from :func:`leg_facts`."""
    rows = facts.where(F.col("is_label")).select(
        "actor_id", F.col("txn_date").alias("feature_activity_date"), "feature_name"
    )
    for part in (classify_usage(usage, rules, cfg) if usage is not None else None,
                 classify_events(events, rules, cfg) if events is not None else None):
        if part is not None:
            rows = rows.unionByName(part)
    rows = restrict_to_cohort(rows.distinct(), cohort)
    return with_first_activity(rows).select(*ACTIVITY_COLUMNS)


def classify(source: DataFrame, kind: str, rules: Sequence[FeatureRule] = DEFAULT_RULES,
             cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame | None:
    """(actor_id, feature_activity_date, feature_name) rows of one source under the rules.

    `kind` is ``legs`` (ledger legs of any account type), ``usage`` or
    ``events``; rules reading other sources are ignored.
    """
    if kind == "legs":
        return classify_legs(source, rules, cfg)
    if kind == "usage":
        return classify_usage(source, rules, cfg)
    if kind == "events":
        return classify_events(source, rules, cfg)
    raise ValueError(f"unknown source kind {kind!r}")


def with_first_activity(activity: DataFrame) -> DataFrame:
    """Add the earliest day per actor and label to distinct activity rows."""
    w = Window.partitionBy("actor_id", "feature_name")
    return activity.select(
        "actor_id",
        "feature_activity_date",
        "feature_name",
        F.min("feature_activity_date").over(w).alias("feature_first_activity_date"),
    )


def _labelled_rows(legs, usage, events, rules, cfg) -> DataFrame:
    parts = [
        classify_legs(legs, rules, cfg) if legs is not None else None,
        classify_usage(usage, rules, cfg) if usage is not None else None,
        classify_events(events, rules, cfg) if events is not None else None,
    ]
    parts = [p for p in parts if p is not None]
    if not parts:
        raise ValueError("no rule reads any of the given sources")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_activity(
    txns: DataFrame | None,
    usage: DataFrame | None,
    events: DataFrame | None,
    cohort: DataFrame | None,
    cfg: AnalysisConfig = DEFAULT_CONFIG,
    rules: Sequence[FeatureRule] = DEFAULT_RULES,
) -> DataFrame:
    """Distinct (actor, day, label) activity with first use, for the given rules.

    With a cohort, only cohort actors are kept (rows with a NULL actor never
    match). Without one, every actor is kept and a NULL actor forms its own
    actor.
    """
    legs = None
    if txns is not None and any(r.source in _LEG_SOURCES for r in rules):
        types = tuple(dict.fromkeys(cfg.savings_account_types + cfg.tpap_account_types))
        legs = ledger_legs(txns, types, cfg)
    rows = _labelled_rows(legs, usage, events, rules, cfg).distinct()
    if cohort is not None:
        rows = restrict_to_cohort(rows, cohort)
    return with_first_activity(rows).select(*ACTIVITY_COLUMNS)


def rule_activity(
    rule: FeatureRule,
    txns: DataFrame | None,
    usage: DataFrame | None,
    events: DataFrame | None,
    cohort: DataFrame | None,
    cfg: AnalysisConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Activity rows of a single rule; the cohort applies when the rule asks for it."""
    return feature_activity(txns, usage, events, cohort if rule.cohort_only else None, cfg, rules=(rule,))


def pay_features_base(cohort: DataFrame, activity: DataFrame) -> DataFrame:
    """Every cohort row with each of its activity rows; NULL-padded without activity."""
    return cohort.join(activity, "actor_id", "left").select(
        "actor_id", "onb_date", "onb_month", "feature_activity_date", "feature_name", "feature_first_activity_date"
    )


def feature_timeline(feature_base: DataFrame) -> DataFrame:
    """The feature table by actor, then activity day (NULL first)."""
    return feature_base.orderBy(F.col("actor_id").asc_nulls_first(), F.col("feature_activity_date").asc_nulls_first())
