"""The shared, lazily built graph of the adoption analysis.

:class:`Analysis` names every intermediate relation once (legs, cohort,
activity, anchors, daily counts, windows). Jobs pick the relations they need;
nothing is computed until an action runs, so Catalyst sees whole plans and
prunes what a job does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.operators import cohort as co
from uptake.operators import features as fe
from uptake.operators import impact as im
from uptake.operators import ledger as le
from uptake.sources import Sources

PAY_DETAILS_COLUMNS = ("actor_id", "onb_date", "onb_month") + tuple(c for c in le.LEG_COLUMNS if c != "actor_id")


def matched_details(cohort: DataFrame, savings_legs: DataFrame) -> DataFrame:
    """Every cohort row with each savings leg of its actor.

    An inner join, so that adaptive execution can split a skewed actor on the leg
    side (a left outer join cannot split its right side).
    """
    return cohort.join(savings_legs, "actor_id").select(*PAY_DETAILS_COLUMNS)


def idle_details(cohort: DataFrame, matched: DataFrame) -> DataFrame:
    """The cohort rows of actors without `matched` rows, with NULL in the leg columns."""
    idle = cohort.join(matched.select("actor_id").distinct(), "actor_id", "left_anti")
    return idle.select("actor_id", "onb_date", "onb_month", *[F.lit(None).cast(matched.schema[c].dataType).alias(c) for c in PAY_DETAILS_COLUMNS[3:]])


def pay_details(cohort: DataFrame, savings_legs: DataFrame) -> DataFrame:
    """Every cohort row with each savings leg of its actor; NULL-padded without legs."""
    matched = matched_details(cohort, savings_legs)
    return matched.unionByName(idle_details(cohort, matched))


class Analysis:
    """Relations of one analysis run over one set of sources."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None, cfg: AnalysisConfig = DEFAULT_CONFIG,
                 sources: Sources | None = None, rules: tuple[fe.FeatureRule, ...] = fe.DEFAULT_RULES):
        self.spark = spark
        self.cfg = cfg
        self.rules = tuple(rules)
        self.src = sources if sources is not None else Sources(spark, source_dir)
        self.source_dir = source_dir

    # --------------------------------------------------------------- cohort
    @cached_property
    def onboarded(self) -> DataFrame:
        return co.onboarded_actors(self.src.acquisition_details, self.cfg)

    @cached_property
    def cohort(self) -> DataFrame:
        return co.eligible_cohort(self.src.acquisition_details, self.src.user_base_fact, self.src.risk_indicators, self.cfg)

    # ----------------------------------------------------------------- legs
    @cached_property
    def savings_legs(self) -> DataFrame:
        return le.savings_legs(self.src.pay_transactions, self.cfg)

    @cached_property
    def tpap_legs(self) -> DataFrame:
        return le.tpap_legs(self.src.pay_transactions, self.cfg)

    @cached_property
    def pay_details(self) -> DataFrame:
        return pay_details(self.cohort, self.savings_legs)

    # ------------------------------------------------------------- features
    @cached_property
    def leg_facts(self) -> DataFrame:
        return fe.leg_facts(self.src.pay_transactions, self.cfg, self.rules)

    @cached_property
    def activity(self) -> DataFrame:
        return fe.activity_from_facts(
            self.leg_facts, self.src.fc_usage_base_static, self.src.app_events, self.cohort, self.cfg, self.rules
        )

    @cached_property
    def label_activity(self) -> DataFrame:
        """The same rows as `activity` for jobs that need no transaction counts: no transaction ids are shuffled."""
        return fe.feature_activity(self.src.pay_transactions, self.src.fc_usage_base_static, self.src.app_events, self.cohort, self.cfg, self.rules)

    @cached_property
    def label_adoptions(self) -> DataFrame:
        """The same rows as `adoptions`, from `label_activity`."""
        return im.first_adoptions_from_activity(self.cohort, self.label_activity)

    def rule_activity(self, name: str, cfg: AnalysisConfig | None = None) -> DataFrame:
        rule = {r.name: r for r in self.rules}.get(name) or fe.RULES_BY_NAME[name]
        return fe.rule_activity(
            rule, self.src.pay_transactions if rule.source in ("savings", "tpap", "legs") else None,
            self.src.fc_usage_base_static if rule.source == "usage" else None,
            self.src.app_events if rule.source == "events" else None,
            self.cohort, cfg or self.cfg,
        )

    @cached_property
    def feature_base(self) -> DataFrame:
        return fe.pay_features_base(self.cohort, self.label_activity)

    # --------------------------------------------------------------- impact
    @cached_property
    def daily(self) -> DataFrame:
        return im.daily_txn_counts_from_facts(self.cohort, self.leg_facts)

    @cached_property
    def adoptions(self) -> DataFrame:
        return im.first_adoptions_from_activity(self.cohort, self.activity)

    @cached_property
    def pre_post(self) -> DataFrame:
        return im.pre_post_counts(self.adoptions, self.daily, self.cfg)

    @cached_property
    def delayed(self) -> DataFrame:
        return im.delayed_adopters(self.adoptions, self.onboarded, self.cfg.delayed_min_days)

    @cached_property
    def offsets(self) -> DataFrame:
        span = max(abs(self.cfg.delayed_before.lo), abs(self.cfg.delayed_after.hi))
        return im.adoption_day_offsets(self.delayed, self.daily, span)

    @cached_property
    def window_activity(self) -> DataFrame:
        return im.window_activity(self.offsets, self.cfg)

    def cross_attach_report(self) -> DataFrame:
        return im.cross_attach_impact(self.pre_post)

    def delayed_adopter_report(self) -> DataFrame:
        return im.delayed_adoption_impact(self.window_activity)
