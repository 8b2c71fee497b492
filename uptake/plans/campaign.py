"""Cross-sell campaigns: which feature to offer whom."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import campaign as ca
from uptake.plans.analysis import Analysis
from uptake.sources import TableStore, materialize

#: The day of the campaign, half a year before it and half a year after it.
BEFORE, AS_OF, AFTER = dt.date(2024, 7, 1), dt.date(2025, 1, 1), dt.date(2025, 7, 1)


def next_feature_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three features that each user is likeliest to take up next, as of 1 January 2025.

    Writes the list, replacing the earlier one, and beside it a table with the
    list's hits in the half-year after that day and those of a ranking by
    popularity (`campaign_hits`).
    """
    store = TableStore.for_sources(spark, source_dir, area="campaign")
    a = Analysis(spark, source_dir)
    uses = materialize(ca.uses_before(a.label_activity, a.cohort, BEFORE, AS_OF), store, "feature_uses")
    users = ca.users_at(uses, 1, AS_OF)
    rates = ca.adoption_rates(ca.users_at(uses, 0, BEFORE), BEFORE, AS_OF, users)
    offers = materialize(ca.next_features(users, rates), store, "next_feature_campaign")
    popular = ca.next_features(users, ca.popularity(users))
    report = [ca.hits(o, users, AS_OF, AFTER).select(F.lit(name).alias("ranking"), "*") for name, o in (("campaign", offers), ("popularity", popular))]
    store.publish(report[0].unionByName(report[1]), "campaign_hits", count_rows=False)
    return offers


def campaign_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the offers of the last campaign were taken up, beside those of a ranking by popularity."""
    return TableStore.for_sources(spark, source_dir, area="campaign").read("campaign_hits")
