"""Which unused features to offer a user next.

Adoption rates are learned from the past: users as they stood half a year before
the campaign's date, and what they started in the months up to it. A rate belongs
to a feature and a segment of similar users. Small segments lean on larger ones,
and these on all users. Every user then gets the unused features with the highest
rates of their segment.

Users are never paired with features in a join: the few rates of a segment travel
as one list, from which a user's own features are taken out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: So many users with a larger group's rate are added to a smaller group.
LEAN = 150.0


def uses_before(activity: DataFrame, cohort: DataFrame, *dates: dt.date) -> DataFrame:
    """Per (actor, feature): first use, and last use and days of use before each of `dates`, as columns `last_0`, `days_0` and so on.

    `joined` is the actor's first sign-up. One row per user and feature is all that the campaign needs.
    """
    day = F.col("feature_activity_date")
    columns = [F.min(day).alias("first")]
    for k, date in enumerate(dates):
        earlier = day < F.lit(date)
        columns += [F.max(F.when(earlier, day)).alias(f"last_{k}"), F.count_if(earlier).alias(f"days_{k}")]
    uses = activity.where("feature_name is not null").groupBy("actor_id", "feature_name").agg(*columns)
    return uses.join(cohort.groupBy("actor_id").agg(F.min("onb_date").alias("joined")), "actor_id")


def segments(as_of: dt.date) -> list[Column]:
    """What groups similar users, from coarse to fine: how recent their last use is, how many features they use, and for how long they have been users."""
    quiet, tenure = F.date_diff(F.lit(as_of), "last"), F.date_diff(F.lit(as_of), "joined")
    return [
        F.when(quiet <= 14, "active").when(quiet <= 60, "recent").otherwise("quiet"),
        F.when(F.size("used") <= 3, "few").when(F.size("used") <= 7, "some").otherwise("many"),
        F.when(tenure <= 120, "new").otherwise("settled"),
    ]


def users_at(uses: DataFrame, k: int, as_of: dt.date) -> DataFrame:
    """Users who had joined and used a feature before `as_of`, the `k`-th date: their features so far, all with the first use (`starts`), and their segments."""
    seen = F.col("first") < F.lit(as_of)
    users = uses.where(F.col("joined") < F.lit(as_of)).groupBy("actor_id", "joined").agg(
        F.max(f"last_{k}").alias("last"), F.collect_list(F.when(seen, F.col("feature_name"))).alias("used"),
        F.collect_list(F.struct("feature_name", "first")).alias("starts"),
    )
    return users.where("size(used) > 0").select("actor_id", "used", "starts", *[s.alias(f"s{n}") for n, s in enumerate(segments(as_of))])


def started_between(start: dt.date, end: dt.date) -> Column:
    """The features that a user first used from `start` to the day before `end`."""
    inside = F.filter("starts", lambda s: (s.first >= F.lit(start)) & (s.first < F.lit(end)))
    return F.transform(inside, lambda s: s.feature_name)


def _listed(rates: DataFrame, keys: list[str]) -> DataFrame:
    """The rates of each group as one list, from the highest on; ties by name."""
    return rates.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct((-F.col("rate")).alias("rate"), "feature_name"))).alias("rates"))


def adoption_rates(past: DataFrame, start: dt.date, end: dt.date, users: DataFrame) -> DataFrame:
    """(s0, s1, s2, rates): for each segment of `users`, how likely each feature that some of them use is to be started by one who lacks it.

    Learned from the users `past` at `start` and the features they first used up to the day before `end`.
    """
    levels = ["s0", "s1", "s2"]
    sizes = past.groupBy(*levels).agg(F.count("*").alias("users"))
    had = past.select(*levels, F.explode("used").alias("feature_name")).groupBy(*levels, "feature_name").agg(F.count("*").alias("had"))
    new = past.select(*levels, F.explode(started_between(start, end)).alias("feature_name")).groupBy(*levels, "feature_name").agg(F.count("*").alias("new"))
    total = users.select(F.count("*")).scalar()
    shares = users.select(F.explode("used").alias("feature_name")).groupBy("feature_name").agg((F.count("*") / total).alias("share"))
    offered = shares.agg(F.collect_list(F.struct("feature_name", "share"))).scalar()
    # Segments times features: a few hundred rows, whatever the number of users.
    groups = users.select(*levels).unionByName(past.select(*levels)).distinct().select(*levels, F.inline(offered))
    cells = groups.join(sizes, levels, "left").join(had, [*levels, "feature_name"], "left").join(new, [*levels, "feature_name"], "left").na.fill(0)
    # What few past users can't tell follows how common a feature is.
    rate, able = F.col("share"), F.col("users") - F.col("had")
    for depth in range(len(levels) + 1):
        alike = Window.partitionBy(*levels[:depth], "feature_name")
        rate = (F.sum("new").over(alike) + LEAN * rate) / (F.sum(able).over(alike) + LEAN)
    return _listed(cells.select(*levels, "feature_name", rate.alias("rate")), levels)


def popularity(users: DataFrame) -> DataFrame:
    """(s0, s1, s2, rates): the same list for every segment, by the share of `users` who use a feature. A yardstick for other rankings."""
    total = users.select(F.count("*")).scalar()
    shares = users.select(F.explode("used").alias("feature_name")).groupBy("feature_name").agg((F.count("*") / total).alias("rate"))
    return users.select("s0", "s1", "s2").distinct().withColumn("rates", _listed(shares, []).select("rates").scalar())


def next_features(users: DataFrame, rates: DataFrame, keep: int = 3) -> DataFrame:
    """(actor_id, feature_rank, feature_name, score): the `keep` features each user lacks with the highest rates of their segment."""
    offered = users.join(rates, ["s0", "s1", "s2"])
    unused = F.filter("rates", lambda r: ~F.array_contains("used", r.feature_name))
    ranked = offered.select("actor_id", F.posexplode(F.slice(unused, 1, keep)).alias("at", "offer"))
    return ranked.select("actor_id", (F.col("at") + 1).cast("int").alias("feature_rank"), "offer.feature_name", (-F.col("offer.rate")).alias("score"))


def hits(offers: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: how many features were offered, and how many of them the user first used from `start` to the day before `end`."""
    later = users.select("actor_id", started_between(start, end).alias("later"))
    taken = F.array_contains("later", F.col("feature_name"))
    return offers.join(later, "actor_id").agg(F.count("*").alias("offers"), F.count_if(taken).alias("hits"))
