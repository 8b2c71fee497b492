"""Late ledger rows in the stored pay_details table.

The table is stored by month. Ledger rows that arrive late belong to past
months, usually few. Those months are computed anew from the ledger and replace
what is stored; the files of all other months stay untouched. Running the same
step again replaces the months by the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.config import DEFAULT_CONFIG, AnalysisConfig
from uptake.operators.cohort import restrict_to_cohort
from uptake.operators.ledger import savings_legs


def booked_in(txns: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """The ledger rows that can have a leg in one of `months`, and some others.

    Compares plain columns with the ends of the months, so that the reader skips
    files and row groups by their statistics.
    """
    ends = [(m, (m + dt.timedelta(days=32)).replace(day=1)) for m in months]
    times = ("debited_at_ist", "credited_at_ist", "server_created_at_ist")
    test = F.lit(False)
    for column in times:
        for low, high in ends:
            test = test | ((F.col(column) >= F.lit(low)) & (F.col(column) < F.lit(high)))
    return txns.where(test)


def late_users(txns: DataFrame, late: Column, cohort: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (actor_id, txn_month) of the cohort's savings legs on ledger rows that are `late`."""
    return restrict_to_cohort(savings_legs(txns.where(late), cfg).select("actor_id", "txn_month").distinct(), cohort)


def month_details(txns: DataFrame, cohort: DataFrame, months: Sequence[dt.date], cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cohort's rows with each savings leg of `months`, as pay_details has them."""
    legs = savings_legs(booked_in(txns, months), cfg).where(F.col("txn_month").isin(*months))
    return cohort.join(legs, "actor_id")
