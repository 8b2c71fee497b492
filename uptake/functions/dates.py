"""Date helpers.

Ledger times (``*_ist``) are wall-clock India times stored without a zone
(``timestamp_ntz``); cutting them to a date shifts nothing. App event times are
UTC instants; run the session in UTC so that their date is the UTC date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def leg_date(settled_at: Column, created_at: Column) -> Column:
    """Calendar date of a leg: its settlement time, else the creation time."""
    return F.to_date(F.coalesce(settled_at, created_at))


def day_offset(day: Column, anchor: Column) -> Column:
    """Signed number of days from `anchor` to `day` (``day - anchor``)."""
    return F.datediff(day, anchor)


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a zoned timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
