"""Column helpers against exact Python arithmetic."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from uptake.functions import any_element_contains_ci, half_up_ratio, leg_date, utc_date


def _half_up(n: int, d: int, digits: int = 2) -> float:
    q = Fraction(abs(n) * 10**digits, d)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return (whole if n >= 0 else -whole) / 10**digits


def test_half_up_ratio_is_exact(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**6, 10**6), rng.randint(1, 5000)) for _ in range(3000)]
    pairs += [(201, 200), (-45, 24), (1, 8), (-1, 8), (5, 1000), (0, 3), (10**15, 7), (-(10**15), 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_up_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for row in got:
        assert row.r == _half_up(row.n, row.d), (row.n, row.d, row.r)
    none = spark.createDataFrame([(1, 0), (1, -2), (1, None)], "n long, d long")
    assert [r.r for r in none.select(half_up_ratio(F.col("n"), F.col("d")).alias("r")).collect()] == [None, None, None]


def test_leg_and_event_dates(spark):
    utc = dt.timezone.utc
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 31, 23, 59, 59), dt.datetime(2024, 2, 1, 9), dt.datetime(2025, 1, 29, 20, 0, tzinfo=utc)),
         (None, dt.datetime(2024, 2, 1, 9), dt.datetime(2025, 1, 30, 0, 0, tzinfo=utc))],
        "settled timestamp_ntz, created timestamp_ntz, at timestamp",
    )
    rows = df.select(leg_date(F.col("settled"), F.col("created")).alias("d"), utc_date(F.col("at")).alias("u")).collect()
    assert [(r.d, r.u) for r in rows] == [(dt.date(2024, 1, 31), dt.date(2025, 1, 29)), (dt.date(2024, 2, 1), dt.date(2025, 1, 30))]


def test_element_test_never_spans_elements(spark):
    df = spark.createDataFrame([(["stand", "ing"],), (["Outstanding"],), ([None, "x"],), ([],), (None,)], "tags array<string>")
    got = [r.m for r in df.select(any_element_contains_ci(F.col("tags"), "standing").alias("m")).collect()]
    assert got == [False, True, False, False, None]
