"""Analysis parameters.

Every operator takes an :class:`AnalysisConfig`; the defaults reproduce the
standard analysis (sign-ups and ledger months from 2023-10-01 to 2025-06-30,
risk blocks up to 2025-05-30, UPI-number linking counted from 2025-01-30).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class DayWindow:
    """Inclusive range of day offsets relative to an anchor day."""

    lo: int
    hi: int

    def __post_init__(self) -> None:
        if self.lo > self.hi:
            raise ValueError(f"empty window {self.lo}..{self.hi}")


@dataclass(frozen=True)
class AnalysisConfig:
    # Analysis period; both ends inclusive. Ledger legs are kept when the
    # first day of their month lies in the period, sign-ups when their day does.
    start: dt.date = dt.date(2023, 10, 1)
    end: dt.date = dt.date(2025, 6, 30)
    # Risk decisions count as blocking up to this date (a month before `end`).
    risk_cutoff: dt.date = dt.date(2025, 5, 30)
    # Upper-cased risk statuses that exclude a user from the cohort.
    blocked_statuses: tuple[str, ...] = ("01. LEA_BLOCKED", "02. FRAUD_BLOCKED")
    # KYC level, matched exactly, that excludes a user onboarded in the period.
    min_kyc_level: str = "Min KYC"
    # Account types of savings legs and of linked third-party app legs.
    savings_account_types: tuple[str, ...] = ("SAVINGS",)
    tpap_account_types: tuple[str, ...] = ("TPAP ACCOUNT",)
    # App events count towards UPI-number linking from this day on.
    upi_mapper_since: dt.date = dt.date(2025, 1, 30)
    # Cross-attach windows (day offsets from first use).
    before: DayWindow = field(default_factory=lambda: DayWindow(-60, -30))
    after: DayWindow = field(default_factory=lambda: DayWindow(30, 60))
    # Delayed adopters: first use at least this many days after sign-up, and
    # the windows their report compares ('M2' after, '-M2' before).
    delayed_min_days: int = 90
    delayed_after: DayWindow = field(default_factory=lambda: DayWindow(61, 90))
    delayed_before: DayWindow = field(default_factory=lambda: DayWindow(-90, -61))

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"period starts after it ends: {self.start} > {self.end}")
        if not self.savings_account_types or not self.tpap_account_types:
            raise ValueError("account type sets may not be empty")
        if not self.blocked_statuses:
            raise ValueError("at least one blocking risk status is needed")
        if any(s != s.upper() for s in self.blocked_statuses):
            raise ValueError("blocking statuses are compared upper-cased; give them in upper case")

    def with_(self, **changes) -> "AnalysisConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = AnalysisConfig()
