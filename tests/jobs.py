"""Look up a job function by name across the job modules."""

from __future__ import annotations

import importlib

JOB_MODULES = (
    "uptake.plans.ledger",
    "uptake.plans.cohort",
    "uptake.plans.features",
    "uptake.plans.impact",
    "uptake.plans.adoption",
    "uptake.plans.activity",
    "uptake.plans.tables",
    "uptake.plans.quality",
    "uptake.plans.maintenance",
    "uptake.plans.network",
    "uptake.plans.approximate",
    "uptake.plans.models",
    "uptake.plans.campaign",
    "uptake.streaming.jobs",
)

# Jobs whose reference statement is another job's (same rows).
SAME_AS = {"derived_table_roundtrip": "pay_details_table"}


def job(name: str):
    for m in JOB_MODULES:
        mod = importlib.import_module(m)
        f = getattr(mod, name, None)
        if callable(f) and getattr(f, "__module__", None) == m:
            return f
    raise KeyError(name)


def all_jobs() -> list[str]:
    names = []
    for m in JOB_MODULES:
        mod = importlib.import_module(m)
        for n, f in vars(mod).items():
            if callable(f) and getattr(f, "__module__", None) == m and not n.startswith("_"):
                code = getattr(f, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                    names.append(n)
    return sorted(names)
