"""Command line: ``python -m uptake <job> --sources DIR [--show N]``.

Runs one job over the six source tables in DIR (each ``<table>.parquet``, a
file or a folder) and prints its first rows. ``python -m uptake list`` lists
the jobs. Jobs that write tables keep them under ``spark.checkpoint.dir``,
which must point at a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = (
    "uptake.plans.ledger", "uptake.plans.cohort", "uptake.plans.features", "uptake.plans.impact",
    "uptake.plans.adoption", "uptake.plans.activity", "uptake.plans.tables", "uptake.plans.quality",
    "uptake.plans.maintenance", "uptake.plans.network", "uptake.plans.approximate", "uptake.plans.models",
    "uptake.plans.campaign", "uptake.streaming.jobs",
)


def jobs() -> dict:
    found = {}
    for m in MODULES:
        mod = importlib.import_module(m)
        for name, f in vars(mod).items():
            code = getattr(f, "__code__", None)
            if callable(f) and not name.startswith("_") and getattr(f, "__module__", None) == m and code is not None \
                    and code.co_varnames[:2] == ("spark", "source_dir"):
                found[name] = f
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="uptake")
    parser.add_argument("job")
    parser.add_argument("--sources", help="folder holding the six source tables")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.sources:
        parser.error("give a job name from `uptake list` and --sources")
    from pyspark.sql import SparkSession

    # No web UI: batch runs are inspected through event logs and plans.
    spark = SparkSession.builder.appName(f"uptake-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    available[args.job](spark, args.sources).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
