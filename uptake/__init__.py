"""uptake: payment feature adoption analytics on Spark.

The library measures how payment activity changes around the day a user first
adopts a payment feature. It splits a two-party ledger into per-user legs,
selects an eligible cohort, classifies ledger legs, usage rows and app events
into features with configurable rules, and compares transaction counts before
and after first use.

Layout:

* ``uptake.sources``    -- declared schemas, validated reads, durable table store
* ``uptake.functions``  -- small Column helpers (dates, exact ratios, text tests)
* ``uptake.operators``  -- DataFrame -> DataFrame operators (legs, cohort,
  feature rules, impact windows, audits, graph, sketches, models)
* ``uptake.plans``      -- end-to-end jobs with the signature ``(spark, source_dir)``
* ``uptake.streaming``  -- Structured Streaming jobs over the same sources
"""

from uptake.config import AnalysisConfig, DEFAULT_CONFIG

__all__ = ["AnalysisConfig", "DEFAULT_CONFIG"]
