"""Recommended session settings for the adoption jobs on a cluster.

The library never changes a session's settings itself; pass these to the
session builder (or ``spark-submit --conf``) when starting a job.
"""

from __future__ import annotations


def recommended_settings(checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings the jobs are designed for.

    * UTC session time, so app-event dates are UTC dates.
    * Adaptive execution: runtime broadcast decisions from measured sizes,
      partition coalescing and skew-join splitting (a single account can hold
      a large share of all ledger rows).
    * ``spark.checkpoint.dir``: the shared folder for written tables, stream
      checkpoints and lineage cuts.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf
