"""Intermediate results written to the shared storage folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from uptake.sources.store import storage_root


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from a table written under the session's shared storage folder.

    Cuts the lineage: later steps neither recompute `df` nor depend on the
    executors that made it. Unlike ``checkpoint()`` it computes the rows once.
    """
    path = f"{storage_root(df.sparkSession)}/scratch/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
