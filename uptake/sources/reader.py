"""Validated reads of the six source tables.

Each table is read as Parquet. The footer schema is checked before any data is
read: required columns must exist (names match regardless of case) with a type
that converts losslessly to the declared one. The result always carries the
declared schema, so downstream operators see stable names and types whatever
the physical files hold; extra columns are dropped by column pruning.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.sources.schemas import REQUIRED_COLUMNS, SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a required column or holds it with an incompatible type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    a_rank = _INTEGRAL_RANK.get(type(actual))
    d_rank = _INTEGRAL_RANK.get(type(declared))
    if a_rank and d_rank:
        return a_rank <= d_rank
    if isinstance(actual, T.DecimalType) and isinstance(declared, T.DecimalType):
        return actual.scale == declared.scale and actual.precision <= declared.precision
    if isinstance(actual, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _compatible(actual.elementType, declared.elementType)
    return False


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(source_dir, f"{name}.parquet") if "://" not in source_dir else f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(raw: DataFrame, name: str, *, required: tuple[str, ...] | None = None) -> DataFrame:
    """Check `raw` against the declared schema of source `name` and project to it."""
    declared = SOURCE_SCHEMAS[name]
    required = REQUIRED_COLUMNS[name] if required is None else required
    by_lower = {f.name.lower(): f for f in raw.schema.fields}
    problems = []
    for col_name in required:
        f = by_lower.get(col_name.lower())
        want = declared[col_name].dataType
        if f is None:
            problems.append(f"missing column {col_name}")
        elif not _compatible(f.dataType, want):
            problems.append(f"column {col_name} is {f.dataType.simpleString()}, expected {want.simpleString()}")
    if problems:
        raise SourceSchemaError(f"{name}: " + "; ".join(problems))
    cols = []
    for field in declared.fields:
        f = by_lower.get(field.name.lower())
        if f is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif f.dataType == field.dataType:
            cols.append(F.col(f"`{f.name}`").alias(field.name))
        elif _compatible(f.dataType, field.dataType):
            cols.append(F.col(f"`{f.name}`").cast(field.dataType).alias(field.name))
        else:
            # An optional column in an unexpected type is treated as absent.
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table from `path` with its declared schema, checked against the files as they are now."""
    return conform(spark.read.parquet(path), name)


class Sources:
    """Lazily read source tables under one folder (or explicit locations).

    ``Sources(spark, "/data/pay")`` reads ``/data/pay/<table>.parquet``;
    ``locations`` overrides single tables. A table is read, and its schema
    checked, the first time it is used.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, locations: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.locations = dict(locations or {})
        if source_dir is not None:
            for name in SOURCE_SCHEMAS:
                self.locations.setdefault(name, table_path(source_dir, name))
        missing = [n for n in SOURCE_SCHEMAS if n not in self.locations]
        if missing:
            raise ValueError(f"no location for sources: {missing}")

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Sources":
        """Sources backed by DataFrames (for example tables already in a catalog).

        Each frame is checked and projected to its declared schema like a file.
        """
        obj = cls.__new__(cls)
        obj.spark = spark
        obj.source_dir = None
        obj.locations = {}
        for name in SOURCE_SCHEMAS:
            if name not in frames:
                raise ValueError(f"missing source {name}")
            obj.__dict__[name] = conform(frames[name], name)
        return obj

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def pay_transactions(self) -> DataFrame:
        return read_source(self.spark, self.locations["pay_transactions"], "pay_transactions")

    @cached_property
    def acquisition_details(self) -> DataFrame:
        return read_source(self.spark, self.locations["acquisition_details"], "acquisition_details")

    @cached_property
    def user_base_fact(self) -> DataFrame:
        return read_source(self.spark, self.locations["user_base_fact"], "user_base_fact")

    @cached_property
    def risk_indicators(self) -> DataFrame:
        return read_source(self.spark, self.locations["risk_indicators"], "risk_indicators")

    @cached_property
    def fc_usage_base_static(self) -> DataFrame:
        return read_source(self.spark, self.locations["fc_usage_base_static"], "fc_usage_base_static")

    @cached_property
    def app_events(self) -> DataFrame:
        return read_source(self.spark, self.locations["app_events"], "app_events")

    def validate_all(self) -> None:
        """Read every source's footer schema and check it; raises SourceSchemaError."""
        for name in SOURCE_SCHEMAS:
            self.table(name)


def load_sources(spark: SparkSession, source_dir: str, locations: dict[str, str] | None = None) -> Sources:
    return Sources(spark, source_dir, locations)


def read_sources(spark: SparkSession, locations: str | dict[str, str]) -> Sources:
    """The six sources, from a folder or from a mapping of table name to location."""
    if isinstance(locations, str):
        return Sources(spark, locations)
    return Sources(spark, None, locations)
