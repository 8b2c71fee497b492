"""Durable derived tables with atomic replacement.

A :class:`TableStore` keeps each named table under ``<root>/<name>/``. Every
write goes to a fresh version folder; only after the write job has committed is
a one-line record appended to the table's commit log (``<root>/<name>/_commits``).
Readers resolve the latest committed version, so they never see a half-written
table, a rerun replaces rather than appends, and a job stopped part-way leaves
the previous version in place. Version folders of earlier runs are left for a
retention job; this module never deletes anything.

The root is normally the shared folder the cluster names in
``spark.checkpoint.dir`` (see :func:`storage_root`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("kind", T.StringType()),
        # Of a compacted version: the delta versions that need not be read beside it.
        T.StructField("includes", T.ArrayType(T.StringType())),
    ]
)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables, streaming checkpoints and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the cluster sets it, else the checkpoint
    folder set on this application with ``SparkContext.setCheckpointDir``.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared storage folder: set spark.checkpoint.dir for the cluster "
            "(or call SparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return root.rstrip("/")


def source_key(source_dir: str) -> str:
    """Short stable key of an input location, so outputs of different inputs never mix."""
    path = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def _join(*parts: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))


class TableStore:
    """Versioned, atomically replaced Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str, area: str = "tables") -> "TableStore":
        """The store used by jobs over the sources in `source_dir`."""
        return cls(spark, _join(storage_root(spark), "uptake", source_key(source_dir), area))

    def location(self, name: str) -> str:
        """Folder holding the versions and commit log of table `name`."""
        return _join(self.root, name)

    def _commits(self, name: str) -> str:
        return _join(self.location(name), "_commits")

    def _log(self, name: str) -> DataFrame | None:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits(name))
        except Exception as exc:  # no commit log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return log

    def _full_versions(self, log: DataFrame) -> DataFrame:
        return log.where(F.coalesce(F.col("kind"), F.lit("full")) == "full")

    def current(self, name: str) -> str | None:
        """Path of the latest committed full version of `name`, or None."""
        log = self._log(name)
        if log is None:
            return None
        row = self._full_versions(log).agg(F.max_by("path", "version").alias("path")).first()
        return None if row is None else row["path"]

    def _parts(self, name: str) -> tuple[str | None, list[str], list[str]]:
        """What makes up `name`: its latest full version's path, the paths of the deltas
        to resolve with it (oldest first), and all delta versions committed so far.

        A compacted version names the deltas it includes, so a merge that is
        committed while a compaction runs stays visible beside its result.
        """
        log = self._log(name)
        if log is None:
            return None, [], []
        base = self._full_versions(log).agg(F.max_by(F.struct("version", "path", "includes"), "version").alias("base")).first()["base"]
        deltas = log.where("kind = 'delta'").orderBy("version").select("version", "path").collect()
        versions = [d["version"] for d in deltas]
        if base is None:
            return None, [d["path"] for d in deltas], versions
        done = set(base["includes"]) if base["includes"] is not None else {v for v in versions if v < base["version"]}
        return base["path"], [d["path"] for d in deltas if d["version"] not in done], versions

    def deltas(self, name: str) -> list[str]:
        """Paths of the delta versions that the latest full version does not include, oldest first."""
        return self._parts(name)[1]

    def applied(self, name: str, batch_id: str) -> bool:
        """Whether a merge of batch `batch_id` into `name` has been committed."""
        log = self._log(name)
        return log is not None and log.where(F.col("batch") == batch_id).limit(1).count() > 0

    def exists(self, name: str) -> bool:
        """Whether `name` has a committed full version."""
        return self.current(name) is not None

    def has_rows(self, name: str) -> bool:
        """Whether `name` has any committed version, full or delta."""
        return self.exists(name) or bool(self.deltas(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed full version of `name`. A partitioned table that may be empty needs its `schema`."""
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def publish(
        self,
        df: DataFrame,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        count_rows: bool = True,
        batch_id: str | None = None,
        kind: str = "full",
        includes: Sequence[str] | None = None,
        rest: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int | None:
        """Write `df` as the new version of `name` and commit it.

        With `rest`, the version also gets the rows that it derives from those
        written, which spares computing `df` twice.
        Returns the number of rows written (from the written files' metadata
        when `count_rows`), else None.
        """
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = _join(self.location(name), f"v-{version}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if rest is not None:
            more = rest(self.spark.read.schema(df.schema).parquet(path)).write.mode("append")
            (more.partitionBy(*partition_by) if partition_by else more).parquet(path)
        rows = self.spark.read.parquet(path).count() if count_rows else None
        self._commit(name, version, path, rows, batch_id, kind, includes)
        return rows

    def _commit(self, name: str, version: str, path: str, rows, batch_id=None, kind: str = "full", includes=None) -> None:
        record = self.spark.createDataFrame([(version, path, rows, batch_id, kind, includes)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._commits(name))
        self._written[name] = path

    def publish_split(self, df: DataFrame, column: str, tables: dict[str, str]) -> None:
        """Write `df` once, partitioned by `column`, and commit each value's rows as its own table.

        `tables` maps a value of `column` to a table name. One scan and one
        write produce all the tables; each table's new version is the folder
        of its value (an empty table when no row has that value).
        """
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = _join(self.root, "_split", "-".join(sorted(tables.values())), f"v-{version}")
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        rest = df.drop(column).schema
        for value, name in tables.items():
            part = _join(path, f"{column}={value}")
            try:
                self.spark.read.schema(rest).parquet(part)
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self.spark.createDataFrame([], rest).write.mode("errorifexists").parquet(part)
            self._commit(name, version, part, None)

    def replace_parts(self, df: DataFrame, name: str, column: str, values: Sequence, compact_after: int | None = None) -> None:
        """Replace the rows of `name` that have one of `values` (None: null) in `column` with `df`.

        Only these rows are written; files with other values stay as they are.
        With `compact_after`, that many replacements are then joined to a new full
        version, for a column whose values keep growing in number.
        """
        self.publish(df, name, partition_by=[column], count_rows=False, kind="parts", includes=["" if v is None else str(v) for v in values])
        if compact_after:
            log = self._log(name)
            full = self._full_versions(log).agg(F.max("version")).first()[0]
            if log.where((F.col("kind") == "parts") & (F.col("version") > full)).count() >= compact_after:
                self.publish(self.read_parts(name, column, df.schema), name, partition_by=[column], count_rows=False)

    def read_parts(self, name: str, column: str, schema: T.StructType) -> DataFrame:
        """The table `name`, partitioned by `column`: its latest full version with all parts replaced since.

        A version that no value is read from any more is left out, so the number
        of versions read never exceeds the number of values.
        """
        log = self._log(name)
        versions = [] if log is None else log.where("kind in ('full', 'parts')").orderBy(F.desc("version")).collect()
        value = F.coalesce(F.col(column).cast("string"), F.lit(""))
        found, newer = None, set()
        for version in versions:
            rows = self.spark.read.schema(schema).parquet(version["path"])
            if version["kind"] == "full":
                rows = rows.where(~value.isin(*newer)) if newer else rows
                return rows if found is None else found.unionByName(rows)
            own = set(version["includes"]) - newer
            newer |= own
            if own:
                rows = rows.where(value.isin(*own))
                found = rows if found is None else found.unionByName(rows)
        raise FileNotFoundError(f"table {name} has no committed full version under {self.root}")

    def written(self, name: str) -> DataFrame:
        """The version of `name` that this store object committed last.

        A job that writes a table and then reads it reads exactly its own
        version, even if another writer commits in between.
        """
        return self.spark.read.parquet(self._written[name])

    def merge(
        self,
        name: str,
        updates: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        batch_id: str | None = None,
        compact_after: int = 8,
    ) -> None:
        """Merge `updates` into the keyed table `name` (merge on read).

        `resolve` collapses rows to one per key with an associative rule (a
        minimum, a maximum, the latest version by a timestamp, summed counts),
        so ``resolve(base UNION ALL deltas)`` is the table. A merge commits
        only ``resolve(updates)`` as a delta version, so its cost follows the
        batch, not the table; every `compact_after` deltas the table is
        rewritten as a new full version. With `batch_id`, a batch whose merge
        is already committed is skipped, which keeps additive rules (counts)
        exact when a batch is delivered twice.
        """
        if batch_id is not None and self.applied(name, batch_id):
            return
        self.publish(resolve(updates), name, count_rows=False, batch_id=batch_id, kind="delta")
        if len(self.deltas(name)) >= compact_after:
            self.compact(name, resolve)

    def read_merged(self, name: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The keyed table `name`: its latest full version and the deltas beside it, resolved."""
        return self._resolved(name, resolve)[0]

    def _resolved(self, name: str, resolve: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[str]]:
        base, deltas, versions = self._parts(name)
        paths = ([base] if base else []) + deltas
        if not paths:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return resolve(self.spark.read.parquet(*paths)), versions

    def compact(self, name: str, resolve: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite base and deltas of `name` as one full version."""
        table, versions = self._resolved(name, resolve)
        self.publish(table, name, count_rows=False, includes=versions)

    def append_new(self, name: str, rows: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ()) -> None:
        """Append the rows of `rows` whose `key` is not stored yet (an insert-only merge).

        The stored rows act as the set of keys seen so far. Stored keys that
        reappear are found with a semi join against the batch's keys -- the
        batch is the small side, so the planner can broadcast it and the
        stored keys are scanned (one column each) but not shuffled -- and the
        batch is then anti-joined with that small result. Appending the same
        rows again adds nothing; keys match NULL-safely.
        """
        path = _join(self.location(name), "data")
        try:
            existing = self.spark.read.schema(rows.schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            existing = None
        if existing is None:
            new = rows
        else:
            def same_key(left: DataFrame, right: DataFrame):
                cond = None
                for k in key:
                    c = left[k].eqNullSafe(right[k])
                    cond = c if cond is None else cond & c
                return cond

            seen = existing.select(*key)
            batch_keys = rows.select(*key)
            again = seen.join(batch_keys, same_key(seen, batch_keys), "left_semi")
            new = rows.join(again, same_key(rows, again), "left_anti")
        if partition_by:
            # Else every task would write its own small file for every partition value.
            new = new.hint("rebalance", *map(F.col, partition_by))
        writer = new.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def read_appended(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """All rows appended to `name` with :meth:`append_new`; none if nothing was ever appended.

        Without a `schema`, the stored one is read, and something must have been appended.
        """
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(_join(self.location(name), "data"))
        except Exception as exc:
            if schema is None or ("PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc)):
                raise
            return self.spark.createDataFrame([], schema)


def materialize(df: DataFrame, store: TableStore, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the new version of table `name` and return the rows read back.

    Downstream work then reads stored rows instead of recomputing `df`, which
    also cuts the lineage of long jobs.
    """
    store.publish(df, name, partition_by=partition_by, count_rows=False)
    return store.read(name)
