"""Versioned table storage on plain Parquet folders.

A table write goes to a new folder that no reader knows yet; only after the
data is complete is one commit record appended to the store's log (itself a
Parquet table).  Readers resolve each table through the newest commit, so
they see the old or the new version and never a partial one; a write that
fails leaves the previous version in place; several tables committed in one
record (the three gold tables) change together; and rolling back is a new
commit that points at earlier folders.  Appending tables (incremental loads)
commit one folder per batch together with the source files it loaded, so a
restart skips files whose batch was committed and ignores a batch that was
not.  Merged tables are split into buckets by a hash of their key; a merge
rewrites the buckets that hold changed keys and leaves the others' files as
they are.

The store never deletes: superseded folders stay until an operator removes
them.  It assumes one writing process at a time per store.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("sources", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("buckets", T.ArrayType(T.IntegerType())),
])

# Buckets of a merged table. A merge rewrites only the buckets that hold changed keys.
DEFAULT_BUCKETS = 64


@dataclass(frozen=True)
class Staged:
    """A fully written, not yet committed table version."""

    layer: str
    table_name: str
    path: str
    rows: int
    mode: str = "replace"
    sources: tuple[str, ...] = ()
    schema_json: str | None = None
    buckets: tuple[int, ...] | None = None


class TableStore:
    """Tables under ``root``, versioned through an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._log: list[dict] | None = None
        self._log_lock = threading.RLock()

    # Log.

    def log(self) -> list[dict]:
        """All commit records, oldest first (a small metadata table).

        Read once per store object and kept up to date by ``commit``.
        """
        with self._log_lock:
            if self._log is None:
                try:
                    rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
                except Exception as exc:
                    if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                        raise
                    rows = []
                self._log = sorted((r.asDict() for r in rows), key=lambda r: (r["commit_id"], r["layer"], r["table_name"]))
            return list(self._log)

    def _next_commit_id(self) -> int:
        return max((r["commit_id"] for r in self.log()), default=0) + 1

    def commit(self, staged: list[Staged], note: str = "") -> int:
        """Make staged versions visible together, with one log append.

        Threads that share the store object commit in turn.
        """
        if not staged:
            return 0
        with self._log_lock:
            commit_id = self._next_commit_id()
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            records = [
                (commit_id, now, s.layer, s.table_name, s.mode, s.path, s.rows, list(s.sources), note, s.schema_json,
                 None if s.buckets is None else list(s.buckets))
                for s in staged
            ]
            self.spark.createDataFrame(records, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
            self._log = self.log() + [dict(zip(LOG_SCHEMA.names, rec)) for rec in records]
            return commit_id

    # Versions.

    def stage(
        self,
        df: DataFrame,
        layer: str,
        table_name: str,
        mode: str = "replace",
        sources: tuple[str, ...] = (),
        schema: T.StructType | None = None,
        text_limit: int | None = None,
    ) -> Staged:
        """Write ``df`` to a fresh folder, counting rows during the write.

        With ``schema``, the rows are conformed to it first (column order and
        types, see ``conform_for_write``) and the schema is recorded with the
        version.
        """
        if schema is not None:
            df = conform_for_write(df, schema, text_limit)
        path = self._new_path(layer, table_name)
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        rows = int(obs.get.get("rows", 0))
        return Staged(layer, table_name, path, rows, mode, tuple(sources), schema.json() if schema is not None else None)

    def _new_path(self, layer: str, table_name: str) -> str:
        return f"{self.root}/{layer}/{table_name}/version=v-{uuid.uuid4().hex}"

    def stage_merge(
        self,
        changes: DataFrame,
        layer: str,
        table_name: str,
        key: Column,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        schema: T.StructType,
        sources: tuple[str, ...] = (),
        buckets: int = DEFAULT_BUCKETS,
    ) -> Staged:
        """Merge ``changes`` into a table, rewriting only the buckets their keys fall in.

        ``combine(stored, changes)`` gets the rows of those buckets and returns
        what they hold from now on; rows of one key are always together, and a
        key that has changes must keep a row.  Choose ``buckets`` when the table
        is first merged, so that a bucket makes a file of a fitting size; later
        merges must use the same number.
        """
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        touched = sorted(r[0] for r in changes.select(bucket.alias("bucket")).distinct().collect())
        path = self._new_path(layer, table_name)
        if not touched:
            return Staged(layer, table_name, path, 0, "merge", tuple(sources), schema.json(), ())
        folders = [f for b, f in self._buckets(self._entries(layer, table_name)).items() if b in touched]
        stored = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        merged = combine(stored, changes.select(*schema.names)).select(*schema.names).withColumn("bucket", bucket)
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        merged.observe(obs, F.count(F.lit(1)).alias("rows")).repartition("bucket").write.partitionBy("bucket").parquet(path)
        return Staged(layer, table_name, path, int(obs.get.get("rows", 0)), "merge", tuple(sources), schema.json(), tuple(touched))

    def write(
        self,
        df: DataFrame,
        layer: str,
        table_name: str,
        note: str = "",
        schema: T.StructType | None = None,
        text_limit: int | None = None,
    ) -> Staged:
        """Replace a table: stage, then commit."""
        staged = self.stage(df, layer, table_name, schema=schema, text_limit=text_limit)
        self.commit([staged], note)
        return staged

    def append(self, df: DataFrame, layer: str, table_name: str, sources: tuple[str, ...], note: str = "") -> Staged:
        """Add a batch to a table, recording the source files it loaded."""
        staged = self.stage(df, layer, table_name, mode="append", sources=sources)
        self.commit([staged], note)
        return staged

    def _entries(self, layer: str, table_name: str, upto: int | None = None) -> list[dict]:
        rows = [
            r for r in self.log()
            if r["layer"] == layer and r["table_name"] == table_name and (upto is None or r["commit_id"] <= upto)
        ]
        last_replace = max((i for i, r in enumerate(rows) if r["mode"] == "replace"), default=None)
        return rows if last_replace is None else rows[last_replace:]

    @staticmethod
    def _buckets(entries: list[dict]) -> dict[int, str]:
        """Per bucket of a merged table: the folder that holds its newest rows."""
        return {b: f"{r['path']}/bucket={b}" for r in entries for b in r["buckets"] or ()}

    def paths(self, layer: str, table_name: str, upto: int | None = None) -> list[str]:
        """Folders that make up the table's current (or a past) version."""
        entries = self._entries(layer, table_name, upto)
        return [r["path"] for r in entries if r["buckets"] is None] + list(self._buckets(entries).values())

    def exists(self, layer: str, table_name: str) -> bool:
        return bool(self.paths(layer, table_name))

    def read(self, layer: str, table_name: str, schema: T.StructType | None = None, upto: int | None = None) -> DataFrame:
        """The table as of the newest commit (or commit ``upto``).

        Without ``schema``, the columns recorded with the version are used
        when there are any (a version folder may hold extra columns that are
        not part of the table).
        """
        entries = self._entries(layer, table_name, upto)
        if schema is None and entries and entries[-1].get("schema_json"):
            schema = T.StructType.fromJson(json.loads(entries[-1]["schema_json"]))
        paths = self.paths(layer, table_name, upto)
        if not paths:
            if schema is None:
                raise KeyError(f"{layer}.{table_name} has no committed version")
            return self.spark.createDataFrame([], schema)
        if schema is None:
            return self.spark.read.parquet(*paths)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def loaded_sources(self, layer: str, table_name: str) -> set[str]:
        """Source files recorded by committed batches of the table."""
        return {s for r in self._entries(layer, table_name) for s in (r["sources"] or [])}

    def rows(self, layer: str, table_name: str) -> int:
        """Number of rows the table holds; merged tables are counted, others know it from their writes."""
        entries = self._entries(layer, table_name)
        if any(r["buckets"] is not None for r in entries):
            return self.read(layer, table_name).count()
        return sum(r["rows"] for r in entries)

    def commits(self) -> list[int]:
        return sorted({r["commit_id"] for r in self.log()})

    def restore(self, tables: list[tuple[str, str]], commit_id: int, note: str = "rollback") -> int:
        """Point ``tables`` back at their versions as of ``commit_id``, together."""
        staged = []
        for layer, name in tables:
            entries = self._entries(layer, name, commit_id)
            for i, e in enumerate(entries):
                mode = "replace" if i == 0 else "append" if e["buckets"] is None else "merge"
                buckets = None if e["buckets"] is None else tuple(e["buckets"])
                staged.append(Staged(layer, name, e["path"], e["rows"], mode, tuple(e["sources"] or ()), e.get("schema_json"), buckets))
        return self.commit(staged, note)

    def publish_together(self, layer: str, tables: dict[str, list[str]]) -> None:
        """Create catalog views ``layer.table`` that all follow the commit log.

        A view asks the log for its table's newest version when it is read, so
        the one log record that commits several tables switches all their
        views at once.  Only tables that are replaced as a whole can be
        published this way.  ``tables`` gives each table's columns.
        """
        for name, columns in tables.items():
            newest = (
                "SELECT max_by(regexp_extract(path, 'version=([^/]+)', 1), commit_id) "
                f"FROM parquet.`{self.log_path}` WHERE layer = '{layer}' AND table_name = '{name}'"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {', '.join(columns)} "
                f"FROM parquet.`{self.root}/{layer}/{name}` WHERE version = ({newest})"
            )

    def publish_views(self, tables: list[tuple[str, str]]) -> list[str]:
        """Expose tables as temporary views named ``layer_table`` for SQL users."""
        names = []
        for layer, name in tables:
            view = f"{layer}_{name}"
            self.read(layer, name).createOrReplaceTempView(view)
            names.append(view)
        return names


def conform_for_write(df: DataFrame, schema: T.StructType, text_limit: int | None = None) -> DataFrame:
    """Rows in the declared column order and types; over-long text fails the write.

    ``DataFrame.to`` reorders and up-casts columns and refuses missing or
    incompatible ones.  With ``text_limit``, a text value longer than the
    limit raises during the write, so the table's previous version stays.
    """
    out = df.to(schema)
    if text_limit is None:
        return out
    checked = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            too_long = F.length(c) > F.lit(text_limit)
            message = F.lit(f"{f.name} exceeds {text_limit} characters")
            c = F.when(too_long, F.raise_error(message).cast("string")).otherwise(c)
        checked.append(c.alias(f.name))
    return out.select(*checked)


def run_root(spark: SparkSession, name: str) -> str:
    """A fresh store folder for one run of a job, under the shared warehouse folder.

    Used when a job is run without a store of its own: the folder comes from
    the session's ``spark.sql.warehouse.dir``, never a machine-local path.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/strata-runs/{name}-{uuid.uuid4().hex[:12]}"
