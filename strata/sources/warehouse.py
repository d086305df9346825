"""The warehouse store: versioned Parquet tables per layer, committed together, and a load audit.

Each write goes to a new version folder under ``<root>/<layer>/<table>/`` and becomes visible when a
snapshot names it (see :mod:`strata.sources.snapshots`). Steps inside :meth:`Warehouse.transaction`
are committed as one snapshot, so readers see all of their tables or none. A table may consist of parts (a
batch or a key bucket each) that are replaced one by one.

Tables and views also appear in the session catalog as views over the snapshot's files, under one database
per layer (``bronze``, ``silver``, ``gold``). A view such as the sales fact names the files of all
tables it joins, so it never mixes two snapshots.
"""

import datetime as _dt
import json
import re
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.limits import over_length, refuse_over_length
from strata.sources.snapshots import Snapshot, SnapshotLog, Table

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("seconds", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("error_class", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

#: Table name of the audit row that summarises a whole batch of steps.
BATCH = "(batch)"


@dataclass
class StepResult:
    table_name: str
    rows: int
    status: str
    seconds: int
    rejected: int = 0
    error: str | None = None
    error_class: str | None = None


@dataclass
class Warehouse:
    """Tables of one warehouse under ``root`` (a folder every executor can reach).

    ``in_catalog`` tells whether published tables appear in the session catalog. ``pinned`` is the snapshot that is
    read; without it, the newest one.
    """

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    in_catalog: bool = True
    pinned: Snapshot | None = None

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.snapshots = SnapshotLog(self.spark, f"{self.root}/_snapshots")
        self._staged: Snapshot | None = None

    def _fs_path(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return fs.exists(p)

    # -- snapshots -------------------------------------------------------------------
    def snapshot(self) -> Snapshot:
        """What readers see now; inside a transaction, with the changes made so far."""
        return self._staged or self.pinned or self.snapshots.current()

    def at(self, number: int | None = None) -> "Warehouse":
        """This warehouse as of one snapshot (the newest if not given), whatever is committed later."""
        held = self.snapshots.current() if number is None else self.snapshots.read(number)
        return replace(self, pinned=held)

    @contextmanager
    def transaction(self, note: str = "") -> Iterator[None]:
        """Commit everything published inside as one snapshot, or nothing if it fails. An inner one joins the outer."""
        if self._staged is not None:
            yield
            return
        if self.pinned:
            raise ValueError("a warehouse as of a snapshot can only be read")
        before = self.snapshots.current()
        self._staged = replace(before, note=note)
        try:
            yield
            changed = self._staged
        finally:
            self._staged = None
        if replace(changed, note=before.note) != before:
            self.snapshots.commit(changed)
        self.sync_catalog()

    def restore(self, number: int) -> Snapshot:
        """Make the tables and views of an earlier snapshot current again, all together."""
        with self.transaction(f"restored snapshot {number}"):
            old = self.snapshots.read(number)
            self._staged = replace(self._staged, tables=old.tables, views=old.views)
        return self.snapshots.current()

    # -- tables ----------------------------------------------------------------------
    def new_version_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/v{time.time_ns():020d}_{self.run_id}"

    def current_path(self, layer: str, name: str) -> str | None:
        """The folder of a table that was published as a whole, or None when there is none."""
        table = self.snapshot().tables.get(f"{layer}.{name}")
        return f"{self.root}/{table.parts['']}" if table and "" in table.parts else None

    def has(self, layer: str, name: str) -> bool:
        held = self.snapshot()
        return f"{layer}.{name}" in held.tables or f"{layer}.{name}" in held.views

    def read(self, layer: str, name: str, parts: list[str] | None = None) -> DataFrame:
        """A table or view of the snapshot, or only some ``parts`` of a table."""
        held = self.snapshot()
        if f"{layer}.{name}" in held.views:
            return self.spark.sql(self._resolved(held, held.views[f"{layer}.{name}"]))
        table = held.tables.get(f"{layer}.{name}")
        if table is None:
            raise FileNotFoundError(f"{layer}.{name} has no committed version under {self.root}")
        paths = [f"{self.root}/{path}" for part, path in table.parts.items() if parts is None or part in parts]
        return (self.spark.read.schema(table.struct()).parquet(*paths) if paths
                else self.spark.createDataFrame([], table.struct()))

    def write(self, df: DataFrame, layer: str, name: str, **options) -> tuple[str, int]:
        """Write ``df`` to a new version folder, which no reader sees yet; return its path and the rows written."""
        path = self.new_version_path(layer, name)
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**options).parquet(path)
        return path, int(obs.get["rows"])

    def _put(self, layer: str, name: str, schema: T.StructType, parts: Mapping[str, str], replace_all: bool) -> None:
        with self.transaction():
            held = self._staged.tables.get(f"{layer}.{name}")
            kept = {} if replace_all or held is None else held.parts
            fields = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields]).jsonValue()
            if kept and held.schema != fields:
                raise ValueError(f"parts of {layer}.{name} have other columns; replace the whole table to change them")
            paths = {part: path.removeprefix(f"{self.root}/") for part, path in parts.items()}
            self._staged = self._staged.with_table(f"{layer}.{name}", Table(fields, {**kept, **paths}))

    def publish(self, df: DataFrame, layer: str, name: str, text_limit: int | None = None, part: str = "") -> int:
        """Write a new version of a table, or of one ``part`` of it, and make it current. Returns rows written.

        With ``text_limit``, a text value longer than the limit fails the write
        (the previous version stays current) instead of being stored.
        """
        if text_limit is not None:
            df = refuse_over_length(df, text_limit)
        path, rows = self.write(df, layer, name)
        self._put(layer, name, df.schema, {part: path}, replace_all=not part)
        return rows

    def publish_checked(self, df: DataFrame, layer: str, name: str, text_limit: int, part: str = "") -> tuple[int, int]:
        """Publish ``df`` with its over-length rows held back in ``quarantine.<name>``; return rows stored and held back.

        One write deals the rows to two folders, one for each table, so the input is read once.
        """
        path = self.new_version_path(layer, name)
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        marked = df.withColumn("over_length", over_length(df, text_limit))
        marked.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if("over_length").alias("held_back")) \
            .write.partitionBy("over_length").parquet(path)
        with self.transaction():
            for own_layer, flag in ((layer, "false"), ("quarantine", "true")):
                folder = f"{path}/over_length={flag}"  # there is none if no row belongs there
                self._put(own_layer, name, df.schema, {part: folder} if self._exists(folder) else {}, replace_all=not part)
                if part and not self._exists(folder):
                    self._drop_part(own_layer, name, part)
        held_back = int(obs.get["held_back"])
        return int(obs.get["rows"]) - held_back, held_back

    def _drop_part(self, layer: str, name: str, part: str) -> None:
        table = self._staged.tables[f"{layer}.{name}"]
        kept = {own: path for own, path in table.parts.items() if own != part}
        self._staged = self._staged.with_table(f"{layer}.{name}", replace(table, parts=kept))

    def publish_buckets(self, df: DataFrame, layer: str, name: str, bucket: str,
                        replaced: list[str] | None = None) -> int:
        """Publish ``df`` with a part for each value of its column ``bucket``, which is not stored itself.

        With ``replaced``, ``df`` holds only these buckets anew, and the files of all others stay in use. Adaptive
        execution splits a large bucket over several tasks, so each writes a file of its own.
        """
        path = self.new_version_path(layer, name)
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).hint("rebalance", bucket).write.partitionBy(bucket).parquet(path)
        p, fs = self._fs_path(path)
        made = {s.getPath().getName(): f"{path}/{s.getPath().getName()}" for s in fs.listStatus(p) if s.isDirectory()}
        with self.transaction():
            self._put(layer, name, df.drop(bucket).schema, made, replace_all=replaced is None)
            for emptied in {f"{bucket}={n}" for n in replaced or ()} - set(made):
                self._drop_part(layer, name, emptied)
        return int(obs.get["rows"])

    def publish_view(self, name: str, sql: str, layer: str = "gold") -> None:
        """Define a view by SQL that names tables as ``layer.name``; it always reads those of the same snapshot."""
        with self.transaction():
            self._staged = self._staged.with_view(f"{layer}.{name}", sql)

    # -- streams ---------------------------------------------------------------------
    @contextmanager
    def stream_batch(self, stream: str, number: int) -> Iterator[bool]:
        """A transaction for one micro-batch; yields False if that batch is already in the warehouse.

        The snapshot that holds a batch's rows also says so. A stream that stopped after the commit delivers its last
        batch again, and it is left out then. ``stream`` must keep its checkpoint, which numbers the batches.
        """
        with self.transaction(f"{stream} {number}"):
            new = number > self._staged.batches.get(stream, -1)
            if new:
                self._staged = self._staged.with_batch(stream, number)
            yield new

    # -- catalog ---------------------------------------------------------------------
    def _relation(self, table: Table) -> str:
        columns = ", ".join(f"`{c}`" for c in table.struct().names)
        if not table.parts:
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.struct().fields)
            return f"SELECT {empty} WHERE false"
        return " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{self.root}/{path}`" for path in table.parts.values())

    def _resolved(self, held: Snapshot, sql: str) -> str:
        """``sql`` with table names replaced by the files of the snapshot ``held``."""
        def relation(name: re.Match) -> str:
            table = held.tables.get(name[0])
            return f"({self._relation(table)})" if table else name[0]

        return re.sub(r"\b\w+\.\w+\b", relation, sql)

    def create_layers(self, layers=("bronze", "silver", "gold")) -> None:
        """Create one catalog database per layer, located under the warehouse root."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def sync_catalog(self) -> None:
        """Point the catalog at the newest snapshot.

        Every commit does this, and so it mends a catalog that a stopped load left behind. Entries that already
        show the right files aren't touched.
        """
        if not self.in_catalog:
            return
        held = self.snapshots.current()
        wanted = {name: self._relation(table) for name, table in held.tables.items()}
        wanted |= {name: self._resolved(held, sql) for name, sql in held.views.items()}
        self.create_layers(sorted({name.split(".")[0] for name in wanted}))
        catalog = self.spark.catalog
        for name, sql in wanted.items():
            digest = uuid.uuid5(uuid.NAMESPACE_OID, sql).hex
            exists = catalog.tableExists(name)
            if exists and catalog.getTable(name).tableType != "VIEW":
                self.spark.sql(f"DROP TABLE {name}")  # the catalog entry only; its files stay
            elif exists and (catalog.getTable(name).description or "") == digest:
                continue
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{digest}' AS {sql}")

    # -- audit -----------------------------------------------------------------------
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def record(self, layer: str, result: StepResult) -> None:
        """Append one audit row for a finished step.

        The row is a few hundred bytes, so it is written directly as its own
        small JSON file under the audit folder rather than by a Spark job.
        """
        now = _dt.datetime.now(_dt.timezone.utc)
        row = {"run_id": self.run_id, "layer": layer, "table_name": result.table_name, "rows": result.rows,
               "rejected": result.rejected, "status": result.status, "seconds": result.seconds,
               "error": result.error, "error_class": result.error_class,
               "finished_at": now.strftime("%Y-%m-%dT%H:%M:%S.%fZ")}
        name = f"{time.time_ns():020d}_{self.run_id}_{layer}_{result.table_name}.json"
        path, fs = self._fs_path(f"{self.audit_path()}/{name}")
        out = fs.create(path, False)
        try:
            out.write(bytearray((json.dumps(row) + "\n").encode("utf-8")))
        finally:
            out.close()

    def audit(self) -> DataFrame:
        """Every audit row recorded under this warehouse root."""
        return self.spark.read.schema(AUDIT_SCHEMA).json(self.audit_path())

    def run_step(self, layer: str, table_name: str, action) -> StepResult:
        """Run ``action() -> rows`` (or ``(rows, rejected)``), timing it and recording the outcome.

        A failure is recorded with its message and re-raised, so the caller
        stops at the first failing step while earlier tables stay loaded.
        """
        start = time.monotonic()
        try:
            out = action()
        except Exception as exc:
            seconds = int(time.monotonic() - start)
            condition = exc.getCondition() if hasattr(exc, "getCondition") else type(exc).__name__
            self.record(layer, StepResult(table_name, 0, "failed", seconds, error=str(exc),
                                          error_class=condition))
            raise
        rows, rejected = out if isinstance(out, tuple) else (out, 0)
        result = StepResult(table_name, rows, "ok", int(time.monotonic() - start), rejected)
        self.record(layer, result)
        return result

    def run_batch(self, layer: str, steps) -> list[StepResult]:
        """Run ``(table_name, action)`` steps in order, stopping at the first failure.

        Each step is recorded by :meth:`run_step`; one more audit row named
        ``(batch)`` records the batch's rows and whole seconds, or its failure.
        Tables written by earlier steps stay published when a later one fails.
        """
        start = time.monotonic()
        results = []
        try:
            for table_name, action in steps:
                results.append(self.run_step(layer, table_name, action))
        except Exception as exc:
            self.record(layer, StepResult(BATCH, sum(r.rows for r in results), "failed",
                                          int(time.monotonic() - start), error=str(exc)))
            raise
        self.record(layer, StepResult(BATCH, sum(r.rows for r in results), "ok", int(time.monotonic() - start)))
        return results


def step_rows(spark: SparkSession, results: list[StepResult], count_name: str) -> DataFrame:
    """Audit results of one load as a small DataFrame: table_name, count, status, seconds."""
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField(count_name, T.LongType()),
                           T.StructField("status", T.StringType()), T.StructField("seconds", T.LongType())])
    return spark.createDataFrame([(r.table_name, r.rows, r.status, r.seconds) for r in results], schema)
