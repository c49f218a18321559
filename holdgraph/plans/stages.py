"""Truncate lineage by checkpointing tables to shared storage.

Each step of an iterative job is written as Parquet and read back. The plan stays small, losing an
executor affects only its running tasks, and the next step is planned using actual sizes. Steps go
to a scratch folder under ``spark.checkpoint.dir``, or to the job's output folder so that a later
run can resume from them.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdgraph.plans.concurrency import run_concurrently
from holdgraph.sources.folders import Folder
from holdgraph.sources.text import TextFiles

# Checkpoints are mostly ids, which dictionary encoding does not compress. Disabling it also keeps
# the on-disk size, which Spark uses to decide whether to broadcast, close to the in-memory size.
_STEP_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Set to true to treat a ``file:`` scratch folder as a network mount and skip the write probe.
SHARED_MOUNT_KEY = "spark.holdgraph.sharedMount"
# Large enough that every core in the cluster writes some rows.
_PROBE_ROWS = 100_000

_scratch_roots: dict[tuple[str, str, str | None], str] = {}


def _require_shared_storage(root: Folder) -> None:
    """Raise if the rows that executors write under ``root`` cannot all be read back.

    The path alone does not distinguish a network mount from a node-local directory.
    """
    spark = root.spark
    assume_shared = spark.conf.get(SHARED_MOUNT_KEY, "false") == "true"
    if (
        assume_shared
        or spark.sparkContext.master.startswith("local")
        or not root.is_mounted()
    ):
        return
    rows = spark.range(_PROBE_ROWS)
    probe_folder = root / "trial"
    rows.write.parquet(probe_folder.path)
    if _read(probe_folder, rows).count() != _PROBE_ROWS:
        raise ValueError(
            f"{root.path} is a different folder on each machine;"
            " set spark.checkpoint.dir to shared storage or a network mount"
        )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    app_key = (sc.applicationId, sc.master, checkpoint_dir)
    if app_key not in _scratch_roots:
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = (
            Folder(spark, checkpoint_dir or tempfile.gettempdir())
            / f"holdgraph-{uuid.uuid4().hex}"
        )
        root.create()
        root.file_system.deleteOnExit(root.hadoop_path)
        _require_shared_storage(root)
        _scratch_roots[app_key] = root.path
    return f"{_scratch_roots[app_key]}/{name}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Stage:
    """A materialized table with its row count and the metrics collected during the write."""

    rows: DataFrame
    measures: dict[str, Any]
    folder: Folder
    is_scratch: bool

    @property
    def count(self) -> int:
        return self.measures["count"]

    def __getitem__(self, name: str) -> Any:
        return self.measures[name]

    def release(self) -> None:
        """Delete a scratch table that is no longer needed. Job checkpoints are retained."""
        if self.is_scratch:
            self.folder.file_system.delete(self.folder.hadoop_path, True)


class Scope:
    """Tracks the scratch tables written inside one :func:`scratch_scope`."""

    def __init__(self, outer: "Scope | None"):
        self._outer = outer
        self.tables: dict[str, Stage] = {}

    def keep(self, table: Stage) -> Stage:
        """Exclude a table from this scope's cleanup, transferring it to the outer scope if any."""
        del self.tables[table.folder.path]
        if self._outer:
            self._outer.tables[table.folder.path] = table
        return table


_active_scope: ContextVar[Scope | None] = ContextVar("open_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the block's scratch tables on exit, to free storage in long-running applications."""
    scope = Scope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for table in scope.tables.values():
            table.release()


def _metric_aggregates(measures: dict[str, Column]) -> list[Column]:
    return [
        F.expr("count(*) AS count"),
        *(expr.alias(name) for name, expr in measures.items()),
    ]


def _write(
    rows: DataFrame, folder: Folder, measures: dict[str, Column]
) -> dict[str, Any]:
    observation = Observation()
    observed = rows.observe(observation, *_metric_aggregates(measures))
    observed.write.options(**_STEP_WRITE_OPTIONS).parquet(folder.path)
    return observation.get


def _read(folder: Folder, schema_source: DataFrame) -> DataFrame:
    return folder.spark.read.schema(schema_source.schema).parquet(folder.path)


def stage(rows: DataFrame, **measures: Column) -> Stage:
    """Write rows to scratch storage, computing the named aggregates in the same pass."""
    spark = rows.sparkSession
    folder = Folder(spark, scratch_path(spark, "stage"))
    metrics = _write(rows, folder, measures)
    staged = Stage(_read(folder, rows), metrics, folder, is_scratch=True)
    if (scope := _active_scope.get()) is not None:
        scope.tables[folder.path] = staged
    return staged


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint rows to scratch storage so that they can be reused without recomputation."""
    return stage(rows).rows


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on independent tables."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize, rows) for rows in tables)
    )


def read_stages(stages: Sequence[Stage]) -> DataFrame:
    """Read all stages in a single scan, using the schema of the first."""
    first = stages[0].rows
    return first.sparkSession.read.schema(first.schema).parquet(
        *(s.folder.path for s in stages)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically write rows as Parquet to a new folder and read them back."""
    folder = Folder(rows.sparkSession, path)
    with folder.publishing() as temp_dir:
        rows.write.parquet(temp_dir.path, partitionBy=list(partition_by))
    return _read(folder, rows)


def write_tables(folder: Folder, tables: Mapping[str, DataFrame]) -> None:
    """Atomically publish a new folder containing one Parquet table per name."""
    with folder.publishing() as temp_dir:
        writes = [
            partial(rows.write.parquet, (temp_dir / name).path)
            for name, rows in tables.items()
        ]
        run_concurrently(folder.spark, *writes)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


# Checkpoint callback for iterative operators: :func:`stage` or the result of ``JobFolder.steps``.
SaveStep = Callable[..., Stage]


def _scanned_paths(rows: DataFrame) -> list[str]:
    """Return the root paths if the plan is a plain file scan, otherwise an empty list."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation":
        return []
    if plan.relation().getClass().getSimpleName() != "HadoopFsRelation":
        return []
    return plan.relation().location().rootPaths().mkString("\n").splitlines()


def content_hash(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of the columns that is independent of row order."""
    # xxhash64 skips nulls, so hash the null indicators as well.
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)"))


def fingerprint(spark: SparkSession, *inputs: Any, by_content: bool = False) -> str:
    """Return a short hash that identifies a job's inputs.

    Files are identified by path, size and modification time without being read. File-backed
    tables are identified by their files unless ``by_content`` is set. Other tables are hashed by
    content, and parameters by value.
    """

    def compute_signature(source: Any) -> Any:
        paths = [source.path] if isinstance(source, TextFiles) else []
        if isinstance(source, DataFrame) and not by_content:
            paths = _scanned_paths(source)
        if paths:
            listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
            source = listing.select("path", "length", "modificationTime")
        if isinstance(source, DataFrame):
            return source.agg(content_hash(source.columns)).first()[0]
        return source

    signatures = run_concurrently(
        spark, *(partial(compute_signature, source) for source in inputs)
    )
    return hashlib.sha256(repr(signatures).encode()).hexdigest()[:16]


class JobFolder:
    """The output folder of a restartable job, in which each table is written exactly once.

    The folder records a fingerprint of ``inputs`` on first use. Reusing it with different inputs
    raises ``FileExistsError``, since the earlier run's tables would be returned as stale results.
    """

    def __init__(self, spark: SparkSession, path: str, *inputs: Any):
        self.spark = spark
        self.folder = Folder(spark, path)
        input_fingerprint = fingerprint(spark, *inputs)
        if (self.folder / "_inputs").names() not in ([], [input_fingerprint]):
            raise FileExistsError(
                f"{path} holds a run on other inputs; choose a new folder"
            )
        (self.folder / "_inputs" / input_fingerprint).create()

    def table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``rows`` as a table unless it already exists, and read it back."""
        folder = self.folder / name
        if folder.exists():
            return _read(folder, rows)
        return write_table(rows, folder.path, partition_by)

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`table`, but skip the iterative work in ``compute`` if the table exists."""
        if (self.folder / name).exists():
            return self.spark.read.parquet((self.folder / name).path)
        return self.table(name, compute())

    def steps(self, name: str) -> SaveStep:
        """Return a callback that checkpoints each step, reusing checkpoints from earlier runs."""
        step_counter = count()

        def save_step(rows: DataFrame, **measures: Column) -> Stage:
            folder = self.folder / "progress" / f"{name}-{next(step_counter):04d}"
            if folder.exists():
                metrics = (
                    _read(folder, rows)
                    .agg(*_metric_aggregates(measures))
                    .first()
                    .asDict()
                )
            else:
                with folder.publishing() as temp_dir:
                    metrics = _write(rows, temp_dir, measures)
            return Stage(_read(folder, rows), metrics, folder, is_scratch=False)

        return save_step
