"""Parquet tables with atomic commits, for incremental and streaming jobs.

A commit is a directory, ``commit-00000003-BATCH``, with a Parquet directory for each modified
table and a manifest of all active parts. It is published by a single rename, so data, quarantine
and metadata stay consistent, and an interrupted run leaves the previous state readable. A commit
holds only the changed rows, and existing files are never overwritten.

Small recent parts are compacted periodically, and large ones are hash-bucketed by their lookup
column. A batch therefore reads only the buckets it needs instead of the full history.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import fingerprint, scratch_scope
from holdgraph.sources.folders import Folder

DELETED = "is_deleted"
ROWS_PER_BUCKET = 2_000_000

_COMMIT = "commit_number"
_COMPACTION, _OPENING = "compaction", "opening"
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Table:
    """A table definition. Commits append to the table, or upsert into it if it has a ``key``.

    ``bucket_by`` is the lookup column; for a keyed table, it must be part of the key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    bucket_by: str | None = None

    def bucket(self, n_buckets: int) -> Column:
        stored_type = StructType.fromDDL(self.schema)[self.bucket_by].dataType
        return F.pmod(F.xxhash64(F.col(self.bucket_by).cast(stored_type)), n_buckets)


class _Part(NamedTuple):
    """One Parquet directory of a table. ``n_buckets`` is a power of two, or 1 if unbucketed."""

    path: str
    n_rows: int
    n_buckets: int


class Store:
    """A single-writer store for one job's tables, each with at most ``max_parts`` parts."""

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 32):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.max_parts = max_parts
        self._own_commits: list[str] | None = None

    def batches(self) -> list[str]:
        """Return the batch names of all commits, oldest first."""
        return [name.split("-", 2)[2] for name in self._commits()]

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return batch_name in self.batches()

    def latest(self) -> str | None:
        """Return the batch name of the latest commit, ignoring compactions."""
        return next(
            (name for name in reversed(self.batches()) if name != _COMPACTION), None
        )

    def open(
        self, build_snapshot: Callable[[], Mapping[Table, DataFrame]], *inputs: Any
    ) -> None:
        """Initialize a new store from ``inputs``; raise if it was initialized from different ones.

        Inputs are compared by file fingerprint first. Their content is re-read only if the files
        have been moved or rewritten.
        """

        def hash_content() -> str:
            return fingerprint(self.spark, *inputs, by_content=True)

        files_hash = fingerprint(self.spark, *inputs)
        init_markers = [
            name.split("-") for name in self.batches() if name.startswith(_OPENING)
        ]
        if not init_markers:
            with scratch_scope():
                content_hash, snapshot = run_concurrently(
                    self.spark, hash_content, build_snapshot
                )
                self.commit(f"{_OPENING}-{files_hash}-{content_hash}", snapshot)
        elif (
            files_hash not in init_markers[0] and hash_content() not in init_markers[0]
        ):
            raise FileExistsError(
                f"{self.folder.path} began with other inputs; use a new folder"
            )

    def commit(self, batch_name: str, changes: Mapping[Table, DataFrame]) -> None:
        """Commit changes to several tables atomically.

        Rows for a keyed table must have unique keys. A row with ``is_deleted`` set to true is a
        tombstone that deletes its key.
        """
        manifest = self._write(batch_name, changes, self._manifest())
        for table in changes:
            if n_to_merge := self._parts_to_merge(table, manifest[table.name]):
                manifest = self._compact(table, manifest, n_to_merge)

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows of a table, optionally semi-joined with ``matching``.

        For a keyed table, the columns of ``matching`` must be part of the key.
        """
        df = self._merged(table, self._manifest().get(table.name, []), matching)
        return df.where(~F.col(DELETED)).drop(DELETED, _COMMIT) if table.key else df

    def _merged(
        self, table: Table, parts: list[_Part], matching: DataFrame | None
    ) -> DataFrame:
        """Merge consecutive parts, keeping the latest row per key, including tombstones."""
        schema = (
            f"{table.schema}, {DELETED} boolean, {_COMMIT} int"
            if table.key
            else table.schema
        )
        paths_by_part = self._folders(table, parts, matching)

        def scan(part_paths: list[list[str]]) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(
                *(p for paths in part_paths for p in paths)
            )
            if matching is None or not any(part_paths):
                return df
            matched_df = skew_join(
                df, matching.distinct(), matching.columns, "left_semi"
            )
            return matched_df.select(df.columns)

        if not table.key or len(parts) < 2:
            return scan(paths_by_part)
        # Exclude the oldest part from the aggregation, as it is usually by far the largest.
        base_df = scan(paths_by_part[:1])
        updates_df = (
            scan(paths_by_part[1:])
            .groupBy(*table.key)
            .agg(F.max_by(F.struct(*base_df.columns), _COMMIT).alias("row"))
            .select("row.*")
        )
        return updates_df.unionByName(
            base_df.join(updates_df, list(table.key), "left_anti")
        )

    def _folders(
        self, table: Table, parts: list[_Part], matching: DataFrame | None
    ) -> list[list[str]]:
        """Return the paths to scan for each part, pruning buckets that cannot match."""
        max_buckets = max((part.n_buckets for part in parts), default=1)
        bucket_ids = None
        if (
            max_buckets > 1
            and matching is not None
            and table.bucket_by in matching.columns
        ):
            bucket_ids = [
                row[0]
                for row in matching.select(table.bucket(max_buckets))
                .distinct()
                .collect()
            ]

        def resolve_paths(part: _Part) -> list[str]:
            root = self.folder / part.path
            if part.n_buckets == 1:
                return [root.path]
            if bucket_ids is None:
                return [f"{root.path}/bucket=*"]
            buckets = (
                root / f"bucket={n}" for n in {n % part.n_buckets for n in bucket_ids}
            )
            return [bucket.path for bucket in buckets if bucket.exists()]

        return [resolve_paths(part) for part in parts]

    def _parts_to_merge(self, table: Table, parts: list[_Part]) -> int:
        """Return how many of the newest parts should be compacted into one.

        An older part is included only if it is at most twice their combined size, so each row is
        rewritten a logarithmic number of times.
        """
        unbucketed_sizes = [
            p.n_rows for p in parts if p.n_buckets == 1 and table.bucket_by
        ]
        n_to_merge = (
            len(unbucketed_sizes) if sum(unbucketed_sizes) > ROWS_PER_BUCKET else 0
        )
        if len(parts) >= self.max_parts:
            n_to_merge = max(len(unbucketed_sizes), 2)
        sizes = [p.n_rows for p in reversed(parts)]
        while 0 < n_to_merge < len(sizes) and sizes[n_to_merge] <= 2 * sum(
            sizes[:n_to_merge]
        ):
            n_to_merge += 1
        return n_to_merge

    def _compact(
        self, table: Table, manifest: dict, n_to_merge: int
    ) -> dict[str, list[_Part]]:
        older = manifest[table.name][:-n_to_merge]
        to_merge = manifest[table.name][-n_to_merge:]
        df = self._merged(table, to_merge, None)
        if table.key and not older:
            df = df.where(~F.col(DELETED))
        n_full_buckets = (sum(part.n_rows for part in to_merge) - 1) // ROWS_PER_BUCKET
        n_buckets = 2 ** n_full_buckets.bit_length() if table.bucket_by else 1
        return self._write(
            _COMPACTION, {table: df}, manifest | {table.name: older}, n_buckets
        )

    def _write(
        self,
        batch_name: str,
        changes: Mapping[Table, DataFrame],
        manifest: dict,
        n_buckets: int = 1,
    ) -> dict[str, list[_Part]]:
        """Publish a commit that adds one part per table, and return the updated manifest."""
        commits = self._commits()
        commit_number = int(commits[-1].split("-")[1]) + 1 if commits else 0
        commit_name = f"commit-{commit_number:08d}-{batch_name}"

        def write_part(staging_dir: Folder, table: Table, df: DataFrame) -> list[_Part]:
            schema = StructType.fromDDL(table.schema)
            columns = [
                f"cast({field.name} AS {field.dataType.simpleString()})"
                for field in schema
            ]
            if table.key:
                deleted_expr = (
                    DELETED if DELETED in df.columns else f"false AS {DELETED}"
                )
                columns += [deleted_expr, f"{commit_number} AS {_COMMIT}"]
            df = df.selectExpr(*columns)
            observation = Observation()
            if n_buckets > 1:
                df = df.withColumn("bucket", table.bucket(n_buckets))
                df = df.hint("rebalance", "bucket")
            df.observe(observation, F.count("*").alias("n")).write.parquet(
                (staging_dir / table.name).path,
                partitionBy="bucket" if n_buckets > 1 else None,
            )
            n_rows = observation.get["n"]
            return (
                [_Part(f"{commit_name}/{table.name}", n_rows, n_buckets)]
                if n_rows
                else []
            )

        with (self.folder / commit_name).publishing() as staging_dir:
            writes = (
                partial(write_part, staging_dir, table, df)
                for table, df in changes.items()
            )
            for table, added in zip(
                changes, run_concurrently(self.spark, *writes), strict=True
            ):
                manifest = manifest | {
                    table.name: [*manifest.get(table.name, []), *added]
                }
            (staging_dir / _MANIFEST).write_text(json.dumps(manifest))
        self._own_commits = [*commits, commit_name]
        return manifest

    def _commits(self) -> list[str]:
        """Return the commit names. The writer caches them; readers must list the directory."""
        if self._own_commits:
            return self._own_commits
        return [name for name in self.folder.names() if name.startswith("commit-")]

    def _manifest(self) -> dict[str, list[_Part]]:
        if not (commits := self._commits()):
            return {}
        raw_manifest = json.loads((self.folder / commits[-1] / _MANIFEST).read_text())
        return {
            table: [_Part(*part) for part in parts]
            for table, parts in raw_manifest.items()
        }


def compute_changeset(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the upserts and deletes that turn a keyed table's ``old`` rows into ``new``."""
    before = old.select(*table.key, F.struct(*old.columns).alias("before"))
    after = new.select(*table.key, F.struct(*old.columns).alias("after"))
    return (
        before.join(after, list(table.key), "full")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            F.coalesce("after", "before").alias("row"),
            F.col("after").isNull().alias(DELETED),
        )
        .select("row.*", DELETED)
    )
