"""Exactly-once sinks and a runner for streaming jobs.

The registry accepts filings that are months late, so no job here uses a watermark to drop rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdgraph.plans.stages import scratch_scope, stage
from holdgraph.sources.folders import Folder
from holdgraph.sources.store import Store, Table

_N_SALTS = 1024


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's sinks and ``result`` reader. Runs resume from the last checkpoint."""

    sinks: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger that fires every ``interval``."""
        return [sink.trigger(processingTime=interval).start() for sink in self.sinks]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        queries = [sink.trigger(availableNow=True).start() for sink in self.sinks]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def without_repeats(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row no matter how late its duplicates arrive.

    Streaming deduplication runs only after the shuffle, which would send all duplicates of a row
    to one task. A first pass, salted by input partition, reduces that skew.
    """
    salted = stream.withColumn("salt", F.spark_partition_id() % _N_SALTS)
    return salted.dropDuplicates([*key, "salt"]).drop("salt").dropDuplicates(list(key))


def build_append_job(out_dir: str, **streams: DataFrame) -> StreamJob:
    """Build a job that appends each stream to its named Parquet table; the first is the result."""
    sinks = [
        stream.writeStream.format("parquet").options(
            path=f"{out_dir}/{name}", checkpointLocation=f"{out_dir}/checkpoints/{name}"
        )
        for name, stream in streams.items()
    ]
    name, stream = next(iter(streams.items()))
    folder = Folder(stream.sparkSession, out_dir) / name
    folder.create()
    return StreamJob(
        sinks, lambda: folder.spark.read.schema(stream.schema).parquet(folder.path)
    )


def build_commit_job(
    stream: DataFrame,
    store: Store,
    compute_updates: Callable[[DataFrame], Mapping[Table, DataFrame]],
    result_table: Table,
) -> StreamJob:
    """Build a job that makes one idempotent commit to ``store`` per micro-batch."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        commit_name = f"batch{batch_id}"
        with scratch_scope():
            # Stateful operators must run once per batch, and in full even for a replay.
            staged = stage(batch)
            if not store.has(commit_name):
                # Skew joins need adaptive execution, which is disabled in the stream's session.
                reloaded = store.spark.read.schema(batch.schema).parquet(
                    staged.folder.path
                )
                store.commit(commit_name, compute_updates(reloaded))

    checkpoint_path = (store.folder / "checkpoints").path
    sink = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return StreamJob(
        [sink.foreachBatch(commit_batch)], lambda: store.read(result_table)
    )
