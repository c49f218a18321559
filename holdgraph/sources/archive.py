"""Restore delivered text files, line for line, from their archive tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.stages import scratch_path
from holdgraph.sources.registry import Registry
from holdgraph.sources.text import TextFiles, write_lines


def _restore_files(
    spark: SparkSession, files: Mapping[str, DataFrame]
) -> list[TextFiles]:
    writes = [
        partial(write_lines, df, scratch_path(spark, name))
        for name, df in files.items()
    ]
    return run_concurrently(spark, *writes)


def graph_file_lines(registry: Registry, file_name: str) -> DataFrame:
    """Return the archived lines of one graph file."""
    return registry["graph_lines"].where(F.col("file_name") == file_name)


def restore_graph_files(registry: Registry, *file_names: str) -> list[TextFiles]:
    """Restore the named graph files as text in scratch storage."""
    return _restore_files(
        registry.spark, {name: graph_file_lines(registry, name) for name in file_names}
    )


def restore_feeds(
    registry: Registry, *feeds: str, in_order: bool = False
) -> list[TextFiles]:
    """Restore feeds as text in scratch storage.

    ``in_order`` preserves line order at the cost of a sort.
    """
    tables = {feed: registry[feed] for feed in feeds}
    if in_order:
        tables = {feed: lines.orderBy("line_id") for feed, lines in tables.items()}
    return _restore_files(registry.spark, tables)
