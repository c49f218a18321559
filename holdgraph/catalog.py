"""Catalog of named queries, each taking a SparkSession and a directory of registry tables.

Queries that persist tables also accept an ``out_dir``. If it is set, they resume from and extend
the output of earlier runs; otherwise they use temporary storage.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "feeds",
    "graphs",
    "ownership",
    "groups",
    "filings",
    "streaming",
    "network",
    "learning",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of a topic's ``queries`` module, keyed by name."""
    module = import_module(f"holdgraph.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries of all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
