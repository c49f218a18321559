"""Shared test helpers: DataFrame builders, result assertions and reference graph searches."""

import math
import os
import random
from collections import Counter, defaultdict, deque
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdgraph.plans.skew import skew_join
from holdgraph.sources.folders import Folder
from holdgraph.sources.registry import SCHEMAS

EDGE_SCHEMA = "src bigint, dst bigint"


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or a registry table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _sort_key(row: tuple):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def collect_tuples(result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row.values())
        for row in arrow_table.to_pylist()
    ]


def assert_rows_equal(actual, expected) -> None:
    """Assert that two results have the same rows in any order, comparing floats approximately."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            (
                math.isclose(a, b)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_reference_sql(query) -> str | None:
    """Return the reference DuckDB SQL for a named query, or None if it has none."""
    try:
        sql_module = import_module(query.__module__.replace(".queries", ".sql"))
    except ModuleNotFoundError:
        return None
    return getattr(sql_module, f"{query.__name__.upper()}_SQL", None)


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the registry tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET timezone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def as_cluster(spark, checkpoint_dir: str):
    """Temporarily patch the session with a fake cluster master URL. Tasks still run locally."""
    with (
        pytest.MonkeyPatch.context() as patch,
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": checkpoint_dir}),
    ):
        patch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
        yield


@contextmanager
def stopping_at(path_part: str):
    """Simulate a crash just before a matching path is published, and expect the block to fail."""
    original_move_to = Folder.move_to

    def fail_or_move(source, target):
        if path_part in target.path:
            raise RuntimeError("stopped on purpose")
        original_move_to(source, target)

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(Exception, match="on purpose"),
    ):
        patch.setattr(Folder, "move_to", fail_or_move)
        yield


@contextmanager
def started_together(request, run):
    """Call ``run(name)`` concurrently for a module's selected tests and yield the futures by name.

    Spark jobs on small tables leave most cores idle, so this is several times faster.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    names = [
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run, name) for name in dict.fromkeys(names)}
        pool.shutdown(cancel_futures=True)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the mtime of each file under a directory, to check that a rerun did not rewrite it."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def write_text_file(path: Path, lines, line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def read_folder_lines(directory: Path) -> list[str]:
    """Return the sorted lines of the non-hidden files in a directory and its batch partitions."""
    files = [*directory.glob("[!_.]*"), *directory.glob("batch=*/[!_.]*")]
    texts = (file.read_text() for file in files if file.is_file())
    return sorted(line for text in texts for line in text.splitlines())


def count_file_scans(name: str, df: DataFrame) -> int:
    """Count the scans in the optimized plan that read a file whose path contains ``name``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    files_per_scan = (
        scan.relation().inputFiles()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
    return sum(any(name in file for file in files) for files in files_per_scan)


def count_shuffles(df: DataFrame) -> int:
    """Count the hash-partitioned shuffles in the physical plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == operator else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of shuffle records written."""
    df.collect()
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total in-memory size of its broadcast tables."""
    df.collect()
    return _sum_plan_metric(df, "BroadcastExchange", "dataSize")


def track_shuffle_bytes(monkeypatch, spark) -> list[int]:
    """Return a list that records the shuffle bytes of each later ``collect`` or ``toArrow``."""
    shuffle_bytes = []
    dataframe_cls = type(spark.range(0))

    def instrument(action):
        def wrapper(df: DataFrame):
            result = action(df)
            shuffle_bytes.append(_sum_plan_metric(df, "Exchange", "dataSize"))
            return result

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, instrument(getattr(dataframe_cls, name))
        )
    return shuffle_bytes


def track_skew_join_sizes(monkeypatch, module) -> list[int]:
    """Return a list that records the output row count of each later skew join in ``module``."""
    row_counts = []

    def skew_join_spy(*args) -> DataFrame:
        joined_df = skew_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(module, "skew_join", skew_join_spy)
    return row_counts


def corrupt_file(path: Path) -> None:
    """Zero out a file while preserving its size and mtime, to check that nothing reads it."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def day(number: float) -> datetime:
    """Return the UTC timestamp ``number`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=number)


def _make_feed_line(width: int, fields: dict[int, str]) -> str:
    return "\x01".join(fields.get(position, "") for position in range(width))


def enterprise_line(
    key, name="", number="", capital="", dated="2024-01-01", width=13
) -> str:
    return _make_feed_line(width, {1: key, 2: name, 3: number, 5: capital, 12: dated})


def make_investment_line(
    company,
    share,
    name="",
    number="",
    person=None,
    dated="2024-01-01",
    kind=None,
    width=35,
) -> str:
    kind = kind if kind is not None else "10" if person is None else "20"
    fields = {
        1: company,
        3: number,
        4: name,
        5: kind,
        8: share,
        9: dated,
        33: person or "",
    }
    return _make_feed_line(width, fields)


def make_random_graphs(
    seed: int, n_graphs: int = 40, size: int = 12
) -> list[tuple[int, int]]:
    """Generate edges for small random multigraphs of varying density with disjoint vertex ids."""
    rng = random.Random(seed)
    return [
        (start + rng.randrange(size), start + rng.randrange(size))
        for start in range(-size, (n_graphs - 1) * size, size)
        for _ in range(rng.randrange(3 * size))
    ]


def neighbours(edges, undirected: bool = False) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            if undirected:
                adjacency[dst].add(src)
    return dict(adjacency)


def shortest_paths(adjacency: dict, source) -> tuple[dict, Counter]:
    """Return the BFS distance and shortest-path count from ``source`` to each reachable vertex."""
    distances = {source: 0}
    n_paths = Counter({source: 1})
    queue = deque([source])
    while queue:
        vertex = queue.popleft()
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[vertex] + 1:
                n_paths[neighbour] += n_paths[vertex]
    return distances, n_paths


def shortest_distances(adjacency: dict, source) -> dict:
    return shortest_paths(adjacency, source)[0]
