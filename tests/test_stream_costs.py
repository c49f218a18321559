"""Check that a micro-batch reads the affected stored rows without scanning the full history."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdgraph.sources import store
from holdgraph.sources.registry import SCHEMAS
from holdgraph.streaming import queries
from tests.support import (
    assert_rows_equal,
    day,
    run_sql,
    get_reference_sql,
    started_together,
    table,
)

STREAMING_QUERIES = [
    "stream_control_edges",
    "stream_ultimate_holders",
    "stream_control_groups",
    "stream_stale_lookups",
    "stream_group_members",
    "stream_group_alerts",
    "stream_restructuring_bursts",
]
# Synthetic groups: parent n holds n + 1, in which n + 2 and n + 3 later buy stakes.
PARENT_IDS = range(0, 8000, 10)
HISTORICAL_ROWS = {
    "holding_vertices": [(n + k, 100) for n in PARENT_IDS for k in range(4)],
    "holding_edges": [(n, n + 1, 0.5) for n in PARENT_IDS],
    "relation_edges": [(n, n + 1, 100) for n in PARENT_IDS],
    "group_parents": [(n, "desk") for n in PARENT_IDS],
    "holder_requests": [(n, n + 1, day(0)) for n in PARENT_IDS],
    "holding_changes": [
        (n + k, n + k, n + 1, "set", 0.1, day(k), day(k))
        for n in PARENT_IDS
        for k in (2, 3)
    ],
}
INCREMENTAL_ROWS = {
    "relation_edges": [(21, 1, 100)],
    "holding_changes": [(-1, 21, 1, "set", 0.6, day(4), day(4))],
}


def n_rows(files) -> int:
    return sum(
        pq.read_metadata(str(file).removeprefix("file://")).num_rows for file in files
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per stream: (data directory, result, store files read by the last batch)."""
    root = tmp_path_factory.mktemp("costs")
    original_read = store.Store.read
    original_commit = store.Store.commit
    files_read = defaultdict(set)
    files_read_before_commit = {}

    def read_spy(self, *args, **kwargs):
        df = original_read(self, *args, **kwargs)
        files_read[self.folder.path].update(
            f for f in df.inputFiles() if self.folder.path in f
        )
        return df

    def commit_spy(self, *args):
        files_read_before_commit[self.folder.path] = set(files_read[self.folder.path])
        original_commit(self, *args)

    def write_inputs(data_dir: Path, tables: dict, filename: str) -> None:
        for name, rows in tables.items():
            (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table(spark, name, rows).toArrow(),
                data_dir / f"{name}.parquet" / filename,
            )

    def run_query(name: str):
        data_dir = root / name
        out_dir = str(root / name / "out")
        write_inputs(
            data_dir, dict.fromkeys(SCHEMAS, []) | HISTORICAL_ROWS, "history.parquet"
        )
        getattr(queries, name)(spark, str(data_dir), out_dir)
        source_table = (
            "relation_edges" if name == "stream_group_members" else "holding_changes"
        )
        write_inputs(
            data_dir, {source_table: INCREMENTAL_ROWS[source_table]}, "news.parquet"
        )
        files_read[out_dir].clear()
        return (
            data_dir,
            getattr(queries, name)(spark, str(data_dir), out_dir),
            files_read_before_commit[out_dir],
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "ROWS_PER_BUCKET", 60)
        patch.setattr(store.Store, "read", read_spy)
        patch.setattr(store.Store, "commit", commit_spy)
        with started_together(request, run_query) as futures:
            yield futures


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_single_row_batch_reads_small_fraction_of_store(results, name):
    data_dir, result, files_read = results[name].result()
    assert_rows_equal(
        result, run_sql(data_dir, get_reference_sql(getattr(queries, name)))
    )
    assert (
        0 < n_rows(files_read) < n_rows(data_dir.glob("out/*/*/bucket=*/*.parquet")) / 6
    )
