"""Test that each stream matches its batch result regardless of arrival order and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdgraph.sources.registry import Registry
from holdgraph.streaming import activity, queries
from tests.support import (
    assert_rows_equal,
    run_sql,
    get_reference_sql,
    started_together,
)

STREAMED_TABLES = {
    "stream_investment_edges": ["investment_feed"],
    "stream_control_edges": ["holding_changes"],
    "stream_ultimate_holders": ["holding_changes"],
    "stream_control_groups": ["holding_changes"],
    "stream_holder_lookups": ["holder_requests"],
    "stream_stale_lookups": ["holder_requests", "holding_changes"],
    "stream_group_members": ["relation_edges"],
    "stream_group_alerts": ["holding_changes"],
    "stream_change_windows": ["holding_changes"],
    "stream_restructuring_bursts": ["holding_changes"],
}
N_PARTS = 3


def read_shuffled_part(path: str, part_index: int):
    table = pq.read_table(path)
    return table.take(
        np.random.default_rng(0).permutation(table.num_rows)[part_index::N_PARTS]
    )


def simulate_crash_before_commit(out_dir: Path, batch_id: int) -> None:
    """Delete checkpoint commit files to simulate a crash between a batch's write and commit."""
    commit_files = list(out_dir.glob(f"**/commits/{batch_id}"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


def run_incrementally(spark, source_dir: str, work_dir: Path, query_name: str):
    """Write the streamed tables in parts, run the query after each, and simulate a crash midway."""
    streamed_files = [f"{table}.parquet" for table in STREAMED_TABLES[query_name]]
    data_dir = work_dir / "tables"
    out_dir = work_dir / "out"
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(*streamed_files)
    )
    for part_index in range(N_PARTS):
        for filename in streamed_files:
            (data_dir / filename).mkdir(exist_ok=True)
            rows = read_shuffled_part(f"{source_dir}/{filename}", part_index)
            pq.write_table(rows, data_dir / filename / f"part-{part_index}.parquet")
        result_df = getattr(queries, query_name)(spark, str(data_dir), str(out_dir))
        if part_index == 1:
            simulate_crash_before_commit(out_dir, part_index)
    return result_df.toArrow()


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_query(name):
        return run_incrementally(spark, awkward_dir, base_dir / name, name)

    with started_together(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_with_replay_matches_batch_result(
    results, awkward_dir, name
):
    assert_rows_equal(
        results[name].result(),
        run_sql(awkward_dir, get_reference_sql(getattr(queries, name))),
    )


def test_job_result_is_readable_while_query_is_active(spark, awkward_dir, tmp_path):
    changes_df = Registry(spark, awkward_dir).stream("holding_changes")
    job = activity.daily_counts(changes_df, str(tmp_path))
    [query] = job.start("1 second")
    try:
        query.processAllAvailable()
        assert_rows_equal(
            job.result(),
            run_sql(awkward_dir, get_reference_sql(queries.stream_change_windows)),
        )
        assert query.isActive
    finally:
        query.stop()
