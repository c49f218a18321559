"""Tests for clusters whose checkpoint directory is a shared mount on every node."""

from concurrent.futures import wait

import pytest
from pyspark.sql import DataFrameWriter

from holdgraph.catalog import get_all_queries
from holdgraph.plans.stages import stage
from tests.support import (
    as_cluster,
    assert_rows_equal,
    run_sql,
    get_reference_sql,
    started_together,
)

QUERIES = get_all_queries()
QUERIES_WITH_WRITES = [
    "append_legal_rep_edges",
    "approx_downstream_reach",
    "approx_feed_coverage",
    "best_holder_history",
    "bridging_people",
    "component_profile",
    "co_investor_pairs",
    "cross_holding_rings",
    "beneficial_owners",
    "drawn_share_control_split",
    "duplicate_companies",
    "enterprise_register_upsert",
    "enterprise_subgraph",
    "feed_validation",
    "feeds_to_consolidated_capital",
    "feeds_to_control_groups",
    "fuzzy_investor_names",
    "feeds_to_ultimate_holders",
    "graph_snapshot_job",
    "final_controllers",
    "graph_file_validation",
    "group_key_people",
    "group_genealogy",
]


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_shared_mount_needs_no_config_and_is_probed_once(spark, tmp_path, scheme):
    with as_cluster(spark, f"{scheme}{tmp_path}"):
        for _ in range(2):
            assert_rows_equal(stage(spark.range(3)).rows, [(0,), (1,), (2,)])
    assert len(list(tmp_path.glob("*/stage-*"))) == 2
    assert len(list(tmp_path.glob("*/trial"))) == 1


def test_rejects_directory_with_missing_task_output(spark, tmp_path, monkeypatch):
    def write_without_first_partition(df):
        return DataFrameWriter(df.where("spark_partition_id() > 0"))

    df = spark.range(3)
    monkeypatch.setattr(type(df), "write", property(write_without_first_partition))
    with as_cluster(spark, str(tmp_path)):
        for _ in range(2):
            with pytest.raises(ValueError, match="each machine"):
                stage(df)


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    def run_query(name):
        return QUERIES[name](spark, awkward_dir).toArrow()

    mount_uri = tmp_path_factory.mktemp("mount").as_uri()
    with as_cluster(spark, mount_uri), started_together(request, run_query) as futures:
        wait(futures.values())
    return futures


@pytest.mark.parametrize("name", QUERIES_WITH_WRITES)
def test_query_with_writes_returns_expected_rows(results, awkward_dir, name):
    actual = results[name].result()
    assert actual.num_rows > 0
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_rows_equal(actual, run_sql(awkward_dir, reference_sql))
