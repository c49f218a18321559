"""Tests for materialized stages, skew and lookup joins, concurrent actions and job restarts."""

import random
from itertools import groupby
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from holdgraph.plans import lookups
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import (
    SHARED_MOUNT_KEY,
    JobFolder,
    scratch_path,
    scratch_scope,
    stage,
)
from holdgraph.sources.folders import Folder
from tests.support import (
    EDGE_SCHEMA,
    assert_rows_equal,
    measure_broadcast_bytes,
    settings,
    count_shuffled_rows,
    count_shuffles,
    corrupt_file,
    table,
)

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def test_only_skew_join_splits_hot_key_between_aggregations(spark):
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("value")
    )
    max_by_key = df.groupBy("key").agg(F.max("value").alias("largest"))

    def has_skew_split(joined) -> bool:
        counts = joined.groupBy("key").agg(
            F.count_if(F.col("value") < F.col("largest")).alias("n")
        )
        total = counts.agg(F.sum("n"))
        assert total.collect()[0][0] == 40_000
        return "skew=true" in total._jdf.queryExecution().executedPlan().toString()

    with settings(spark, SMALL_CLUSTER_CONF):
        assert has_skew_split(skew_join(df, max_by_key, "key"))
        assert not has_skew_split(df.join(max_by_key, "key"))


def test_stage_records_metrics_and_is_deleted_on_scope_exit(spark):
    outer = stage(spark.range(3))
    with scratch_scope():
        with scratch_scope() as inner_scope:
            inner = inner_scope.keep(stage(spark.range(5), total=F.sum("id")))
        assert (inner.count, inner["total"]) == (5, 10) and inner.folder.exists()
    assert outer.folder.exists()
    assert not inner.folder.exists()


def test_stages_are_written_to_shared_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert stage(spark.range(1)).folder.path.startswith(str(tmp_path))


def test_cluster_without_checkpoint_dir_raises():
    cluster = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    cluster.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster, "stage")


def test_cluster_accepts_local_path_only_if_declared_shared_mount(monkeypatch):
    monkeypatch.setattr(Folder, "is_mounted", lambda folder: True)
    conf = {"spark.checkpoint.dir": "file:///scratch"}
    cluster = Mock(conf=conf, **{"sparkContext.master": "yarn"})
    with pytest.raises(ValueError, match="each machine"):
        scratch_path(cluster, "stage")
    conf[SHARED_MOUNT_KEY] = "true"
    assert scratch_path(cluster, "stage").startswith("file:///scratch/")


@pytest.mark.parametrize("broadcast_rows", [1000, 10])
def test_flags_lookup_matches_with_or_without_prefilter(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookups, "_FILTER_WORDS", 4)
    lookup_stage = stage(spark.range(0, 1000, 7))
    with settings(spark, SMALL_CLUSTER_CONF):
        flagged = lookups.flag_listed(
            spark.range(1000), lookup_stage, "id", "is_listed"
        )
        assert bool(count_shuffles(flagged)) == (broadcast_rows < lookup_stage.count)
        assert_rows_equal(flagged, [(n, n % 7 == 0) for n in range(1000)])
        int_key_df = spark.range(1000).selectExpr("int(id) AS id")
        assert_rows_equal(
            lookups.join_stage(int_key_df, lookup_stage, "id"), lookup_stage.rows
        )


def test_sparse_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 10)
    lookup_stage = stage(
        spark.range(0, 10_000, 100).selectExpr("id", "array(id) AS note")
    )
    df = spark.range(10_000).selectExpr("nullif(id, 1) AS id")
    with settings(spark, SMALL_CLUSTER_CONF):
        joined = lookups.join_sparse(df, lookup_stage, "id")
        assert_rows_equal(joined, df.join(lookup_stage.rows, "id", "left"))
        assert count_shuffled_rows(joined) < 4 * lookup_stage.count
        assert (
            count_shuffled_rows(lookups.join_stage(df, lookup_stage, "id", "left"))
            > 10_000
        )


@pytest.mark.parametrize(
    "join, how", [("join_stage", "inner"), ("join_sparse", "left")]
)
def test_broadcast_prefilter_has_bounded_memory_overhead(spark, monkeypatch, join, how):
    monkeypatch.setattr(lookups, "_FILTER_WORDS", 2**18)
    lookup_stage = stage(spark.range(0, 1_200_000, 2).selectExpr("id", "-id AS note"))
    df = spark.range(5000).selectExpr("nullif(id, 1) AS id")
    with settings(spark, SMALL_CLUSTER_CONF):
        joined = getattr(lookups, join)(df, lookup_stage, "id")
        assert_rows_equal(joined, df.join(lookup_stage.rows, "id", how))
        assert 0 < measure_broadcast_bytes(joined) < 3 * 8 * lookups._FILTER_WORDS


def test_concurrent_actions_inherit_local_properties_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("desk", "north")
    with scratch_scope():
        property_value, staged = run_concurrently(
            spark, lambda: sc.getLocalProperty("desk"), lambda: stage(spark.range(2))
        )
    assert (property_value, staged.count) == ("north", 2) and not staged.folder.exists()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_job_folder_reuses_tables_and_rejects_different_inputs(spark, tmp_path):
    input_df = table(spark, EDGE_SCHEMA, [(1, None), (2, 3)])
    JobFolder(spark, tmp_path, input_df).table("result", input_df)
    reopened = JobFolder(spark, tmp_path, input_df.repartition(2))
    assert_rows_equal(
        reopened.result("result", lambda: pytest.fail("computed again")), input_df
    )
    with pytest.raises(FileExistsError):
        JobFolder(spark, tmp_path, table(spark, EDGE_SCHEMA, [(None, 1), (2, 3)]))


def test_restarting_finished_job_reads_no_input_rows(spark, tmp_path):
    table(spark, EDGE_SCHEMA, [(1, 2)]).write.parquet(str(tmp_path / "in"))
    for _ in range(2):
        input_df = spark.read.schema(EDGE_SCHEMA).parquet(str(tmp_path / "in"))
        assert_rows_equal(
            JobFolder(spark, tmp_path / "out", input_df).table("result", input_df),
            [(1, 2)],
        )
        for file in tmp_path.glob("in/*.parquet"):
            corrupt_file(file)
