"""Tests for model accuracy on held-out rows and for data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdgraph.learning import queries
from holdgraph.learning.segments import segment_investors
from holdgraph.learning.shares import estimate_shares
from holdgraph.learning.shells import score_shell_companies
from holdgraph.learning.vertex_types import predict_vertex_types
from holdgraph.operators.versions import earliest_rows
from holdgraph.sources.registry import Registry
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    stopping_at,
    table,
    collect_tuples,
)


def area_under_roc(positive, negative) -> float:
    return (
        np.sign(np.subtract.outer(np.array(positive), np.array(negative))).mean() + 1
    ) / 2


def test_shell_scores_meet_auc_threshold_after_restart(spark, data_root, tmp_path):
    args = spark, str(data_root / "sf0.1"), str(tmp_path)
    with stopping_at(f"{tmp_path}/scores"):
        queries.shell_company_scores(*args)
    model_mtimes = get_file_mtimes(tmp_path / "model")
    scores = queries.shell_company_scores(*args).toPandas()
    assert scores.company_id.is_unique and scores.score.between(0, 1).all()
    test_set = scores[scores.split == "test"]
    auc = area_under_roc(
        test_set.score[test_set.label == 1], test_set.score[test_set.label == 0]
    )
    assert auc >= 0.75
    metrics = spark.read.parquet(str(tmp_path / "metrics")).first()
    assert (metrics.n_test, metrics.area_under_roc) == (
        len(test_set),
        pytest.approx(auc, abs=0.005),
    )
    assert model_mtimes and model_mtimes == get_file_mtimes(tmp_path / "model")


def test_vertex_type_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    registry = Registry(spark, str(data_root / "sf0.01"))
    predictions = queries.vertex_type_prediction(spark, registry.data_dir)
    test_set = predictions.where("split = 'test'").toPandas()
    assert (
        len(test_set) >= 500
        and (test_set.known_type == test_set.predicted_type).mean() >= 0.95
    )

    relabelled = F.expr("if(id % 5 = 0 AND vtype IN (1, 2), 3, vtype)")
    vertices = registry["relation_vertices"].withColumn("vtype", relabelled)
    new_predictions = predict_vertex_types(
        registry["relation_edges"], vertices, str(tmp_path)
    )
    assert_rows_equal(
        new_predictions.drop("known_type"), predictions.drop("known_type")
    )


def test_vertex_type_defaults_to_enterprise_without_labels(spark, tmp_path):
    edges = table(spark, "relation_edges", [(1, 2, 100), (None, 3, 100)])
    predictions = predict_vertex_types(
        edges, table(spark, "relation_vertices", [(1, 9)]), str(tmp_path)
    )
    assert_rows_equal(predictions, [(1, None, "unknown", 1), (2, None, "unknown", 1)])


def test_share_estimates_halve_median_baseline_error(spark, data_root):
    estimates = queries.missing_share_estimates(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    assert estimates.line_id.is_unique and estimates.est_share.between(0, 1).all()
    test_set = estimates[estimates.split == "test"]
    median = estimates.known_share[estimates.split == "train"].median()
    mae = (test_set.known_share - test_set.est_share).abs().mean()
    assert mae <= (test_set.known_share - median).abs().mean() / 2


def test_held_out_shares_do_not_affect_estimates(spark, awkward_dir, tmp_path):
    registry = Registry(spark, awkward_dir)
    lines = earliest_rows(registry["investment_feed"], ["line"], ["line_id"])
    replace_share_expr = r"regexp_replace(line, '^((?:[^\\x01]*\\x01){8})[^\\x01]*', '$1\\0.' || line_id)"
    altered_lines = lines.withColumn(
        "line", F.expr(f"if(line_id % 5 = 0, {replace_share_expr}, line)")
    )
    original, altered = (
        estimate_shares(feed, registry["enterprise_feed"], str(tmp_path / name))
        for name, feed in {"a": lines, "b": altered_lines}.items()
    )
    assert_rows_equal(original["line_id", "est_share"], altered["line_id", "est_share"])
    assert (
        not original.select("known_share")
        .exceptAll(altered.select("known_share"))
        .isEmpty()
    )


def test_six_segments_explain_most_of_the_variance(spark, data_root, tmp_path):
    holders = queries.investor_segments(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    ).toPandas()
    features = holders[["mean_share", "max_share", "majority_rate"]].assign(
        size=np.log1p(holders.n_companies)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(holders.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(holders.segment) == set(range(6))
    assert within_cluster_sse <= 0.2 * (scaled**2).to_numpy().sum()
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 6


def test_holders_with_identical_features_share_one_segment(spark, tmp_path):
    holdings = table(
        spark, "holding_edges", [(1, 9, 0.1), (2, 9, 0.1), (3, 9, 0.1), (4, 4, 1.0)]
    )
    segments = segment_investors(holdings, str(tmp_path)).select("holder", "segment")
    assert_rows_equal(segments, [(1, 0), (2, 0), (3, 0)])


def test_fewer_than_k_distinct_feature_vectors_get_one_segment_each(spark, tmp_path):
    holdings = table(
        spark, "holding_edges", [(1, 9, 0.1), (2, 9, 0.1), (3, 9, 0.3), (4, 8, 1.0)]
    )
    segments = dict(
        collect_tuples(
            segment_investors(holdings, str(tmp_path)).select("holder", "segment")
        )
    )
    assert segments[1] == segments[2] and set(segments.values()) == {0, 1, 2}
