"""Training utilities for the small models: label joins, bounded sampling, logistic regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdgraph.plans.lookups import join_stage
from holdgraph.plans.stages import Stage, stage

_SAMPLE_HASH_RANGE = 2**53
_NEWTON_STEPS = 50


def get_consistent_labels(labels: DataFrame) -> Stage:
    """Return one (doc_id, label) per document, dropping labels that conflict or are not 0 or 1."""
    consistent_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    return stage(consistent_labels.drop("highest"))


def with_labels(df: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``label`` on ``doc_id``, treating labels that conflict or are not 0 or 1 as missing."""
    return join_stage(df, get_consistent_labels(labels), "doc_id", how)


def _filter_by_size(df: DataFrame, size: Column, budget: int) -> DataFrame:
    return df.withColumn("size", size).where(F.col("size") <= budget)


def _sample_hash(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), _SAMPLE_HASH_RANGE)


def _compute_sampling_thresholds(sized_df: DataFrame, budget: int) -> dict[int, float]:
    """Return the per-label hash threshold below which rows are expected to fill the budget."""
    totals = sized_df.groupBy("label").sum("size").collect()
    return {
        label: _SAMPLE_HASH_RANGE * budget / max(total, 1) for label, total in totals
    }


def _collect_sample(
    sized_df: DataFrame, columns: list[str], thresholds: dict[int, float], budget: int
) -> pa.Table:
    is_sampled = F.lit(False)
    for label, threshold in thresholds.items():
        is_sampled |= (F.col("label") == label) & (F.col("lot") < threshold)
    preceding_rows = (
        Window.partitionBy("label")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sized_df.select(*columns, "size", _sample_hash(*columns).alias("lot"))
        .where(is_sampled)
        .distinct()
        .withColumn("spent", F.zeroifnull(F.sum("size").over(preceding_rows)))
        .where(F.col("spent") < budget)
        .toArrow()
        .sort_by("lot")
        .select(columns)
    )


def bounded_sample(df: DataFrame, size: Column, budget: int) -> pa.Table:
    """Collect distinct, untruncated rows whose ``size`` totals about ``budget`` per ``label``.

    Sampling is deterministic and depends only on row content. No label exceeds twice its budget.
    """
    sized_df = _filter_by_size(df, size, budget)
    return _collect_sample(
        sized_df, df.columns, _compute_sampling_thresholds(sized_df, budget), budget
    )


def sample_labelled_texts(docs: DataFrame, labels: Stage, budget: int) -> pa.Table:
    """Collect a :func:`bounded_sample` of (text, label), with ``budget`` in bytes.

    ``labels`` comes from :func:`get_consistent_labels`. Sizes and sampling hashes are computed
    before the join, so that only candidate texts are joined.
    """
    sized_df = _filter_by_size(docs, F.octet_length("text"), budget)
    thresholds = _compute_sampling_thresholds(
        join_stage(sized_df.select("doc_id", "size"), labels, "doc_id"), budget
    )
    is_candidate = F.lit(False)
    for label, threshold in thresholds.items():
        is_candidate |= _sample_hash("text", F.lit(label)) < threshold
    examples = join_stage(sized_df.where(is_candidate), labels, "doc_id")
    return _collect_sample(examples, ["text", "label"], thresholds, budget)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, with L2 penalty ``ridge * |w|^2 / 2``."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + ridge * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
