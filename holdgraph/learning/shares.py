"""Impute missing ownership shares from investment amounts and registered capital."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.shares import is_finite_positive, is_fraction
from holdgraph.functions.text import text_digest
from holdgraph.learning.training import fit_and_save, held_out_split, with_prediction
from holdgraph.operators.versions import earliest_rows, latest_rows
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import JobFolder, materialize
from holdgraph.sources.feeds import complete_enterprises, complete_investments

# Sentinel for missing features. No real feature takes this value, so trees can split on it.
_UNKNOWN = -1.0


def _clamp_share(share: Column) -> Column:
    return F.when(share > 1, 1.0).when(share < 0, 0.0).otherwise(share)


def _deduplicate_lines(investment_lines: DataFrame) -> DataFrame:
    lines = complete_investments(investment_lines).select(
        text_digest("line").alias("digest"),
        "line_id",
        "company_key",
        "investor_key",
        "is_person",
        F.when(is_finite_positive(F.col("amount")), F.col("amount")).alias("amount"),
        F.when(is_fraction(F.col("share")), F.col("share")).alias("label"),
    )
    return earliest_rows(lines, ["digest"], ["line_id"]).drop("digest")


def _companies(lines: DataFrame, enterprise_lines: DataFrame) -> DataFrame:
    """Return each company's investor counts, sum of latest subscriptions and latest capital."""
    order_cols = ["record_date", "line_id"]
    records = complete_enterprises(enterprise_lines).where(
        is_finite_positive(F.col("capital"))
    )
    records = records.select("company_key", "capital", *order_cols)
    latest_capital = latest_rows(records, ["company_key"], order_cols)
    latest_amount = F.max_by(
        "amount", F.when(F.col("amount").isNotNull(), F.col("line_id"))
    )
    return (
        lines.groupBy("company_key", "investor_key")
        .agg(latest_amount.try_cast("decimal(28,4)").alias("amount"))
        .groupBy("company_key")
        .agg(
            F.count("*").alias("n_investors"),
            F.count_if(F.col("amount").isNull()).alias("n_without_amount"),
            F.sum("amount").cast("double").alias("subscribed"),
        )
        .join(latest_capital.drop(*order_cols), "company_key", "left")
    )


def estimate_shares(
    investment_lines: DataFrame, enterprise_lines: DataFrame, out_dir: str
) -> DataFrame:
    """Return (line_id, known_share, split, est_share) per distinct line and save ``out_dir/model``.

    A heuristic gives a baseline estimate, such as amount / capital or the share not subscribed by
    other investors. A random forest is fitted to its residuals on the training split. Known
    shares are never used as features.
    """
    job = JobFolder(
        investment_lines.sparkSession, out_dir, investment_lines, enterprise_lines
    )
    lines = materialize(_deduplicate_lines(investment_lines))
    coverage = F.try_divide(F.coalesce("subscribed", F.lit(0.0)), "capital")
    baselines = {
        "of_capital": _clamp_share(F.try_divide("amount", "capital")),
        "of_subscribed": _clamp_share(F.try_divide("amount", "subscribed")),
        "of_remainder": _clamp_share(F.try_divide(1 - coverage, "n_without_amount")),
        "equal_part": 1 / F.col("n_investors"),
    }
    features = {
        **baselines,
        "guess": F.coalesce(*baselines.values()),
        "disagreement": F.try_divide(
            baselines["of_subscribed"], baselines["of_capital"]
        ),
        "coverage": coverage,
        "n_without_amount": F.col("n_without_amount"),
        "by_person": F.col("is_person").cast("double"),
    }
    dataset = materialize(
        skew_join(lines, _companies(lines, enterprise_lines), "company_key").select(
            "line_id",
            F.col("label").alias("known_share"),
            held_out_split(F.col("line_id"), unlabelled="missing").alias("split"),
            (F.col("label") - features["guess"]).alias("label"),
            *(
                F.coalesce(value, F.lit(_UNKNOWN)).alias(name)
                for name, value in features.items()
            ),
        )
    )
    forest = RandomForestRegressor(
        numTrees=12,
        maxDepth=7,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.7",
        seed=0,
    )
    model = fit_and_save(
        forest, dataset.where(F.col("split") == "train"), list(features), job
    )
    estimate = _clamp_share(F.col("guess") + F.col("prediction"))
    return with_prediction(model, dataset, untrained=F.lit(0.0)).select(
        "line_id", "known_share", "split", estimate.alias("est_share")
    )
