"""Entry points that train and apply each model on a directory of registry tables."""

from pyspark.sql import DataFrame, SparkSession

from holdgraph.learning import segments, shares, shells, vertex_types
from holdgraph.plans.stages import scratch_path
from holdgraph.sources.registry import Registry


def shell_company_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each enterprise's shell-company probability, training on analyst labels."""
    out_dir = out_dir or scratch_path(spark, "shell-scores")
    registry = Registry(spark, data_dir)
    return shells.score_shell_companies(
        registry["company_reviews"],
        registry["relation_edges"],
        registry["relation_vertices"],
        registry["person_addresses"],
        out_dir,
    )


def vertex_type_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the type of every edge endpoint, including those missing from the vertex table."""
    out_dir = out_dir or scratch_path(spark, "types")
    registry = Registry(spark, data_dir)
    return vertex_types.predict_vertex_types(
        registry["relation_edges"], registry["relation_vertices"], out_dir
    )


def missing_share_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the ownership share for every distinct investment line."""
    out_dir = out_dir or scratch_path(spark, "shares")
    registry = Registry(spark, data_dir)
    return shares.estimate_shares(
        registry["investment_feed"], registry["enterprise_feed"], out_dir
    )


def investor_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each holder's investment features and assign it to one of six segments."""
    out_dir = out_dir or scratch_path(spark, "segments")
    holdings = Registry(spark, data_dir)["holding_edges"]
    return segments.segment_investors(holdings, out_dir)
