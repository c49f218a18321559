"""Entry points for filing jobs and reports. Each runs on a directory of registry tables."""

from pyspark.sql import DataFrame, SparkSession

from holdgraph.filings import as_of, jobs, refresh, transfers
from holdgraph.plans.stages import scratch_path
from holdgraph.sources.registry import Registry


def holdings_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all filings and return each holding with the filing that last updated it."""
    out_dir = out_dir or scratch_path(spark, "holdings")
    registry = Registry(spark, data_dir)
    return jobs.merge_holdings(
        registry["holding_edges"], registry["holding_changes"], out_dir
    )


def holding_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the history of every holding as versioned validity periods (SCD Type 2)."""
    out_dir = out_dir or scratch_path(spark, "history")
    registry = Registry(spark, data_dir)
    return jobs.publish_history(
        registry["holding_edges"], registry["holding_changes"], out_dir
    )


def best_holder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's largest enterprise holder over time, as validity periods."""
    registry = Registry(spark, data_dir)
    return as_of.best_holder_history(
        registry["holding_edges"],
        registry["holding_changes"],
        registry["holding_vertices"],
    )


def stake_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each filed stake decrease to its offsetting increases."""
    registry = Registry(spark, data_dir)
    return transfers.match_transfers(
        registry["holding_edges"], registry["holding_changes"]
    )


def ultimate_holder_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the companies whose ultimate holder changed as a result of the filings."""
    out_dir = out_dir or scratch_path(spark, "holders")
    registry = Registry(spark, data_dir)
    return refresh.refresh_holders(
        registry["holding_edges"],
        registry["holding_changes"],
        registry["holding_vertices"],
        out_dir,
    )


def ultimate_holder_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ultimate holder for each request as of its request timestamp."""
    registry = Registry(spark, data_dir)
    return as_of.holders_as_of(
        registry["holding_edges"],
        registry["holding_changes"],
        registry["holding_vertices"],
        registry["holder_requests"],
    )
