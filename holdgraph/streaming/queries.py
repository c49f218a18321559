"""Entry points that run each streaming job on the available registry data and return its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.functions.text import join_as_string
from holdgraph.groups.rules import MembershipRules
from holdgraph.ownership.jobs import publish_ultimate_holders
from holdgraph.plans.stages import JobFolder, fingerprint, scratch_path
from holdgraph.sources.registry import Registry
from holdgraph.streaming import activity, edges, groups, lookups


def stream_investment_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one weighted edge for each distinct line of the investment feed."""
    out_dir = out_dir or scratch_path(spark, "investment-edges")
    lines = Registry(spark, data_dir).stream("investment_feed")
    return edges.investment_edges(lines, out_dir).catch_up()


def stream_control_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the control and minority edges of companies with at least one filing."""
    out_dir = out_dir or scratch_path(spark, "control-edges")
    registry = Registry(spark, data_dir)
    return edges.control_edges(
        registry.stream("holding_changes"), registry["holding_edges"], out_dir
    ).catch_up()


def stream_ultimate_holders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each company's ultimate holder after applying the available filings."""
    out_dir = out_dir or scratch_path(spark, "current-holders")
    registry = Registry(spark, data_dir)
    graph = registry["holding_edges"], registry["holding_vertices"]
    holders = edges.current_holders(
        registry.stream("holding_changes"), *graph, out_dir
    ).catch_up()
    return holders.drop("direct_holder", "direct_share")


def stream_control_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each id's control group after applying the available filings."""
    out_dir = out_dir or scratch_path(spark, "control-groups")
    registry = Registry(spark, data_dir)
    changes = registry.stream("holding_changes")
    job = edges.control_groups(changes, registry["holding_edges"], out_dir)
    return job.catch_up().drop("degree")


def stream_holder_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the ultimate holder for each request."""
    out_dir = out_dir or scratch_path(spark, "lookups")
    registry = Registry(spark, data_dir)
    graph = registry["holding_edges"], registry["holding_vertices"]
    holders = publish_ultimate_holders(
        *graph, f"{out_dir}/graph-{fingerprint(spark, *graph)}"
    )
    return lookups.holder_lookups(
        registry.stream("holder_requests"), holders, out_dir
    ).catch_up()


def stream_stale_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the requests followed within 30 days by a filing for the same company."""
    out_dir = out_dir or scratch_path(spark, "stale-lookups")
    registry = Registry(spark, data_dir)
    return lookups.stale_lookups(
        registry.stream("holder_requests"), registry.stream("holding_changes"), out_dir
    ).catch_up()


def stream_group_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the labels of every member of a monitored group after processing all edges."""
    out_dir = out_dir or scratch_path(spark, "members")
    registry = Registry(spark, data_dir)
    members = groups.group_members(
        registry.stream("relation_edges"), registry["group_parents"], out_dir
    ).catch_up()
    return members.withColumn("labels", join_as_string(F.col("labels")))


def stream_group_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the filings that cross the boundary of a monitored group's core."""
    out_dir = out_dir or scratch_path(spark, "alerts")
    registry = Registry(spark, data_dir)
    graph = registry["relation_edges"], registry["group_parents"]
    job_folder = JobFolder(spark, f"{out_dir}/graph-{fingerprint(spark, *graph)}")
    cores = job_folder.result("cores", lambda: MembershipRules(*graph).cores)
    changes = registry.stream("holding_changes")
    return groups.boundary_alerts(changes, cores, out_dir).catch_up()


def stream_change_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count filings, companies and late arrivals by effective date."""
    out_dir = out_dir or scratch_path(spark, "daily-counts")
    changes = Registry(spark, data_dir).stream("holding_changes")
    return activity.daily_counts(changes, out_dir).catch_up()


def stream_restructuring_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's filings into bursts with gaps of at most a week."""
    out_dir = out_dir or scratch_path(spark, "bursts")
    changes = Registry(spark, data_dir).stream("holding_changes")
    return activity.restructuring_bursts(changes, out_dir).catch_up()
