"""Compute holders and groups directly from feed files, using collision-free string keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.codes import CONTROL
from holdgraph.feeds.quality import bad_share, layout_checks
from holdgraph.groups.components import relation_components
from holdgraph.operators.forest import Forest
from holdgraph.operators.graph import lookup_join
from holdgraph.operators.versions import latest_rows
from holdgraph.ownership.holders import (
    largest_holding_links,
    look_up_holders,
    ultimate_holders,
)
from holdgraph.ownership.stakes import classify_control
from holdgraph.plans.stages import JobFolder, materialize
from holdgraph.sources.feeds import (
    ENTERPRISE_WIDTH,
    INVESTMENT_WIDTH,
    parse_enterprises,
    parse_investments,
)
from holdgraph.sources.screening import valid_rows, rejected_lines, validate_rows
from holdgraph.sources.text import TextSource, as_text_files, read_lines

_VERSION_COLUMNS = ["record_date", "line_id"]


def get_latest_holdings(investments: DataFrame) -> DataFrame:
    """Return the latest (src, dst, share) per investor and company, by record date then line id."""
    holdings = investments.select(
        F.col("investor_key").alias("src"),
        F.col("company_key").alias("dst"),
        "share",
        *_VERSION_COLUMNS,
    )
    return latest_rows(holdings, ["src", "dst"], _VERSION_COLUMNS).drop(
        *_VERSION_COLUMNS
    )


def _read_feeds(
    spark: SparkSession,
    enterprise_feed: TextSource,
    investment_feed: TextSource,
    out_dir: str,
) -> tuple[JobFolder, DataFrame, DataFrame]:
    """Write ``quarantine`` and institutional ``holdings``; return (job, valid enterprises, holdings)."""
    job = JobFolder(
        spark, out_dir, as_text_files(enterprise_feed), as_text_files(investment_feed)
    )
    enterprises = validate_rows(
        parse_enterprises(read_lines(spark, enterprise_feed)),
        **layout_checks(ENTERPRISE_WIDTH),
    )
    investments = validate_rows(
        parse_investments(read_lines(spark, investment_feed)),
        **layout_checks(INVESTMENT_WIDTH),
        bad_share=bad_share(),
    )
    job.table(
        "quarantine", rejected_lines(enterprise=enterprises, investment=investments)
    )
    institutional_investments = valid_rows(investments).where(~F.col("is_person"))
    return (
        job,
        valid_rows(enterprises),
        job.table("holdings", get_latest_holdings(institutional_investments)),
    )


def holders_from_feeds(
    spark: SparkSession,
    enterprise_feed: TextSource,
    investment_feed: TextSource,
    out_dir: str,
) -> DataFrame:
    """Find the ultimate institutional holder of every registered company.

    Writes ``quarantine``, ``holdings`` and ``holders``. A restarted job resumes after the last
    completed table or traversal step.
    """
    job, enterprises, holdings = _read_feeds(
        spark, enterprise_feed, investment_feed, out_dir
    )

    def resolve_holders() -> DataFrame:
        companies = enterprises.select(F.col("company_key").alias("company_id"))
        holders = ultimate_holders(
            Forest(largest_holding_links(holdings), job.steps("climb"))
        )
        column_renames = {"company_id": "company_key", "holder": "holder_key"}
        return look_up_holders(companies.distinct(), holders).withColumnsRenamed(
            column_renames
        )

    return job.result("holders", resolve_holders)


def _consolidate(forest: Forest, holdings: DataFrame, register: DataFrame) -> DataFrame:
    descendants = forest.tops.select("id", "top")
    members = materialize(
        descendants.union(descendants.select("top", "top").distinct())
    )
    member_holdings = lookup_join(holdings, members, "src", "inner", top="top")
    intragroup_shares = (
        member_holdings.groupBy("dst", "top").sum("share").toDF("id", "top", "inside")
    )
    capital = F.zeroifnull("capital")
    external_share = F.greatest(F.round(1 - F.zeroifnull("inside"), 9), F.lit(0.0))
    return (
        members.join(intragroup_shares, ["id", "top"], "left")
        .join(register, "id", "left")
        .groupBy(F.col("top").alias("parent_key"))
        .agg(
            F.max(F.when(F.col("id") == F.col("top"), F.col("name"))).alias(
                "parent_name"
            ),
            F.count("*").alias("n_members"),
            F.sum(capital).alias("gross_capital"),
            F.sum(capital * external_share).alias("net_capital"),
        )
    )


def capital_from_feeds(
    spark: SparkSession,
    enterprise_feed: TextSource,
    investment_feed: TextSource,
    out_dir: str,
) -> DataFrame:
    """Report the gross and net registered capital of each parent company's group.

    Net capital excludes intragroup holdings, which gross capital double-counts. Writes
    ``quarantine``, ``holdings`` and ``groups``, and resumes after an interruption.
    """
    job, enterprises, holdings = _read_feeds(
        spark, enterprise_feed, investment_feed, out_dir
    )
    versions = enterprises.select(
        F.col("company_key").alias("id"), "name", "capital", *_VERSION_COLUMNS
    )

    def build_report() -> DataFrame:
        forest = Forest(largest_holding_links(holdings), job.steps("climb"))
        return _consolidate(
            forest, holdings, latest_rows(versions, ["id"], _VERSION_COLUMNS)
        )

    return job.result("groups", build_report)


def control_groups_from_feed(
    spark: SparkSession, investment_feed: TextSource, out_dir: str
) -> DataFrame:
    """Group companies and investors connected by control edges: (entity_key, group_key, group_size).

    Writes ``quarantine``, ``edges`` and ``groups``. A restarted job resumes after the last
    completed table or contraction step.
    """
    job = JobFolder(spark, out_dir, as_text_files(investment_feed))
    investments = validate_rows(
        parse_investments(read_lines(spark, investment_feed)),
        **layout_checks(INVESTMENT_WIDTH),
        no_investor=F.col("investor_key") == "",
        bad_share=bad_share(),
    )
    job.table("quarantine", rejected_lines(investment=investments))
    edges = job.table(
        "edges", classify_control(get_latest_holdings(valid_rows(investments)))
    )

    def find_components() -> DataFrame:
        groups = relation_components(edges, [CONTROL], job.steps("contraction"))
        return groups.toDF("entity_key", "group_key", "group_size")

    return job.result("groups", find_components)
