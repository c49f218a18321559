"""Entry points for feed jobs and reports. Each runs on a directory of registry tables."""

from pyspark.sql import DataFrame, SparkSession

from holdgraph.feeds import (
    end_to_end,
    exact_ids,
    jobs,
    loading,
    matching,
    quality,
    register,
)
from holdgraph.plans.stages import scratch_path
from holdgraph.sources.archive import restore_feeds, restore_graph_files
from holdgraph.sources.registry import Registry

_FEEDS = ("enterprise_feed", "investment_feed")


def _read_landed_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [Registry(spark, data_dir)[feed] for feed in _FEEDS]


def prepare_holder_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vertex and weighted edge lines from the feeds for the holder search."""
    feeds = restore_feeds(Registry(spark, data_dir), *_FEEDS)
    return jobs.prepare_holder_graph(spark, *feeds, scratch_path(spark, "holder-graph"))


def prepare_group_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vertex and typed edge lines from the feeds for the group search."""
    feeds = restore_feeds(Registry(spark, data_dir), *_FEEDS)
    return jobs.prepare_group_graph(spark, *feeds, scratch_path(spark, "group-graph"))


def prepare_collision_free_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group graph lines with dictionary-encoded ids and their original keys."""
    feeds = restore_feeds(Registry(spark, data_dir), *_FEEDS)
    out_dirs = scratch_path(spark, "dictionary"), scratch_path(spark, "exact-graphs")
    return exact_ids.prepare_exact_graphs(spark, *feeds, *out_dirs)


def append_legal_rep_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a legal representative edge per register line and return the group edge file."""
    registry = Registry(spark, data_dir)
    [feed] = restore_feeds(registry, "enterprise_feed")
    [edges] = restore_graph_files(registry, "group_edges")
    return jobs.append_legal_rep_edges(
        spark, feed, edges.path, scratch_path(spark, "quarantine")
    )


def feeds_to_ultimate_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ultimate holder of every registered company from the raw feeds."""
    registry = Registry(spark, data_dir)
    [enterprises] = restore_feeds(registry, "enterprise_feed")
    [investments] = restore_feeds(registry, "investment_feed", in_order=True)
    out_dir = scratch_path(spark, "feed-holders")
    return end_to_end.holders_from_feeds(spark, enterprises, investments, out_dir)


def feeds_to_consolidated_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parent company's group capital, gross and net of intra-group holdings."""
    feeds = restore_feeds(Registry(spark, data_dir), *_FEEDS, in_order=True)
    return end_to_end.capital_from_feeds(
        spark, *feeds, scratch_path(spark, "feed-capital")
    )


def feeds_to_control_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of companies and investors connected by control edges in the raw feed."""
    [feed] = restore_feeds(Registry(spark, data_dir), "investment_feed", in_order=True)
    return end_to_end.control_groups_from_feed(
        spark, feed, scratch_path(spark, "feed-groups")
    )


def feed_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the invalid lines of both feeds, each with its first failed check."""
    out_dir = out_dir or scratch_path(spark, "validation")
    invalid_lines = jobs.validate_feeds(*_read_landed_feeds(spark, data_dir), out_dir)
    return invalid_lines.select("feed", "line_id", "n_fields", "reason")


def investment_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load deduplicated feed lines into the typed investment table."""
    out_dir = out_dir or scratch_path(spark, "investments")
    lines = Registry(spark, data_dir)["investment_feed"]
    return loading.load_investments(lines, out_dir)


def enterprise_register_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each company's latest record into the register."""
    out_dir = out_dir or scratch_path(spark, "register")
    lines = Registry(spark, data_dir)["enterprise_feed"]
    return loading.upsert_register(lines, out_dir)


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each company's name, status and capital."""
    return register.build_register_history(Registry(spark, data_dir)["enterprise_feed"])


def duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that appear under multiple keys, which breaks their ownership chains."""
    return register.find_duplicate_keys(*_read_landed_feeds(spark, data_dir))


def key_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a dense surrogate id to every registry key, in arrival order."""
    out_dir = out_dir or scratch_path(spark, "dictionary")
    return loading.extend_key_dictionary(*_read_landed_feeds(spark, data_dir), out_dir)


def approx_feed_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate cumulative distinct counts of companies and investors after each delivery."""
    out_dir = out_dir or scratch_path(spark, "coverage")
    lines = Registry(spark, data_dir)["investment_feed"]
    return loading.track_coverage(lines, out_dir)


def drawn_share_control_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every investment as control or minority using a synthetic share."""
    out_dir = out_dir or scratch_path(spark, "drawn-shares")
    lines = Registry(spark, data_dir)["investment_feed"]
    return jobs.split_on_synthetic_shares(lines, out_dir)


def encode_registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 18-digit ids of every company and its legal representative."""
    return quality.encode_company_keys(Registry(spark, data_dir)["enterprise_feed"])


def id_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 18-digit ids shared by multiple registry keys."""
    return quality.find_id_collisions(*_read_landed_feeds(spark, data_dir))


def orphan_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find investee companies whose register record is missing or arrived late."""
    return quality.find_orphan_investments(*_read_landed_feeds(spark, data_dir))


def investor_register_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each institutional investor to the register by key, registration number or name."""
    return matching.match_investors(*_read_landed_feeds(spark, data_dir))


def fuzzy_investor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered names at edit distance 1 or 2 from each unmatched investor name."""
    return matching.suggest_names(*_read_landed_feeds(spark, data_dir))
