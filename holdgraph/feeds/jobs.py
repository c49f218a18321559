"""Restartable jobs that validate the raw feeds and convert them into graph files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.codes import GROUP_CODES, HOLDER_CODES, CodeBook
from holdgraph.feeds import preparation
from holdgraph.feeds.quality import check_feeds
from holdgraph.functions.shares import synthetic_share
from holdgraph.operators.graph import elements
from holdgraph.ownership.stakes import classify_control
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.stages import (
    JobFolder,
    fingerprint,
    materialize_all,
    scratch_scope,
)
from holdgraph.sources.feeds import is_field_missing, parse_investments
from holdgraph.sources.folders import Folder
from holdgraph.sources.graph_files import (
    TYPED_EDGE,
    VERTEX,
    WEIGHTED_EDGE,
    Layout,
    as_graph_lines,
    read_graph_file,
)
from holdgraph.sources.registry import LANDED_FEED_SCHEMA
from holdgraph.sources.screening import (
    valid_rows,
    rejected_lines,
    text_only_if_rejected,
)
from holdgraph.sources.text import (
    TextFiles,
    TextSource,
    append_lines,
    as_text_files,
    read_lines,
)

_VALIDATED_LINES_SCHEMA = (
    f"feed string, {LANDED_FEED_SCHEMA}, n_fields int, reason string, verdict string"
)


def _append_graph_files(
    spark: SparkSession,
    feeds: tuple[TextSource, TextSource],
    out_dir: str,
    codes: CodeBook,
    build_investment_edges: Callable[[DataFrame], DataFrame],
    keep_digits: bool,
    share_seed: int | None,
) -> None:
    run_id = fingerprint(
        spark, *map(as_text_files, feeds), codes, keep_digits, share_seed
    )
    outputs = [
        f"quarantine/run={run_id}",
        f"vertices/batch={run_id}",
        f"edges/batch={run_id}",
    ]
    if all((Folder(spark, out_dir) / output).exists() for output in outputs):
        return
    enterprise_lines, investment_lines = (read_lines(spark, feed) for feed in feeds)
    with scratch_scope():
        validated = [
            preparation.encode_enterprises(enterprise_lines, keep_digits),
            preparation.encode_investments(investment_lines, keep_digits, share_seed),
        ]
        enterprises, investments = materialize_all(
            *map(text_only_if_rejected, validated)
        )
        quarantine = rejected_lines(enterprise=enterprises, investment=investments)
        tables = valid_rows(enterprises), valid_rows(investments)
        lines = preparation.graph_lines(*tables, codes, build_investment_edges)
        run_concurrently(
            spark,
            lambda: JobFolder(spark, f"{out_dir}/quarantine").table(
                f"run={run_id}", quarantine
            ),
            lambda: append_lines(lines["vertices"], f"{out_dir}/vertices", run_id),
            lambda: append_lines(lines["edges"], f"{out_dir}/edges", run_id),
        )


def _read_graph_elements(
    spark: SparkSession, out_dir: str, edge_layout: Layout, value_column: str
) -> DataFrame:
    vertices = read_graph_file(spark, f"{out_dir}/vertices", VERTEX)
    return elements(
        vertices, read_graph_file(spark, f"{out_dir}/edges", edge_layout), value_column
    )


def prepare_holder_graph(
    spark: SparkSession,
    enterprise_feed: TextSource,
    investment_feed: TextSource,
    out_dir: str,
    keep_digits: bool = False,
    share_seed: int | None = None,
) -> DataFrame:
    """Append the feeds to the holder graph's ``vertices`` and ``edges`` text directories.

    Edges are 'src dst share'. Appends are idempotent for the same feed files across restarts, and
    rejected lines go to ``quarantine``. Returns the full contents of both directories.
    """
    feeds = (enterprise_feed, investment_feed)
    build_edges = preparation.weighted_edges
    _append_graph_files(
        spark, feeds, out_dir, HOLDER_CODES, build_edges, keep_digits, share_seed
    )
    return _read_graph_elements(spark, out_dir, WEIGHTED_EDGE, "attr")


def prepare_group_graph(
    spark: SparkSession,
    enterprise_feed: TextSource,
    investment_feed: TextSource,
    out_dir: str,
    keep_digits: bool = False,
    share_seed: int | None = None,
) -> DataFrame:
    """Append the feeds to the group graph's ``vertices`` and ``edges`` text directories.

    Edges are 'src dst rel'; otherwise behaves like :func:`prepare_holder_graph`.
    """
    feeds = (enterprise_feed, investment_feed)
    build_edges = preparation.control_edges
    _append_graph_files(
        spark, feeds, out_dir, GROUP_CODES, build_edges, keep_digits, share_seed
    )
    return _read_graph_elements(spark, out_dir, TYPED_EDGE, "code")


def append_legal_rep_edges(
    spark: SparkSession,
    enterprise_feed: TextSource,
    edge_dir: str,
    quarantine_dir: str,
    codes: CodeBook = GROUP_CODES,
) -> DataFrame:
    """Append one legal-representative edge per valid feed line and return all edge lines."""
    run_id = fingerprint(spark, as_text_files(enterprise_feed), codes)
    enterprises = preparation.encode_enterprises(read_lines(spark, enterprise_feed))
    JobFolder(spark, quarantine_dir).table(
        f"run={run_id}", rejected_lines(enterprise=enterprises)
    )
    edges = preparation.legal_rep_edges(valid_rows(enterprises), codes)
    append_lines(as_graph_lines(edges), edge_dir, run_id)
    return read_lines(spark, TextFiles(edge_dir, line_sep="\n")).select("line")


def validate_feeds(
    enterprise_lines: DataFrame, investment_lines: DataFrame, out_dir: str
) -> DataFrame:
    """Partition the landed lines into ``lines/verdict=clean`` and ``lines/verdict=quarantine``.

    Also writes ``counts`` per feed, delivery and reason. Returns the quarantined lines.
    """
    job = JobFolder(
        enterprise_lines.sparkSession, out_dir, enterprise_lines, investment_lines
    )
    verdict = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    if not (job.folder / "lines").exists():
        with scratch_scope():
            validated = check_feeds(enterprise_lines, investment_lines)
            job.table(
                "lines",
                validated.withColumn("verdict", verdict),
                partition_by=["verdict"],
            )
    lines = job.spark.read.schema(_VALIDATED_LINES_SCHEMA).parquet(
        (job.folder / "lines").path
    )
    counts = lines.groupBy("feed", "delivered_at", "verdict", "reason").count()
    job.table("counts", counts.withColumnRenamed("count", "n_lines"))
    return lines.where(F.col("verdict") == "quarantine").drop("verdict")


def split_on_synthetic_shares(
    investment_lines: DataFrame, out_dir: str, seed: int = 0
) -> DataFrame:
    """Write a synthetic share per landed line to ``out_dir/shares`` and classify control from it."""
    synthetic_shares = (
        parse_investments(investment_lines)
        .where(~is_field_missing("person_key"))
        .select("line_id", "company_key", "investor_key")
        .withColumn("share", synthetic_share(F.col("line_id"), seed))
    )
    job = JobFolder(investment_lines.sparkSession, out_dir, investment_lines, seed)
    return classify_control(job.table("shares", synthetic_shares), "company_key")
