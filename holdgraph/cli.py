"""Command-line interface for running text file jobs and named queries on registry tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdgraph import catalog
from holdgraph.codes import PROPAGATING_RELATIONS
from holdgraph.feeds import end_to_end, exact_ids
from holdgraph.feeds import jobs as feed_jobs
from holdgraph.graphs.jobs import load_graph, validate_graph_files
from holdgraph.groups import snapshots
from holdgraph.groups.jobs import (
    find_group_members,
    publish_components,
    publish_genealogy,
)
from holdgraph.ownership.jobs import find_ultimate_holders
from holdgraph.plans.stages import write_table
from holdgraph.session import build_session
from holdgraph.sources.graph_files import TYPED_EDGE, WEIGHTED_EDGE, id_table
from holdgraph.sources.registry import Registry


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str | None,
    save_as: str | None,
) -> DataFrame:
    """Run a named query on a directory of registry tables."""
    query = catalog.get_all_queries()[name]
    if out_dir and "out_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{name} keeps no tables of its own; use --save-as to store its result"
        )
    result = query(spark, data_dir, out_dir) if out_dir else query(spark, data_dir)
    return write_table(result, save_as) if save_as else result


def _run_snapshot(
    spark: SparkSession, vertices: str, edges: str, out_dir: str, weighted: bool
) -> DataFrame:
    """Save graph text files as a Parquet snapshot if none exists, and report its counts."""
    layout = WEIGHTED_EDGE if weighted else TYPED_EDGE
    return load_graph(spark, vertices, edges, out_dir, layout).counts()


def _run_validation(
    spark: SparkSession, data_dir: str, out_dir: str, strict: bool
) -> DataFrame:
    """Parse the archived graph files into typed tables and list their malformed lines."""
    return validate_graph_files(
        Registry(spark, data_dir)["graph_lines"], out_dir, strict
    )


def _run_components(
    spark: SparkSession, data_dir: str, out_dir: str, spreading: Sequence[int]
) -> DataFrame:
    """Publish the connected components formed by the selected relation types."""
    return publish_components(
        Registry(spark, data_dir)["relation_edges"], out_dir, spreading
    )


def _run_genealogy(
    spark: SparkSession, data_dir: str, out_dir: str, parents: Sequence[int]
) -> DataFrame:
    """Apply the five membership rules to the given parents and overwrite only their rows."""
    registry = Registry(spark, data_dir)
    return publish_genealogy(
        registry["relation_edges"],
        registry["relation_vertices"],
        registry["person_addresses"],
        id_table(spark, parents).toDF("parent_id"),
        out_dir,
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdgraph", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)

    def add_command(
        name: str, job: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        """Add a subcommand whose options map to the parameters of ``job``."""
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    def add_id_options(subparser: argparse.ArgumentParser, name: str) -> None:
        id_group = subparser.add_mutually_exclusive_group(required=True)
        id_group.add_argument(f"--{name}", type=int, nargs="+", metavar="ID")
        id_group.add_argument(
            f"--{name}-file", dest=name, metavar="PATH", help="one id per line"
        )

    def add_relations_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--spreading",
            type=int,
            nargs="+",
            default=PROPAGATING_RELATIONS,
            metavar="CODE",
        )

    run_parser = add_command("run", _run_query, "data-dir")
    run_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="QUERY")
    run_parser.add_argument(
        "--out-dir", metavar="PATH", help="where a job keeps its tables and progress"
    )
    run_parser.add_argument(
        "--save-as", metavar="PATH", help="new folder for the result, as Parquet"
    )

    feed_options = ("enterprise-feed", "investment-feed")
    for name, job in {
        "prepare-holder-graph": feed_jobs.prepare_holder_graph,
        "prepare-group-graph": feed_jobs.prepare_group_graph,
    }.items():
        prepare_parser = add_command(name, job, *feed_options, "out-dir")
        prepare_parser.add_argument(
            "--keep-digits", action="store_true", help="do not encode digits"
        )
        prepare_parser.add_argument(
            "--share-seed", type=int, help="draw shares instead of reading them"
        )
    add_command(
        "prepare-exact",
        exact_ids.prepare_exact_graphs,
        *feed_options,
        "dictionary-dir",
        "out-dir",
    )
    append_options = ("enterprise-feed", "edge-dir", "quarantine-dir")
    add_command("append-legal-reps", feed_jobs.append_legal_rep_edges, *append_options)
    add_command(
        "holders-from-feeds", end_to_end.holders_from_feeds, *feed_options, "out-dir"
    )
    add_command(
        "capital-from-feeds", end_to_end.capital_from_feeds, *feed_options, "out-dir"
    )
    add_command(
        "groups-from-feed",
        end_to_end.control_groups_from_feed,
        "investment-feed",
        "out-dir",
    )

    graph_options = ("vertices", "edges", "out-dir")
    snapshot_parser = add_command("snapshot", _run_snapshot, *graph_options)
    snapshot_parser.add_argument(
        "--weighted", action="store_true", help="edges carry shares, not codes"
    )
    add_id_options(
        add_command("holders", find_ultimate_holders, *graph_options), "companies"
    )
    groups_parser = add_command("groups", find_group_members, *graph_options)
    add_id_options(groups_parser, "parents")
    add_relations_option(groups_parser)

    snapshot_options = ("snapshot", "out-dir")
    dual_snapshot_options = ("holder-snapshot", "group-snapshot", "out-dir")
    add_id_options(
        add_command(
            "snapshot-holders", snapshots.holders_in_snapshot, *snapshot_options
        ),
        "companies",
    )
    add_id_options(
        add_command(
            "snapshot-groups", snapshots.members_in_snapshot, *snapshot_options
        ),
        "parents",
    )
    add_id_options(
        add_command("company-groups", snapshots.company_groups, *dual_snapshot_options),
        "companies",
    )

    table_options = ("data-dir", "out-dir")
    validate_parser = add_command(
        "validate-graph-files", _run_validation, *table_options
    )
    validate_parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )
    add_relations_option(add_command("components", _run_components, *table_options))
    genealogy_parser = add_command("genealogy", _run_genealogy, *table_options)
    genealogy_parser.add_argument(
        "--parents", type=int, nargs="+", required=True, metavar="ID"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    if job is not None:
        job(SparkSession.getActiveSession() or build_session(), **options).show(
            truncate=False
        )
        return
    for topic in catalog.TOPICS:
        print(topic)
        for name, query in catalog.get_topic_queries(topic).items():
            print(f"  {name:30}{_get_docstring_summary(query)}")
