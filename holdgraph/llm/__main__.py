"""Run a named report on a directory of corpus tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from holdgraph.catalog import get_topic_queries
from holdgraph.plans.stages import write_table
from holdgraph.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and show the first rows of its result."""
    reports = get_topic_queries("llm")
    summaries = (
        f"  {name:26}{inspect.getdoc(reports[name]).splitlines()[0]}"
        for name in reports
    )
    parser = argparse.ArgumentParser(
        prog="python -m holdgraph.llm",
        description=__doc__,
        epilog="\n".join(["reports:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=reports, metavar="REPORT")
    parser.add_argument("--data-dir", required=True, metavar="PATH")
    parser.add_argument(
        "--save-as", metavar="PATH", help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    result = reports[args.report](spark, args.data_dir)
    (write_table(result, args.save_as) if args.save_as else result).show()


if __name__ == "__main__":
    main()
