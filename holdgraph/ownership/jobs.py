"""Restartable jobs that publish ultimate holders."""

from pyspark.sql import DataFrame, SparkSession

from holdgraph.codes import HOLDER_CODES, CodeBook
from holdgraph.ownership.holders import holder_forest, look_up_holders, ultimate_holders
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.stages import JobFolder, fingerprint
from holdgraph.sources.graph_files import WEIGHTED_EDGE, GraphFiles, Targets
from holdgraph.sources.text import TextSource


def find_ultimate_holders(
    spark: SparkSession,
    vertices: TextSource,
    edges: TextSource,
    companies: Targets,
    out_dir: str,
    codes: CodeBook = HOLDER_CODES,
) -> DataFrame:
    """Run the holder search on graph text files, for one id, a list, or a file of ids.

    Each query adds a run partition to the ``holders`` and ``quarantine`` tables under ``out_dir``
    and returns its holders. Later queries on the same files reuse the traversal checkpoints.
    """
    files = GraphFiles(spark, vertices, edges, WEIGHTED_EDGE, companies)
    *graph_sources, target_source = files.sources
    job, run_id = run_concurrently(
        spark,
        lambda: JobFolder(spark, out_dir, *graph_sources, codes),
        lambda: fingerprint(spark, target_source),
    )

    def compute_holders() -> DataFrame:
        forest = holder_forest(files.edges, files.vertices, codes, job.steps("climb"))
        return look_up_holders(
            files.targets.toDF("company_id"), ultimate_holders(forest)
        )

    holders, _ = run_concurrently(
        spark,
        lambda: job.result(f"holders/run={run_id}", compute_holders),
        lambda: job.table(f"quarantine/run={run_id}", files.quarantine()),
    )
    return holders


def publish_ultimate_holders(
    holdings: DataFrame, vertices: DataFrame, out_dir: str
) -> DataFrame:
    """Write every company's ultimate holder to ``out_dir/holders``, resuming an interrupted run."""
    job = JobFolder(holdings.sparkSession, out_dir, holdings, vertices)
    return job.result(
        "holders",
        lambda: ultimate_holders(
            holder_forest(holdings, vertices, save=job.steps("climb"))
        ),
    )
