"""Build the holder and group graph files using collision-free ids from a key dictionary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.codes import GROUP_CODES, HOLDER_CODES
from holdgraph.feeds import preparation
from holdgraph.feeds.loading import DICTIONARY, build_dictionary_changes
from holdgraph.feeds.quality import layout_checks
from holdgraph.functions.ids import encode_id, legal_rep_key
from holdgraph.operators.graph import lookup_join, elements
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import (
    JobFolder,
    fingerprint,
    materialize,
    materialize_all,
    scratch_scope,
    union_all,
)
from holdgraph.sources.feeds import (
    ENTERPRISE_WIDTH,
    INVESTMENT_WIDTH,
    parse_enterprises,
    parse_investments,
)
from holdgraph.sources.graph_files import TYPED_EDGE, VERTEX, read_graph_file
from holdgraph.sources.screening import (
    valid_rows,
    rejected_lines,
    validate_rows,
    text_only_if_rejected,
    fail_unless,
)
from holdgraph.sources.store import Store
from holdgraph.sources.text import TextSource, append_lines, as_text_files, read_lines

_SEARCH_CONFIGS = {
    "holders": (HOLDER_CODES, preparation.weighted_edges),
    "groups": (GROUP_CODES, preparation.control_edges),
}


def _screened(
    enterprise_lines: DataFrame, investment_lines: DataFrame
) -> list[DataFrame]:
    """Validate both feeds, adding a rejection ``reason``. The id columns still hold string keys."""
    enterprises = validate_rows(
        parse_enterprises(enterprise_lines), **layout_checks(ENTERPRISE_WIDTH)
    )
    investments = validate_rows(
        parse_investments(investment_lines),
        **layout_checks(INVESTMENT_WIDTH),
        no_investor=F.col("investor_key") == "",
        bad_share=fail_unless(F.col("share") > 0),
    )
    common_columns = [
        "line_id",
        "line",
        "reason",
        F.col("company_key").alias("company"),
    ]
    investor = F.col("investor_key").alias("investor")
    tables = (
        enterprises.select(
            *common_columns, legal_rep_key(F.col("company_key")).alias("legal_rep")
        ),
        investments.select(
            *common_columns, investor, "is_person", "share", "share_text"
        ),
    )
    return materialize_all(*map(text_only_if_rejected, tables))


def _map_keys_to_ids(df: DataFrame, dictionary: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        df = skew_join(
            df, dictionary.select(F.col("entity_key").alias(column), "id"), column
        )
        df = df.drop(column).withColumnRenamed("id", column)
    return df


def _count_id_collisions(keys: DataFrame) -> DataFrame:
    """Return one row counting all keys, keys whose 18-digit ids would collide, and shared ids."""
    keys_per_id = keys.groupBy(encode_id(F.col("entity_key"))).count()
    return keys_per_id.selectExpr(
        "coalesce(sum(count), 0) AS n_keys",
        "coalesce(sum(if(count > 1, count, 0)), 0) AS n_colliding_keys",
        "count_if(count > 1) AS n_shared_ids",
    )


def prepare_exact_graphs(
    spark: SparkSession,
    enterprise_feed: TextSource,
    investment_feed: TextSource,
    dictionary_dir: str,
    out_dir: str,
) -> DataFrame:
    """Append the feeds to the holder and group graph files, using collision-free ids.

    New keys are added to the dictionary, which can be shared with the incremental loads.
    Writes ``holders`` and ``groups`` (each with ``vertices`` and ``edges``), ``quarantine`` and
    ``collisions`` to ``out_dir``. Idempotent for the same feed files. Returns the contents of
    the group graph files as (element, entity_key, id, dst_key, dst, code).
    """
    feeds = as_text_files(enterprise_feed), as_text_files(investment_feed)
    store = Store(spark, dictionary_dir)
    run_id = fingerprint(spark, *feeds)
    job = JobFolder(spark, out_dir, store.folder.path)

    def append_graphs() -> DataFrame:
        enterprises, investments = _screened(
            *(read_lines(spark, feed) for feed in feeds)
        )
        quarantine = rejected_lines(enterprise=enterprises, investment=investments)
        valid_by_role = {
            "legal_rep": valid_rows(enterprises),
            "investor": valid_rows(investments),
        }
        key_dfs = (
            df.select(F.explode(F.array("company", role)))
            for role, df in valid_by_role.items()
        )
        keys = materialize(union_all(key_dfs).toDF("entity_key").distinct())
        if not store.has(run_id):
            undated_keys = keys.withColumn(
                "delivered_at", F.lit(None).cast("timestamp")
            )
            store.commit(run_id, build_dictionary_changes(store, undated_keys))

        id_lookup = materialize(store.read(DICTIONARY, matching=keys))
        encoded_dfs = (
            _map_keys_to_ids(df, id_lookup, "company", role)
            for role, df in valid_by_role.items()
        )
        tables = materialize_all(*encoded_dfs)
        writes = [partial(job.table, f"quarantine/run={run_id}", quarantine)]
        for search, (codes, build_investment_edges) in _SEARCH_CONFIGS.items():
            for name, lines in preparation.graph_lines(
                *tables, codes, build_investment_edges
            ).items():
                writes.append(
                    partial(append_lines, lines, f"{out_dir}/{search}/{name}", run_id)
                )
        run_concurrently(spark, *writes)
        return _count_id_collisions(keys)

    with scratch_scope():
        job.result(f"collisions/run={run_id}", append_graphs)

    vertices = read_graph_file(spark, f"{out_dir}/groups/vertices", VERTEX)
    elements_df = elements(
        vertices, read_graph_file(spark, f"{out_dir}/groups/edges", TYPED_EDGE), "code"
    )
    dictionary = store.read(DICTIONARY)
    elements_df = lookup_join(elements_df, dictionary, "id", entity_key="entity_key")
    elements_df = lookup_join(elements_df, dictionary, "dst", dst_key="entity_key")
    return elements_df.select("element", "entity_key", "id", "dst_key", "dst", "code")
