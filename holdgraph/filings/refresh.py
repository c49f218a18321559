"""Incrementally update the stored ultimate holders from filings.

Only trees in which a largest holder changed are read and recomputed, and only changed rows are
written. To support this, each row is stored twice: bucketed by company and bucketed by tree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.filings.changes import apply_changes
from holdgraph.operators.forest import Forest
from holdgraph.ownership.holders import (
    CYCLE,
    NONE,
    enterprise_holdings,
    largest_holding_links,
    ultimate_holders,
)
from holdgraph.ownership.stakes import stakes
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import fingerprint, materialize, scratch_scope
from holdgraph.sources.store import DELETED, Store, Table, compute_changeset

_HOLDER_SCHEMA = (
    "company_id bigint, status string, holder bigint, cum_share double, hops int,"
    " direct_holder bigint, direct_share double"
)
HOLDERS = Table("holders", _HOLDER_SCHEMA, key=("company_id",), bucket_by="company_id")
TREES = Table(
    "trees",
    f"{_HOLDER_SCHEMA}, tree string",
    key=("tree", "company_id"),
    bucket_by="tree",
)
INITIAL_HOLDERS = Table(
    "opening_holders", "company_id bigint, status string, holder bigint"
)
HOLDER_CHANGES = Table(
    "handovers",
    "refresh int, company_id bigint, old_status string, old_holder bigint,"
    " new_status string, new_holder bigint",
)

LINK_COLUMNS = ["company_id", "direct_holder", "direct_share"]


def select_best_links(stakes_df: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return each company's largest enterprise holder in ``stakes_df`` as ``LINK_COLUMNS``."""
    return largest_holding_links(enterprise_holdings(stakes_df, vertices)).toDF(
        *LINK_COLUMNS
    )


def _tree_key() -> Column:
    """Key each tree by its root id. All companies with cycle status share a single key."""
    root_id = F.coalesce("holder", "company_id").cast("string")
    return F.when(F.col("status") == CYCLE, CYCLE).otherwise(root_id).alias("tree")


def _resolve_holders(links: DataFrame) -> DataFrame:
    """Compute ``HOLDERS`` rows using only the given links."""
    forest = Forest(links.toDF("id", "up", "weight"))
    return materialize(
        ultimate_holders(forest).join(forest.links.toDF(*LINK_COLUMNS), "company_id")
    )


def _diff_holders(old: DataFrame, new: DataFrame) -> DataFrame:
    before, after = (
        df.select("company_id", "status", "holder").toDF(
            "company_id", f"{prefix}_status", f"{prefix}_holder"
        )
        for prefix, df in {"old": old, "new": new}.items()
    )
    return (
        before.join(after, "company_id", "full")
        .fillna(NONE, ["old_status", "new_status"])
        .where(
            F.struct("old_status", "old_holder") != F.struct("new_status", "new_holder")
        )
    )


def opening_holders(holdings: DataFrame, vertices: DataFrame) -> dict[Table, DataFrame]:
    """Build a store's initial tables: the ultimate holders before any filing is applied."""
    holders = _resolve_holders(select_best_links(stakes(holdings), vertices))
    return {HOLDERS: holders, TREES: holders.select("*", _tree_key())}


def recompute_holders(
    store: Store, old_links: DataFrame, new_links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stale stored rows and their replacements when ``new_links`` replace ``old_links``."""
    link_changes = materialize(
        compute_changeset(HOLDERS, old_links.select(LINK_COLUMNS), new_links)
    )
    changed_ids = link_changes.select("company_id")
    affected_trees = changed_ids.join(
        store.read(HOLDERS, matching=changed_ids), "company_id", "left"
    ).select(_tree_key())
    stale = materialize(store.read(TREES, matching=affected_trees).drop("tree"))
    unchanged_links = stale.select(LINK_COLUMNS).join(
        changed_ids, "company_id", "left_anti"
    )
    resolved = _resolve_holders(
        unchanged_links.union(link_changes.where(~F.col(DELETED)).select(LINK_COLUMNS))
    )

    # A chain that leaves the affected trees reuses the stored result of the company it reaches.
    stored_holders = store.read(
        HOLDERS, matching=resolved.select(F.col("holder").alias("company_id"))
    )
    unaffected = stored_holders.join(stale, "company_id", "left_anti").selectExpr(
        "company_id AS holder", "struct(status, holder, cum_share, hops) AS rest"
    )
    recomputed = skew_join(resolved, unaffected, "holder", "left").selectExpr(
        "company_id",
        "coalesce(rest.status, status) AS status",
        "if(rest IS NULL, holder, rest.holder) AS holder",
        "if(rest IS NULL, cum_share, cum_share * rest.cum_share) AS cum_share",
        "if(rest IS NULL, hops, hops + rest.hops) AS hops",
        *LINK_COLUMNS[1:],
    )
    return stale, materialize(recomputed)


def build_holder_updates(
    stale: DataFrame, recomputed: DataFrame
) -> dict[Table, DataFrame]:
    """Build the changesets that persist the result of :func:`recompute_holders`."""
    by_tree = (df.select("*", _tree_key()) for df in (stale, recomputed))
    return {
        HOLDERS: compute_changeset(HOLDERS, stale, recomputed),
        TREES: compute_changeset(TREES, *by_tree),
    }


def refresh_holders(
    holdings: DataFrame, changes: DataFrame, vertices: DataFrame, out_dir: str
) -> DataFrame:
    """Apply ``changes`` to the stored ultimate holders and return the diff from the initial state.

    A new store is initialized from ``holdings`` and ``vertices`` and rejects different ones on
    later runs. Each refresh logs its own changes in ``handovers`` under an increasing number.
    """
    store = Store(holdings.sparkSession, out_dir)

    def build_initial_tables() -> dict[Table, DataFrame]:
        tables = opening_holders(holdings, vertices)
        return {**tables, INITIAL_HOLDERS: tables[HOLDERS]}

    store.open(build_initial_tables, holdings, vertices)
    batch_id = fingerprint(store.spark, changes)
    if store.latest() != batch_id:
        with scratch_scope():
            links = select_best_links(
                apply_changes(stakes(holdings), changes), vertices
            )
            stale, recomputed = recompute_holders(store, store.read(HOLDERS), links)
            holder_changes = _diff_holders(stale, recomputed).withColumn(
                "refresh", F.lit(len(store.batches()))
            )
            store.commit(
                batch_id,
                {
                    **build_holder_updates(stale, recomputed),
                    HOLDER_CHANGES: holder_changes,
                },
            )
    return _diff_holders(store.read(INITIAL_HOLDERS), store.read(HOLDERS))
