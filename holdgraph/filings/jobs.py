"""Jobs that keep the stored holdings in sync with the filings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.filings.changes import (
    PAIR,
    apply_changes,
    existing,
    holding_history,
    screen_changes,
    usable_changes,
)
from holdgraph.functions.times import to_micros, period_number
from holdgraph.ownership.stakes import stakes
from holdgraph.plans.stages import JobFolder, content_hash
from holdgraph.sources.registry import SCHEMAS
from holdgraph.sources.screening import rejected
from holdgraph.sources.store import Store, Table

HOLDINGS = Table(
    "holdings",
    "src bigint, dst bigint, share double, effective_at timestamp, change_id bigint",
    key=("src", "dst"),
    bucket_by="dst",
)
QUARANTINE = Table(
    "quarantine", f"{SCHEMAS['holding_changes']}, reason string", key=("change_id",)
)


def build_initial_holdings(holdings: DataFrame) -> dict[Table, DataFrame]:
    """Build the store's initial snapshot from the stakes that predate all filings."""
    null_filing_columns = {"effective_at": F.lit(None), "change_id": F.lit(None)}
    return {HOLDINGS: stakes(holdings).withColumns(null_filing_columns)}


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the rejected changes for ``QUARANTINE``, deduplicated by ``change_id``."""
    return rejected(screen_changes(changes)).dropDuplicates(["change_id"])


def merge_holdings(
    holdings: DataFrame,
    changes: DataFrame,
    out_dir: str,
    interval: timedelta = timedelta(days=30),
) -> DataFrame:
    """Merge filings into the stored holdings and return the current holdings.

    Filings received within one ``interval`` are committed as a batch, which is skipped if an
    identical batch was already merged. Each (src, dst) pair keeps its latest filing, so
    late-arriving and duplicate filings are safe. Fails if the store was initialized from
    different ``holdings``.
    """
    store = Store(holdings.sparkSession, out_dir)
    store.open(lambda: build_initial_holdings(holdings), holdings)
    periods = changes.groupBy(period_number("received_at", interval)).agg(
        content_hash(changes.columns)
    )
    for period, batch_hash in sorted(periods.collect()):
        if not store.has(commit_name := f"{period}-{batch_hash}"):
            start, end = (
                F.timestamp_micros(F.lit(n * to_micros(interval)))
                for n in (period, period + 1)
            )
            batch = changes.where(
                (F.col("received_at") >= start) & (F.col("received_at") < end)
            )
            stored = store.read(HOLDINGS, matching=usable_changes(batch).select(PAIR))
            merged = apply_changes(stored, batch)
            store.commit(
                commit_name, {HOLDINGS: merged, QUARANTINE: get_invalid_changes(batch)}
            )
    return existing(store.read(HOLDINGS)).select(
        *PAIR,
        "share",
        F.col("change_id").alias("last_change_id"),
        F.col("effective_at").alias("changed_at"),
    )


def publish_history(holdings: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Write the validity periods of every holding to ``out_dir/history``."""
    job = JobFolder(holdings.sparkSession, out_dir, holdings, changes)
    return job.result("history", lambda: holding_history(holdings, changes))
