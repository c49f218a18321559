"""Streaming jobs that answer ultimate holder requests and flag stale answers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.filings.changes import usable_changes
from holdgraph.functions.times import to_micros, micros_between, period_number
from holdgraph.ownership.holders import look_up_holders
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize
from holdgraph.sources.registry import SCHEMAS
from holdgraph.sources.store import Store, Table
from holdgraph.streaming.runner import StreamJob, build_append_job, build_commit_job

REQUESTS = Table("requests", SCHEMAS["holder_requests"], bucket_by="company_id")
FILINGS = Table(
    "filings",
    "change_id bigint, company_id bigint, effective_at timestamp, received_at timestamp",
    bucket_by="company_id",
)
NOTICES = Table(
    "notices",
    "request_id bigint, change_id bigint, company_id bigint, backdated boolean",
)


def holder_lookups(
    requests: DataFrame, holder_table: DataFrame, out_dir: str
) -> StreamJob:
    """Append an answer for each request, from the published table of ultimate holders."""
    answers = look_up_holders(requests.select("request_id", "company_id"), holder_table)
    return build_append_job(out_dir, answers=answers)


def notices(requests: DataFrame, filings: DataFrame, within: timedelta) -> DataFrame:
    """Join each request to its company's filings received up to ``within`` after it.

    The join key includes a time bucket, so a hot company is not joined across its full history.
    """
    period = period_number("requested_at", within)
    delay = micros_between("requested_at", "received_at")
    return (
        skew_join(
            requests.withColumn("period", F.explode(F.array(period, period + 1))),
            filings.withColumn("period", period_number("received_at", within)),
            ["company_id", "period"],
        )
        .where((delay > 0) & (delay <= to_micros(within)))
        .select(
            "request_id",
            "change_id",
            "company_id",
            (F.col("effective_at") <= F.col("requested_at")).alias("backdated"),
        )
    )


def stale_lookups(
    requests: DataFrame,
    changes: DataFrame,
    out_dir: str,
    within: timedelta = timedelta(days=30),
) -> StreamJob:
    """Append a notice whenever a company files a change soon after it was looked up.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict state, and
    would process each company in a single task. Both sides are persisted as tables instead, and
    each batch is joined to the stored rows for its companies, with adaptive query execution.
    """
    store = Store(requests.sparkSession, out_dir)
    filings = usable_changes(changes).select(
        "change_id", F.col("dst").alias("company_id"), "effective_at", "received_at"
    )

    def compute_updates(batch: DataFrame) -> dict[Table, DataFrame]:
        company_ids = batch.select("company_id")
        old_requests = store.read(REQUESTS, matching=company_ids)
        old_filings = store.read(FILINGS, matching=company_ids)
        new_requests = batch.select(old_requests.columns).dropna()
        batch_filings = batch.select(old_filings.columns).dropna().distinct()
        new_filings = materialize(
            batch_filings.join(old_filings, "change_id", "left_anti")
        )
        new_notices = notices(
            new_requests, old_filings.union(new_filings), within
        ).union(notices(old_requests, new_filings, within))
        return {NOTICES: new_notices, REQUESTS: new_requests, FILINGS: new_filings}

    combined_stream = requests.unionByName(filings, allowMissingColumns=True)
    return build_commit_job(combined_stream, store, compute_updates, NOTICES)
