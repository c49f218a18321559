"""Streaming jobs that monitor filing activity per day and per company."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.filings.changes import REMOVE, SET, usable_changes, with_run
from holdgraph.functions.times import to_micros, micros_between, utc_midnight
from holdgraph.plans.stages import materialize
from holdgraph.sources.store import Store, Table, compute_changeset
from holdgraph.streaming.runner import StreamJob, build_commit_job, without_repeats

DAILY_COUNTS = Table(
    "days",
    "day_start timestamp, n_set bigint, n_removed bigint, n_companies bigint, n_late bigint",
    key=("day_start",),
)
FILINGS = Table(
    "filings",
    "change_id bigint, company_id bigint, src bigint, effective_at timestamp",
    bucket_by="company_id",
)
BURSTS = Table(
    "bursts",
    "company_id bigint, first_at timestamp, last_at timestamp, n_changes bigint, n_holders bigint",
    key=("company_id", "first_at"),
    bucket_by="company_id",
)


def daily_counts(
    changes: DataFrame, out_dir: str, late_threshold: timedelta = timedelta(hours=48)
) -> StreamJob:
    """Maintain exact counts of filings and distinct companies per effective date (UTC).

    Structured Streaming does not support distinct aggregations, so each filing is exploded into
    a filing event and a company event. These are deduplicated per day and then counted.
    """
    event_type = F.col("fact")
    events = F.array(
        F.struct(F.col("kind").alias("fact"), F.col("change_id").alias("about")),
        F.struct(F.lit("company").alias("fact"), F.col("dst").alias("about")),
    )
    is_late = micros_between("effective_at", "received_at") > to_micros(late_threshold)
    counts = (
        usable_changes(changes)
        .withColumns({"day_start": utc_midnight("effective_at"), "late": is_late})
        .select("day_start", "late", F.inline(events))
        .transform(without_repeats, "day_start", "fact", "about")
        .groupBy("day_start")
        .agg(
            F.count_if(event_type == SET).alias("n_set"),
            F.count_if(event_type == REMOVE).alias("n_removed"),
            F.count_if(event_type == "company").alias("n_companies"),
            F.count_if((event_type != "company") & F.col("late")).alias("n_late"),
        )
    )
    store = Store(changes.sparkSession, out_dir)
    return build_commit_job(
        counts, store, lambda batch: {DAILY_COUNTS: batch}, DAILY_COUNTS
    )


def find_bursts(filings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find each company's runs of two or more consecutive filings at most ``max_gap`` apart."""
    bounds = [
        F.min("effective_at").alias("first_at"),
        F.max("effective_at").alias("last_at"),
    ]
    return (
        with_run(filings, max_gap)
        .groupBy("company_id", "run")
        .agg(
            *bounds,
            F.count("*").alias("n_changes"),
            F.count_distinct("src").alias("n_holders")
        )
        .where(F.col("n_changes") > 1)
        .drop("run")
    )


def restructuring_bursts(
    changes: DataFrame, out_dir: str, max_gap: timedelta = timedelta(days=7)
) -> StreamJob:
    """Maintain each company's filing bursts. A late-arriving filing may merge two bursts."""
    store = Store(changes.sparkSession, out_dir)
    filings = usable_changes(changes).select(
        "change_id", F.col("dst").alias("company_id"), "src", "effective_at"
    )

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        companies = batch.select("company_id")
        stored_filings = store.read(FILINGS, matching=companies)
        new_filings = materialize(
            batch.distinct().join(stored_filings, "change_id", "left_anti")
        )
        bursts = find_bursts(new_filings.unionByName(stored_filings), max_gap)
        stored_bursts = store.read(BURSTS, matching=companies)
        return {
            FILINGS: new_filings,
            BURSTS: compute_changeset(BURSTS, stored_bursts, bursts),
        }

    return build_commit_job(filings, store, process_batch, BURSTS)
