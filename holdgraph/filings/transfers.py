"""Infer share transfers by matching filed stake decreases with increases in the same company.

Each match affects what later filings can match, so a company's filings are processed in order.
They are streamed, and state holds only those from the last 30 days with an unmatched remainder.
A longer gap expires all state, so the sessions (runs) between gaps can go to different tasks.
Filings with no opposite-sign filing in that window are dropped first so they cannot bridge a gap.
"""

import sys
from bisect import bisect_left, insort
from collections import OrderedDict, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdgraph.filings.changes import FILING_ORDER, share_steps, with_run
from holdgraph.functions.shares import to_billionths
from holdgraph.functions.times import to_micros, micros_between, period_number
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize

_MATCH_COLUMNS = [
    "decrease_id",
    "increase_id",
    "company_id",
    "seller",
    "buyer",
    "amount",
    "at",
]
_MATCHES_PER_BATCH = 10_000


@dataclass
class _Filing:
    at: int
    change_id: int
    src: int
    remainder: int

    @property
    def order(self) -> tuple[int, int]:
        return self.at, self.change_id


class _PendingFilings:
    """Same-sign filings with an unmatched remainder, indexed by age and by remainder."""

    def __init__(self):
        self._by_age: OrderedDict[int, _Filing] = OrderedDict()
        self._by_remainder: dict[int, list[_Filing]] = defaultdict(list)

    def add(self, filing: _Filing) -> None:
        self._by_age[filing.change_id] = filing
        insort(
            self._by_remainder[filing.remainder], filing, key=lambda other: other.order
        )

    def take(self, filing: _Filing, amount: int) -> None:
        bucket = self._by_remainder[filing.remainder]
        del bucket[bisect_left(bucket, filing.order, key=lambda other: other.order)]
        if not bucket:
            del self._by_remainder[filing.remainder]
        filing.remainder -= amount
        if filing.remainder:
            self.add(filing)
        else:
            del self._by_age[filing.change_id]

    def expire(self, cutoff: int) -> None:
        while (
            self._by_age and (oldest := next(iter(self._by_age.values()))).at < cutoff
        ):
            self.take(oldest, oldest.remainder)

    def partner_of(self, filing: _Filing) -> _Filing | None:
        """Return the oldest filing by another holder, preferring those with an equal remainder."""
        candidates = chain(
            self._by_remainder.get(filing.remainder, ()), self._by_age.values()
        )
        return next((other for other in candidates if other.src != filing.src), None)


def _match_filings(rows: Iterable[tuple], within: int) -> Iterator[tuple]:
    sellers = _PendingFilings()
    buyers = _PendingFilings()
    for company_id, _, effective_at, change_id, src, amount in rows:
        filing = _Filing(effective_at, change_id, src, abs(amount))
        same_side, opposite_side = (
            (buyers, sellers) if amount > 0 else (sellers, buyers)
        )
        same_side.expire(effective_at - within)
        opposite_side.expire(effective_at - within)
        while filing.remainder and (counterparty := opposite_side.partner_of(filing)):
            matched_amount = min(filing.remainder, counterparty.remainder)
            opposite_side.take(counterparty, matched_amount)
            filing.remainder -= matched_amount
            seller, buyer = (
                (counterparty, filing) if amount > 0 else (filing, counterparty)
            )
            yield seller.change_id, buyer.change_id, company_id, seller.src, buyer.src, matched_amount, effective_at
        if filing.remainder:
            same_side.add(filing)


def _match_filing_batches(
    within: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    sessions = groupby(rows, key=lambda row: row[:2])
    matches = (
        match for _, session in sessions for match in _match_filings(session, within)
    )
    for chunk in batched(matches, _MATCHES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), _MATCH_COLUMNS)


def _filter_match_candidates(deltas: DataFrame, within: timedelta) -> DataFrame:
    """Keep filings whose company has an opposite-sign filing at most ``within`` before or after.

    With time bucketed into periods of that length, it is enough to check any filing in the same
    period, the last one before it and the first one after it. The window therefore sorts only
    periods, never a company's individual filings.
    """
    bucketed = deltas.withColumn("period", period_number("effective_at", within))
    is_increase = F.col("amount") > 0
    window = Window.partitionBy("company_id").orderBy("period")

    def time_bounds(condition: Column) -> Column:
        ts = F.when(condition, F.col("effective_at"))
        return F.struct(F.min(ts).alias("first_at"), F.max(ts).alias("last_at"))

    def candidate_timestamps(col_name: str) -> Column:
        first = F.col(col_name)["first_at"]
        last = F.col(col_name)["last_at"]
        return F.array(
            F.lag(last).over(window), first, F.lead(first).over(window)
        ).alias(col_name)

    periods = (
        bucketed.groupBy("company_id", "period")
        .agg(
            time_bounds(is_increase).alias("increases"),
            time_bounds(~is_increase).alias("decreases"),
        )
        .select(
            "company_id",
            "period",
            candidate_timestamps("increases"),
            candidate_timestamps("decreases"),
        )
    )
    within_micros = to_micros(within)
    opposite_timestamps = F.when(is_increase, F.col("decreases")).otherwise(
        F.col("increases")
    )
    has_candidate = F.exists(
        opposite_timestamps,
        lambda ts: F.abs(micros_between(ts, "effective_at")) <= within_micros,
    )
    return (
        skew_join(bucketed, periods, ["company_id", "period"])
        .where(has_candidate)
        .select(deltas.columns)
    )


def match_transfers(
    holdings: DataFrame, changes: DataFrame, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return (decrease_id, increase_id, company_id, seller, buyer, share, completed_at) per match.

    Each filing is matched against earlier opposite-sign filings by other holders, effective at
    most ``within`` before it. Matching is FIFO, with priority for filings with an equal remainder.
    """
    amount = to_billionths(F.col("new_share")) - to_billionths(F.col("old_share"))
    share_changes = share_steps(holdings, changes).withColumnRenamed(
        "dst", "company_id"
    )
    deltas = materialize(
        share_changes.withColumn("amount", amount).where("amount != 0")
    )
    return (
        with_run(materialize(_filter_match_candidates(deltas, within)), within)
        .repartition("company_id", "run")
        .sortWithinPartitions("company_id", "run", *FILING_ORDER)
        .select(
            "company_id",
            "run",
            F.unix_micros("effective_at"),
            "change_id",
            "src",
            "amount",
        )
        .mapInArrow(
            partial(_match_filing_batches, to_micros(within)),
            ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS),
        )
        .withColumns(
            {"share": F.col("amount") / 1e9, "completed_at": F.timestamp_micros("at")}
        )
        .drop("amount", "at")
    )


# Pickle this module by value: matching runs on executors that may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
