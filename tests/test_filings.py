"""Tests for merging filings into the stored holdings and holders tables."""

import random
from decimal import Decimal

import pytest

from holdgraph.filings import jobs, refresh
from holdgraph.filings.transfers import match_transfers
from holdgraph.ownership.holders import holder_forest, ultimate_holders
from holdgraph.sources.registry import Registry
from holdgraph.sources.store import Store
from tests.support import (
    assert_rows_equal,
    day,
    get_file_mtimes,
    stopping_at,
    table,
    collect_tuples,
)


def filings(spark, *rows):
    """Build filings from (src, dst, share, effective day, received day); a None share is a removal."""
    return table(
        spark,
        "holding_changes",
        [
            (
                change_id,
                src,
                dst,
                "remove" if share is None else "set",
                share,
                *map(day, days),
            )
            for change_id, (src, dst, share, *days) in enumerate(rows)
        ],
    )


def test_merge_ignores_stale_filings_and_resumes_without_data_loss(spark, tmp_path):
    holdings = table(spark, "holding_edges", [(1, 9, 0.1), (2, 9, 0.2), (3, 9, 0.3)])
    on_time_rows = [(1, 9, 0.5, 5, 5), (2, 9, None, 5, 5), (4, 9, 7.0, 5, 5)]
    changes = filings(
        spark, *on_time_rows, (1, 9, 0.4, 2, 50), (2, 9, 0.4, 2, 50), (5, 9, 0.1, 2, 50)
    )
    store = Store(spark, str(tmp_path))
    with stopping_at("commit-00000002"):
        jobs.merge_holdings(holdings, changes, str(tmp_path))
    assert_rows_equal(
        store.read(jobs.HOLDINGS).select("src", "share"),
        [(1, 0.5), (2, None), (3, 0.3)],
    )
    assert_rows_equal(
        jobs.merge_holdings(holdings, changes, str(tmp_path)),
        [(1, 9, 0.5, 0, day(5)), (3, 9, 0.3, None, None), (5, 9, 0.1, 5, day(2))],
    )
    assert_rows_equal(
        store.read(jobs.QUARANTINE).select("change_id", "reason"), [(2, "bad_share")]
    )

    mtimes_before = get_file_mtimes(tmp_path)
    jobs.merge_holdings(holdings, changes, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(FileExistsError):
        jobs.merge_holdings(holdings.where("src > 1"), changes, str(tmp_path))


def test_reverting_to_earlier_filings_restores_holders(spark, tmp_path):
    holdings = table(spark, "holding_edges", [(1, 9, 0.1)])
    vertices = table(spark, "holding_vertices", [(n, 100) for n in (1, 2, 3)])
    store = Store(spark, str(tmp_path))
    for holder in (2, 3, 2):
        changes = filings(spark, (holder, 9, 0.9, 1, 1))
        holder_changes = refresh.refresh_holders(
            holdings, changes, vertices, str(tmp_path)
        )
        assert_rows_equal(holder_changes, [(9, "ok", 1, "ok", holder)])
        assert_rows_equal(store.read(refresh.HOLDERS).select("holder"), [(holder,)])
    history = (
        store.read(refresh.HOLDER_CHANGES)
        .orderBy("refresh")
        .select("old_holder", "new_holder")
    )
    assert collect_tuples(history) == [(1, 2), (2, 3), (3, 2)]
    with pytest.raises(FileExistsError):
        refresh.refresh_holders(holdings.limit(0), changes, vertices, str(tmp_path))


def test_transfers_match_brute_force_reference(spark):
    rng = random.Random(40)
    randrange = rng.randrange
    initial_shares = {
        (src, dst): rng.choice([0.1, 0.3]) for src in range(2) for dst in range(9)
    }
    rows = [
        (randrange(4), rng.choice([0, randrange(9)]), share, randrange(0, 600, 5), 0)
        for share in rng.choices([None, 0.1, 0.2, 0.3, 0.1 + 0.2, 0.123456789], k=600)
    ]
    shares = dict(initial_shares)
    history = []
    expected = []
    for change_id, (src, dst, share, effective_day, _) in sorted(
        enumerate(rows), key=lambda row: row[1][3]
    ):
        delta = Decimal(f"{share or 0:.9f}") - Decimal(
            f"{shares.get((src, dst), 0):.9f}"
        )
        shares[src, dst], remaining = share or 0, abs(delta)
        while remaining and (
            candidates := [
                e
                for e in history
                if e[1] != src
                and e[2] == dst
                and e[3] >= effective_day - 30
                and e[4] * delta < 0
                and e[5]
            ]
        ):
            counterpart = next(
                (e for e in candidates if e[5] == remaining), candidates[0]
            )
            transferred = min(remaining, counterpart[5])
            remaining, counterpart[5] = (
                remaining - transferred,
                counterpart[5] - transferred,
            )
            sale, purchase = (
                (counterpart, (change_id, src))
                if delta > 0
                else ((change_id, src), counterpart)
            )
            transfer_key = sale[0], purchase[0], dst, sale[1], purchase[1]
            expected.append((*transfer_key, float(transferred), day(effective_day)))
        history.append([change_id, src, dst, effective_day, delta, remaining])

    holdings = table(
        spark,
        "holding_edges",
        [(*pair, share) for pair, share in initial_shares.items()],
    )
    changes = filings(spark, *rows)
    assert_rows_equal(match_transfers(holdings, changes.union(changes)), expected)
