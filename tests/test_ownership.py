"""Tests for ultimate holders, control and beneficial ownership on hand-computed cases."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdgraph.operators.graph import edge_endpoints
from holdgraph.operators.messages import pass_messages
from holdgraph.ownership import beneficial, holders, jobs, joint_control, voting
from holdgraph.ownership.beneficial import beneficial_owners
from holdgraph.ownership.joint_control import joint_majority_control
from holdgraph.ownership.stakes import share_quantiles, classify_control
from holdgraph.ownership.strongest import strongest_owners
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    track_skew_join_sizes,
    make_random_graphs,
    stopping_at,
    table,
    write_text_file,
    collect_tuples,
)

# Example holding graph: an eight-edge chain from 30 up to 38, plus smaller minority stakes.
# Person 50 and public body 60 hold larger stakes, but the traversal only follows enterprises.
EXAMPLE_EDGES = [
    (31, 30, 0.5),
    (32, 31, 0.5),
    (33, 32, 0.5),
    (34, 33, 0.5),
    (35, 34, 0.5),
    (36, 35, 0.5),
    (37, 36, 0.5),
    (38, 37, 0.5),
    (40, 30, 0.25),
    (40, 33, 0.125),
    (50, 31, 105.0),
    (60, 38, 1.0),
]
EXAMPLE_VERTICES = [*((n, 100) for n in range(30, 41)), (50, 101), (60, 102)]
EXAMPLE_HOLDERS = [(n, "ok", 38, 0.5 ** (38 - n), 38 - n) for n in range(30, 38)]


def example(spark):
    holdings = table(spark, "holding_edges", EXAMPLE_EDGES)
    return holdings, table(spark, "holding_vertices", EXAMPLE_VERTICES)


def test_finds_ultimate_holder_of_one_company_from_text_files(spark, tmp_path):
    vertices = write_text_file(
        tmp_path / "v", [f"{n} {vtype}" for n, vtype in EXAMPLE_VERTICES]
    )
    edges = write_text_file(
        tmp_path / "e",
        ["a b c", *(f"{a} {b} {share}" for a, b, share in EXAMPLE_EDGES)],
    )
    result = jobs.find_ultimate_holders(
        spark, vertices, edges, 30, str(tmp_path / "out")
    )
    assert collect_tuples(result) == [(30, "ok", 38, 1 / 256, 8)]
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows_equal(quarantine.drop("line_id", "run"), [("edges", "a b c", "bad_id")])

    checkpoint_mtimes = get_file_mtimes(tmp_path / "out/progress")
    result = jobs.find_ultimate_holders(
        spark, vertices, edges, [36], str(tmp_path / "out")
    )
    assert collect_tuples(result) == [(36, "ok", 38, 0.25, 2)]
    assert checkpoint_mtimes == get_file_mtimes(tmp_path / "out/progress")


def test_interrupted_run_resumes_from_checkpoints(spark, tmp_path):
    with stopping_at("climb-0002"):
        jobs.publish_ultimate_holders(*example(spark), str(tmp_path))
    checkpoint_mtimes = get_file_mtimes(tmp_path)
    assert any("climb-0001" in str(path) for path in checkpoint_mtimes)
    assert_rows_equal(
        jobs.publish_ultimate_holders(*example(spark), str(tmp_path)), EXAMPLE_HOLDERS
    )
    assert checkpoint_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_message_passing_over_largest_holdings_matches_ultimate_holders(spark):
    holdings = holders.enterprise_holdings(*example(spark))
    edges = holders.largest_holding_links(holdings).toDF("dst", "src", "w")
    value = F.col("value")
    initial_value = F.struct(
        F.lit(0).alias("hops"), F.col("id").alias("top"), F.lit(1.0).alias("share")
    )
    message = value.withField("hops", value.hops + 1).withField(
        "share", value.share * F.col("w")
    )
    vertices = edge_endpoints(edges).distinct().withColumn("value", initial_value)
    converged = pass_messages(vertices, edges, F.max, F.greatest, send=message).where(
        value.hops > 0
    )
    result = converged.select("id", F.lit("ok"), value.top, value.share, value.hops)
    assert_rows_equal(result, EXAMPLE_HOLDERS)


def test_ultimate_holders_edge_cases(spark):
    edges = [
        *[(1, 2, 0.5), (2, 1, 0.5), (2, 3, 0.6), (4, 4, 0.5)],
        *[(8, 9, 0.5), (7, 9, 0.5), (8, 9, 0.3)],
        *[
            (20, 10, 0.9),
            (99, 11, 0.9),
            (0, 12, 0.1),
            (7, 13, float("nan")),
            (7, 13, 0.0),
        ],
    ]
    vertices = table(
        spark, "holding_vertices", [*((n, 100) for n in range(15)), (20, 101)]
    )
    forest = holders.holder_forest(table(spark, "holding_edges", edges), vertices)
    expected = [
        *((n, "cycle", None, None, None) for n in (1, 2, 3, 4)),
        *[(9, "ok", 7, 0.5, 1), (12, "ok", 0, 0.1, 1)],
        *((n, "none", None, None, 0) for n in (10, 11, 13, 555, None)),
    ]
    company_ids = table(spark, "company_id bigint", [row[:1] for row in expected])
    assert_rows_equal(
        holders.look_up_holders(company_ids, holders.ultimate_holders(forest)), expected
    )


def test_tied_largest_holders_all_have_control(spark):
    investments = table(spark, "holding_edges", [(1, 9, 0.5), (2, 9, 0.3), (3, 9, 0.5)])
    assert_rows_equal(
        classify_control(investments).select("src", "rel"),
        [(1, 100), (2, 104), (3, 100)],
    )


def test_joint_control_is_transitive_and_requires_strict_majority(spark):
    stakes = [
        (1, 2, 0.6),
        (1, 3, 0.3),
        (2, 3, 0.3),
        (3, 4, 1.0),
        (4, 5, 0.4),
        (2, 5, 0.2),
    ]
    stakes += [
        (1, 6, 0.1),
        (2, 6, 0.2),
        (5, 6, 0.2),
        (5, 1, 0.3),
        (4, 1, 0.2),
        (2, 1, 0.2),
    ]
    assert_rows_equal(
        joint_majority_control(table(spark, "holding_edges", stakes)),
        [
            (1, 2, 0.6, 0.6),
            (1, 3, 0.6, 0.3),
            (1, 4, 1.0, 0.0),
            (1, 5, 0.6, 0.0),
            (3, 4, 1.0, 1.0),
        ],
    )


def test_nominee_minority_stakes_count_without_fan_out_to_controllers(spark):
    # 5,000 holders each claim a majority of nominee 2, which has 100,000 minority stakes.
    majority_stakes = spark.range(-5000, 0).selectExpr("id", "2L", "0.6D")
    minority_stakes = spark.range(10, 100_010).selectExpr("2L", "id", "0.2D")
    other_stakes = [
        (-1, 10, 0.4),
        (2, 3, 1.0),
        (3, 11, 0.4),
        (4, 12, 0.6),
        (4, 13, 0.4),
    ]
    holdings = (
        table(spark, "holding_edges", other_stakes)
        .union(majority_stakes)
        .union(minority_stakes)
    )
    assert_rows_equal(
        joint_majority_control(holdings).where("company_id >= 10"),
        [(-1, 10, 0.6, 0.4), (2, 11, 0.6, 0.2), (4, 12, 0.6, 0.6)]
        + [(controller, 11, 0.6, 0.0) for controller in range(-5000, 0)],
    )


@pytest.mark.parametrize("n_nominees", [2, 3])
def test_overlapping_nominee_holdings_do_not_cause_join_explosion(
    spark, monkeypatch, n_nominees
):
    # Each nominee has 200 controllers and 20% of 2,000 companies. Only 7 controls every nominee.
    nominees = range(1, n_nominees + 1)
    companies = range(10_000, 12_000)
    majority_stakes = [(-1000 * n - k, n, 0.6) for n in nominees for k in range(200)]
    majority_stakes += [(7, n, 0.6) for n in nominees]
    minority_stakes = [(n, company, 0.2) for n in nominees for company in companies]
    join_sizes = track_skew_join_sizes(monkeypatch, joint_control)
    holdings = table(
        spark,
        "holding_edges",
        [*majority_stakes, *minority_stakes, (-1000, 10_000, 0.35)],
    )
    assert_rows_equal(
        joint_majority_control(holdings),
        [(*stake, 0.6) for stake in majority_stakes]
        + [(-1000, 10_000, 0.55, 0.35)]
        + [(7, company, 0.6, 0.0) for company in companies if n_nominees == 3],
    )
    assert max(join_sizes) <= 2 * len(minority_stakes)


def test_voting_power_matches_exact_banzhaf_index(spark, monkeypatch):
    monkeypatch.setattr(voting, "NAMED_HOLDERS", 200)
    rng = random.Random(14)
    company_votes = [
        [2],
        [3, 3],
        [5, 2, 2],
        [9, 9, 2],
        [4, 2, 1, 1],
        [0, 0],
        [0, 1, 1],
        [7] * 30 + [1],
    ]
    company_votes += [rng.choices(range(1, 40), k=size) for size in (5, 12, 17, 18, 60)]
    company_votes.append([60, 40, *rng.choices([1, 2, 3], k=400)])

    def compute_banzhaf_index(votes: list[int], holder: int) -> float:
        pmf = np.ones(1)
        for weight in votes[:holder] + votes[holder + 1 :]:
            pmf = (np.pad(pmf, (0, weight)) + np.pad(pmf, (weight, 0))) / 2
        return pmf[
            max(sum(votes) // 2 + 1 - votes[holder], 0) : sum(votes) // 2 + 1
        ].sum()

    stakes = [
        (holder, -1 - i, n_votes / 1000 or 1e-12)
        for i, votes in enumerate(company_votes)
        for holder, n_votes in enumerate(votes)
    ]
    result = collect_tuples(
        voting.voting_power(table(spark, "holding_edges", [*stakes, (-1, -1, 0.9)]))
    )
    assert_rows_equal(
        [(holder, company, share) for company, holder, share, _ in result], stakes
    )
    for company, holder, _, estimate in result:
        votes = company_votes[-1 - company]
        assert estimate == pytest.approx(
            compute_banzhaf_index(votes, holder), abs=0.006 * (len(votes) > 17)
        )


def test_strongest_chain_need_not_start_with_largest_stake(spark):
    stakes = [(1, 10, 0.5), (10, 12, 0.6), (2, 11, 1.0), (11, 12, 0.4), (3, 13, 0.4)]
    stakes += [(12, 13, 1.0), (13, 14, 1.0), (14, 13, 1.0), (20, 21, 1.0), (10, 2, 1.0)]
    persons = table(spark, "holding_vertices", [(n, 101) for n in (1, 2, 3)])
    assert_rows_equal(
        strongest_owners(table(spark, "holding_edges", stakes), persons),
        [
            (10, 1, 0.5, 1),
            (11, 2, 1.0, 1),
            (12, 2, 0.4, 2),
            (13, 3, 0.4, 1),
            (14, 3, 0.4, 2),
        ],
    )


def solve_integrated_ownership(direct: np.ndarray) -> np.ndarray:
    """Solve ``total = direct + total @ direct`` by elimination, damped to handle closed cycles."""
    total = direct * (1 - 1e-13)
    for pivot in range(len(total)):
        total += np.outer(total[:, pivot], total[pivot]) / (1 - total[pivot, pivot])
    return total


@pytest.mark.parametrize("hub_links", [2, 2**62])
def test_beneficial_owners_match_linear_system_solution(spark, monkeypatch, hub_links):
    monkeypatch.setattr(beneficial, "_HUB_LINKS", hub_links)
    rng = random.Random(11)
    stakes = {
        (a, b): rng.choice([0.05, 0.25, 0.5, 0.9])
        for a, b in make_random_graphs(11)
        if a != b
    }
    persons = {n for n in range(-12, 480) if n % 4 == 0}
    # Add a cycle with 0.01% outside ownership and a closed cycle with no outside owner.
    stakes |= {(0, 1001): 0.0001, (1002, 1001): 0.9999, (1001, 1002): 1.0}
    stakes |= {(1003, 1005): 1.0, (1005, 1003): 1.0, (1003, 1006): 0.7, (0, 1006): 0.3}

    index = {n: i for i, n in enumerate({vertex for edge in stakes for vertex in edge})}
    direct = np.zeros((len(index), len(index)))
    for (src, dst), share in stakes.items():
        direct[index[src], index[dst]] = 0 if dst in persons else share
    direct /= np.maximum(direct.sum(axis=0), 1)
    total = solve_integrated_ownership(direct)

    edges = table(
        spark, "holding_edges", [(*edge, share) for edge, share in stakes.items()]
    )
    owners = collect_tuples(
        beneficial_owners(
            edges, table(spark, "holding_vertices", [(n, 101) for n in persons])
        )
    )
    for company, person, effective_share, direct_share in owners:
        pos = index[person], index[company]
        assert person in persons and total[pos] >= 0.249
        assert effective_share == pytest.approx(total[pos], abs=0.001)
        assert direct_share == pytest.approx(direct[pos])
    expected_pairs = {
        (c, p)
        for p in persons & set(index)
        for c in index
        if total[index[p], index[c]] > 0.2499999
    }
    assert (1002, 0) in expected_pairs and expected_pairs <= {row[:2] for row in owners}


def test_raises_when_shares_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(beneficial, "_MAX_DOUBLINGS", 2)
    cyclic_edges = table(
        spark, "holding_edges", [(0, 1, 0.01), (2, 1, 0.99), (1, 2, 1.0)]
    )
    with pytest.raises(ArithmeticError, match="do not settle"):
        beneficial_owners(cyclic_edges, table(spark, "holding_vertices", [(0, 101)]))


def test_finds_beneficial_owner_through_many_small_stakes(spark):
    shells = spark.range(10, 50_010)
    edges = shells.selectExpr(
        "stack(2, 1L, id, 1.0D, id, 2L, 0.000006D) AS (src, dst, share)"
    )
    owners = beneficial_owners(edges, table(spark, "holding_vertices", [(1, 101)]))
    assert_rows_equal(owners.where("company_id = 2"), [(2, 1, 0.3, 0.0)])
    assert owners.count() == 50_001


def test_owners_of_widely_held_company_do_not_fan_out_to_subsidiaries(spark):
    # Company 2 has 40,000 corporate holders, each with its own owner, and 40,000 subsidiaries.
    ids = spark.range(100_000, 140_000)
    stakes_expr = "stack(3, -id, id, 1D, id, 2L, 0.0000175D, 2L, 2 * id, 0.9D) AS (src, dst, share)"
    edges = ids.selectExpr(stakes_expr).union(
        table(spark, "holding_edges", [(1, 2, 0.3)])
    )
    vertices = table(spark, "holding_vertices", [(1, 101)]).union(
        ids.selectExpr("-id", "101")
    )
    owners = beneficial_owners(edges, vertices)
    shares = owners.groupBy(
        F.col("person_id") == 1, F.round("effective_share", 3)
    ).count()
    assert_rows_equal(
        shares, [(False, 1.0, 40_000), (True, 0.3, 1), (True, 0.27, 40_000)]
    )


def test_minority_owner_of_nominee_is_resolved_without_fan_out(spark):
    # Nominee 2 has 5,000 owners and holds 50% of 100,000 companies; owner -1 just reaches 25%.
    owners = spark.range(-5000, 0)
    edges = (
        table(spark, "holding_edges", [(-1, 10, 0.24995), (-2, 11, 0.248)])
        .union(owners.selectExpr("id", "2L", "0.0002D"))
        .union(spark.range(10, 100_010).selectExpr("2L", "id", "0.5D"))
    )
    result = beneficial_owners(edges, owners.selectExpr("id", "101 AS vtype"))
    assert_rows_equal(result, [(10, -1, 0.25005, 0.24995)])


def test_small_stakes_summed_over_two_layers_are_recomputed_at_higher_precision(
    spark, monkeypatch
):
    # Company 2 has 500 holders with 100 holders each, all of which are owned by person 1.
    look_through_spy = Mock(wraps=beneficial._look_through)
    monkeypatch.setattr(beneficial, "_look_through", look_through_spy)
    lower_layer = spark.range(1000, 1500).selectExpr(
        "id AS src", "2L AS dst", "0.0002D AS share"
    )
    upper_layer = spark.range(100_000, 150_000).selectExpr(
        "stack(2, id, id div 100, 0.01D, 1L, id, 1D) AS (src, dst, share)"
    )
    downstream = table(
        spark, "holding_edges", [(2, 3, 0.04), (1, 3, 0.247), (3, 4, 0.1)]
    )
    owners = beneficial_owners(
        lower_layer.union(upper_layer).union(downstream),
        table(spark, "holding_vertices", [(1, 101)]),
    )
    assert_rows_equal(owners.where("company_id < 1000"), [(3, 1, 0.251, 0.247)])
    assert look_through_spy.call_count == 2


def test_share_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(12)
    stakes = [(n % 3, n, rng.random() ** 3) for n in range(3000)]
    vertices = table(spark, "holding_vertices", [(0, 100), (1, 101), (1, None)])
    by_type = defaultdict(list)
    for src, _, share in sorted(stakes, key=lambda stake: stake[2]):
        by_type[[100, 101, 110][src]].append(share)
    edges = table(
        spark, "holding_edges", [*stakes, *stakes[:99], (0, 1, 105.0), (None, 1, 0.5)]
    )
    quantiles = collect_tuples(share_quantiles(edges, vertices))
    assert len(quantiles) == 18
    for vtype, pct, n_stakes, share in quantiles:
        min_rank = bisect_left(by_type[vtype], share) + 1
        max_rank = bisect_right(by_type[vtype], share)
        assert (
            n_stakes == 1000
            and min_rank <= max_rank
            and min_rank - 2 <= 10 * pct <= max_rank + 2
        )
