"""Tests for set-overlap, edit-distance and interval joins against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from holdgraph import operators
from holdgraph.operators.edit_distance import edit_distance_join
from holdgraph.operators.pairs import repeatedly_shared_items, find_similar_sets
from holdgraph.operators.periods import (
    ALWAYS_END,
    ALWAYS_START,
    Timelines,
    min_value_timeline,
)
from holdgraph.plans.stages import materialize
from tests.support import (
    assert_rows_equal,
    track_skew_join_sizes,
    neighbours,
    make_random_graphs,
    settings,
    table,
)

MEMBERSHIP_SCHEMA = "member bigint, item bigint"
ITEMS_BY_MEMBER = neighbours(
    [*make_random_graphs(5, size=7), *make_random_graphs(6, size=7)]
)
for member in list(ITEMS_BY_MEMBER)[::3]:
    ITEMS_BY_MEMBER[member].add(9999)


@pytest.fixture(scope="module")
def memberships(spark):
    return table(
        spark,
        MEMBERSHIP_SCHEMA,
        [
            (member, item)
            for member in ITEMS_BY_MEMBER
            for item in ITEMS_BY_MEMBER[member]
        ],
    )


def test_repeatedly_shared_items(memberships):
    shared = {
        (a, b): ITEMS_BY_MEMBER[a] & ITEMS_BY_MEMBER[b]
        for a, b in combinations(sorted(ITEMS_BY_MEMBER), 2)
    }
    expected = [
        (*pair, item)
        for pair, items in shared.items()
        if len(items) > 1
        for item in items
    ]
    assert_rows_equal(repeatedly_shared_items(memberships), expected)


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(3, 5), 3), (Fraction(1, 3), 1)]
)
def test_find_similar_sets(memberships, threshold, min_size):
    eligible_members = sorted(
        member for member in ITEMS_BY_MEMBER if len(ITEMS_BY_MEMBER[member]) >= min_size
    )
    counts = {
        (a, b): (
            len(ITEMS_BY_MEMBER[a] & ITEMS_BY_MEMBER[b]),
            len(ITEMS_BY_MEMBER[a] | ITEMS_BY_MEMBER[b]),
        )
        for a, b in combinations(eligible_members, 2)
    }
    expected = [
        (*pair, n, n / union)
        for pair, (n, union) in counts.items()
        if n >= threshold * union
    ]
    assert_rows_equal(find_similar_sets(memberships, threshold, min_size), expected)


def test_hot_keys_on_both_sides_do_not_cause_join_explosion(spark):
    # A self-join on either hot key would produce five billion rows.
    ids = spark.range(1, 100_000)
    skewed_df = ids.selectExpr(
        "stack(4, id, 0L, 0L, -id, id, id, id, -id) AS (member, item)"
    )
    duplicate_set_df = table(spark, MEMBERSHIP_SCHEMA, [(-1, 0), (-1, 5), (-1, -5)])
    df = materialize(skewed_df.union(duplicate_set_df))
    assert_rows_equal(
        repeatedly_shared_items(df), [(-1, 5, item) for item in (0, 5, -5)]
    )
    assert_rows_equal(find_similar_sets(df, Fraction(3, 5), 3), [(-1, 5, 3, 1.0)])


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("crowd", [200, 0])
def test_edit_distance_join_finds_all_pairs_within_two_edits(spark, crowd):
    rng = random.Random(8)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "𠮷"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    targets = {"".join(rng.choices("ab𠮷é", k=rng.randrange(22))) for _ in range(70)}
    probes = {add_typos(text) for text in sorted(targets) * 4}
    distances = [
        (probe, text, edit_distance(probe, text))
        for probe in probes
        for text in targets
    ]
    input_dfs = (table(spark, "text string", zip(texts)) for texts in (probes, targets))
    assert_rows_equal(
        edit_distance_join(*input_dfs, crowd),
        [pair for pair in distances if pair[2] <= 2],
    )


def test_long_common_suffix_does_not_cause_join_explosion(spark):
    # All names share a suffix of two thirds of their length; a cross join has 100 million pairs.
    def make_names(count, prefix=""):
        name_expr = f"concat('{prefix}', left(md5(string(id)), 14), ' international holdings co., ltd.')"
        return materialize(spark.range(count).selectExpr(f"{name_expr} AS name"))

    result = edit_distance_join(make_names(2000, prefix="x"), make_names(50_000))
    assert_rows_equal(result.groupBy("distance").count(), [(1, 2000)])


def test_point_in_time_lookup_returns_min_value(spark):
    rng = random.Random(9)
    periods = [
        (1, ALWAYS_START, 50, 7),
        (1, 300, ALWAYS_END, 9),
        (2, ALWAYS_START, ALWAYS_END, 4),
    ]
    for _ in range(300):
        start = rng.randrange(-100, 400)
        end = start + rng.choice([1, 2, 5, 40])
        periods.append((rng.choice([0, 0, 0, 1, 2, 3]), start, end, rng.randrange(50)))
    lookups = [(key, ts) for key in [0, 1, 2, 3, 4, None] for ts in range(-120, 460)]

    def get_min_value(key, ts):
        return min(
            (v for k, start, end, v in periods if k == key and start <= ts < end),
            default=None,
        )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        timeline = min_value_timeline(
            table(spark, "id int, start long, end long, value int", periods)
        )
    timelines = Timelines(materialize(timeline), periods_per_cell=3)
    result = timelines.look_up(table(spark, "id int, at long", lookups))
    assert_rows_equal(result, [(*lookup, get_min_value(*lookup)) for lookup in lookups])


def test_dense_periods_with_outlier_keep_cell_size_bounded(spark, monkeypatch):
    boundaries = [ALWAYS_START, *range(5000), 10**15, ALWAYS_END]
    periods = [
        (1, start, end, n) for n, (start, end) in enumerate(pairwise(boundaries))
    ]
    timelines = Timelines(
        table(spark, "id int, start long, end long, value int", periods)
    )
    join_sizes = track_skew_join_sizes(monkeypatch, operators.periods)
    lookups = [(1, start) for _, start, _, _ in periods]
    result = timelines.look_up(table(spark, "id int, at long", lookups))
    assert_rows_equal(result, [(*lookup, n) for n, lookup in enumerate(lookups)])
    assert set(join_sizes) == {len(lookups)}
    assert all(
        cells.where("size(entries) > 32").isEmpty() for cells in timelines.levels
    )
