"""Tests for near-duplicate clustering against a brute-force all-pairs Jaccard reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdgraph.llm import near_duplicates
from holdgraph.llm.minhash import MinHash
from holdgraph.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from holdgraph.plans.stages import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    check_passthrough_columns,
    generate_text,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    shortest_distances,
    neighbours,
    count_shuffled_rows,
)


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force(rows, n: int) -> list[tuple]:
    def build_shingles(words):
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    shingle_sets = {
        doc_id: build_shingles(split_words(ascii_lower(text))) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    ]
    adjacency = neighbours(edges, undirected=True)
    component_ids = {
        doc_id: min(shortest_distances(adjacency, doc_id)) for doc_id in shingle_sets
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in component_ids.items()
    ]


def edge_case_corpus() -> list[tuple]:
    numbers = [str(i) for i in range(200)]
    chain = [" ".join(numbers[start : start + 60]) for start in range(0, 100, 5)]
    at_and_below_threshold = [
        " ".join(f"w{n}" for n in range(size)) for size in (103, 83, 66)
    ]
    variants = [generate_text("family", 100)]
    for i in range(120):
        variants.append(apply_random_edits(variants[i // 3], i, 1 + i % 4))
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
    ]
    long_texts = [
        generate_text("long", 40_000),
        apply_random_edits(generate_text("long", 40_000), 0, 200),
    ]
    texts = [
        *chain,
        *at_and_below_threshold,
        *variants,
        *variants[:9],
        *short_texts,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


def test_clusters_match_brute_force_with_small_tiles(spark, monkeypatch, either_join):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 7)
    rows = edge_case_corpus()
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows), MinHash(4)),
        brute_force(rows, 4),
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the member count of each comparison pass: first against leaders, then pairwise."""
    original_compare = near_duplicates._compare
    counts = []

    def compare_spy(members_df, minhash):
        counts.append(members_df.count())
        return original_compare(members_df, minhash)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return counts


def test_large_cluster_is_resolved_by_leader_comparisons(spark, compared):
    rows = [
        (doc_id, apply_random_edits(generate_text("crowd", 300), doc_id, 1))
        for doc_id in range(1000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert_rows_equal(clusters_df.groupBy("component_id").count(), [(0, 1000)])
    assert sum(compared) < 5 * len(rows)


def make_templated_page(page_id, n_unique: int) -> str:
    """Build a page of 200 shared four-word shingles followed by ``n_unique`` page-specific ones."""
    return " ".join(
        [
            *(f"menu{n}" for n in range(203)),
            *(f"{page_id}-{n}" for n in range(n_unique)),
        ]
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, compared):
    pages = [make_templated_page(i, 30 + i % 40) for i in range(600)]
    rows = list(enumerate([*pages, *(f"{text} again" for text in pages[:100])]))
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows), MinHash(4)),
        brute_force(rows, 4),
    )
    leader_pass_count, pairwise_pass_count = compared
    assert leader_pass_count >= len(rows) and pairwise_pass_count < len(rows) / 2


@pytest.mark.parametrize(("n_own", "in_reach"), [(25, [(1,), (2,)]), (26, [])])
def test_unique_shingles_prune_only_pairs_below_threshold(
    spark, either_join, n_own, in_reach
):
    rows = [
        (1, make_templated_page(1, n_own)),
        (2, make_templated_page(2, n_own)),
        (3, make_templated_page(3, 60)),
        (4, "nothing shared"),
    ]
    members_df = documents(spark, rows).selectExpr(
        "0 AS leader",
        "doc_id",
        "text",
        "0 AS text_hash",
        "doc_id AS cluster",
        "doc_id > 1 probes",
    )
    candidates = near_duplicates._prune_candidates(members_df, MinHash(4))
    assert_rows_equal(candidates.rows.select("doc_id"), in_reach)


def test_keeps_one_row_per_cluster(spark, either_join):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (1, text),
        (4, other_text),
        (4, "same id"),
        (None, text),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    duplicates = [
        (2, apply_random_edits(text, 0, 1)),
        (3, text.replace("a", "A")),
        (1, text),
        (8, "SAME id"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*expected, *duplicates, (None, text)])
    )
    assert_rows_equal(check_passthrough_columns(deduplicated_df), expected)


def test_duplicate_row_does_not_trigger_full_shuffle(spark, either_join):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(500)]
    deduplicated_df = drop_near_duplicates(
        materialize(documents(spark, [*rows, rows[0], (500, rows[1][1])]))
    )
    assert_rows_equal(check_passthrough_columns(deduplicated_df), rows)
    assert 0 < count_shuffled_rows(deduplicated_df) < 20


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    minhash = MinHash(shingle_words=1)
    word_lists = [
        [f"{pair}-{n}" for n in range(size)]
        for pair in range(2000)
        for size in (40, 50)
    ]
    texts = list(map(" ".join, word_lists))
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    collisions = np.sum(signatures[0::2] == signatures[1::2], axis=1)
    assert abs(collisions.mean() - 64 * 0.8) < 0.3
    assert abs(collisions.var() - 64 * 0.8 * 0.2) < 1.5
    assert collisions.min() > minhash.min_collisions >= 32
