"""Tests for the quality rule cascade and pairwise ranker on clean and corrupted synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from holdgraph.llm.measures import Measures
from holdgraph.llm.quality_ranker import QualityRanker, fit_bradley_terry
from holdgraph.llm.quality_rules import (
    RULES,
    Cascade,
    Rule,
    RuleProfile,
    order_rules_by_efficiency,
    find_rejection_reasons,
)
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    check_passthrough_columns,
    generate_text,
)
from tests.support import assert_rows_equal, table

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "!! "),
    lambda text: f"{text[:60]} " * 8,
    lambda text: " ".join(str(i * len(text)) for i in range(60)),
]
GOOD_DOCS = [(doc_id, generate_text(doc_id, 40 + doc_id)) for doc_id in range(150)]
JUNK_DOCS = [
    (200 + n, CORRUPTIONS[n % 5](generate_text(200 + n, 40 + n))) for n in range(50)
]


def test_filter_result_is_independent_of_rule_order(spark):
    valid_rows = [
        *GOOD_DOCS,
        GOOD_DOCS[0],
        (None, generate_text("nameless", 50)),
        (-9, generate_text("long", 100_000)),
    ]
    docs_df = documents(
        spark, [*valid_rows, *JUNK_DOCS, JUNK_DOCS[0], *enumerate(EDGE_CASE_TEXTS, 300)]
    )
    for cascade in (Cascade.tuned(docs_df, sample_size=100), Cascade(RULES[::-1])):
        assert_rows_equal(check_passthrough_columns(cascade.keep(docs_df)), valid_rows)


def test_report_includes_failed_rule_and_metrics_for_rejected_texts(spark):
    rows = [
        (1, None),
        (2, "# a\n# a"),
        (3, "a b c d e " * 2),
        (4, "a b c d e f g h i j"),
    ]
    assert_rows_equal(
        Cascade(RULES).report(documents(spark, rows), ["n_words", "n_dup_lines"]),
        [
            (1, 0, 0, "too_short", False),
            (2, 4, 1, "too_short", False),
            (3, 10, 0, "repeated_phrases", False),
            (4, 10, 0, None, True),
        ],
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rule_stats = {
        "slow": (10, [1, 1, 1, 1, 1]),
        "same_as_best": (1.1, [1, 1, 1, 0, 0]),
        "best": (1, [1, 1, 1, 0, 0]),
        "narrow": (1, [0, 0, 0, 1, 0]),
        "tied_with_narrow": (1, [0, 0, 0, 1, 0]),
    }
    profiles = {
        Rule(name, None): RuleProfile(seconds, np.array(rejected, bool))
        for name, (seconds, rejected) in rule_stats.items()
    }
    order = [rule.name for rule in order_rules_by_efficiency(profiles)]
    assert order == ["best", "narrow", "slow", "tied_with_narrow", "same_as_best"]


def test_tuning_puts_only_rejecting_rule_first(spark):
    docs_df = documents(spark, GOOD_DOCS + JUNK_DOCS[0::5])
    assert Cascade.tuned(docs_df).rules[0].name == "shouting"


def test_rules_skip_rows_rejected_by_earlier_rules():
    input_sizes = []

    def make_min_words_rule(min_words: int) -> Rule:
        return Rule(
            str(min_words),
            lambda batch: input_sizes.append(len(batch.n_words))
            or batch.n_words < min_words,
        )

    measures = Measures(pa.array(["a b c", "a", "a b", ""]))
    reasons = find_rejection_reasons(
        measures, 4, [make_min_words_rule(n) for n in (2, 3, 9, 10)]
    )
    assert (reasons.tolist(), input_sizes) == (["9", "2", "3", "2"], [4, 2, 1])


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.logistic(size=20_000) < (left - right) @ true_weights)[:, None]
    fitted_weights = fit_bradley_terry(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


@pytest.fixture(scope="module")
def ranker(spark):
    edge_case_rows = [
        GOOD_DOCS[0],
        (None, GOOD_DOCS[0][1]),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    return QualityRanker(documents(spark, GOOD_DOCS + JUNK_DOCS + edge_case_rows))


def test_ranker_generalizes_to_unlabelled_documents(spark, ranker):
    train_labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in (GOOD_DOCS + JUNK_DOCS)[::2]
    ]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*train_labels, train_labels[0], (1, None), (3, 7), (5, 0), (5, 1), (None, 0)],
    )
    weights = ranker.learn_labels(labels_df, max_examples=60)
    scored = ranker.score(
        weights, ranker.best_quantile(weights, labels_df), passing=0.3
    ).collect()
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in scored)
    assert all(
        row.kept == (row.doc_id < 200) for row in scored if row.doc_id in range(300)
    )
    assert len({row.score for row in scored if row.doc_id in (0, None)}) == 1


def test_ranker_learns_from_preferences_and_filters_by_quantile(spark, ranker):
    pairs = [
        (good_id, junk_id)
        for (good_id, _), (junk_id, _) in zip(GOOD_DOCS, JUNK_DOCS[:25], strict=False)
    ]
    weights = ranker.learn_preferences(
        table(spark, "winner bigint, loser bigint", pairs)
    )
    rejected_rows = ranker.score(weights, 0.5).where("NOT kept").collect()
    assert 94 <= len(rejected_rows) <= 104
    assert {doc_id for doc_id, _ in JUNK_DOCS} <= {row.doc_id for row in rejected_rows}
    assert [
        ranker.score(weights, quantile).where("kept").count() for quantile in (0, 1)
    ] == [208, 0]


def test_empty_labels_and_empty_input(spark, ranker):
    empty_labels_df = table(spark, LABELS_SCHEMA, [])
    empty_docs_df = documents(spark, [])
    weights = ranker.learn_labels(empty_labels_df)
    scored_df = ranker.score(weights, ranker.best_quantile(weights, empty_labels_df))
    assert scored_df.where("NOT kept").isEmpty()
    assert QualityRanker(empty_docs_df).score(weights, 0.5).isEmpty()
    assert Cascade.tuned(empty_docs_df) == Cascade(RULES)
    assert Cascade(RULES).report(empty_docs_df).isEmpty()
