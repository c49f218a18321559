"""Tests for the CRF against brute force, and for toxicity on synthetic texts with insults."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdgraph.llm import fitting
from holdgraph.llm.crf import ChainTagger, Sequences, marginals
from holdgraph.llm.toxicity import ToxicityModel
from holdgraph.plans import lookups
from holdgraph.plans.stages import materialize
from tests.llm.corpora import LABELS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, track_shuffle_bytes, settings, table

INSULTS = ["nitwit", "dolt", "buffoon", "crétin"]
INSULT_SPAN_PATTERN = re.compile("(?:{0})(?: (?:{0}))*".format("|".join(INSULTS)))


def make_document_text(seed: int) -> str:
    words = generate_text(seed, 60).split()
    rng = random.Random(seed)
    for _ in range(3 * (seed % 4 == 0)):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.mark.parametrize("n_tokens", [1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(n_tokens):
    scores, couplings = 3 * np.random.default_rng(n_tokens).normal(size=(2, n_tokens))
    couplings[0::4] = 0
    tags = np.array(list(product([0, 1], repeat=n_tokens)))
    pairs = tags * np.roll(tags, 1, axis=1)
    weights = np.exp(tags @ scores + pairs @ couplings)
    token_marginals, pair_marginals = marginals(scores, couplings)
    assert token_marginals == pytest.approx(weights @ tags / weights.sum())
    is_coupled = couplings != 0
    assert pair_marginals[is_coupled] == pytest.approx(
        (weights @ pairs / weights.sum())[is_coupled]
    )


def test_marginals_are_numerically_stable_on_long_chain_of_extreme_scores():
    scores = np.random.default_rng(0).choice([-500.0, 500.0], 1_000_000)
    token_marginals, _ = marginals(scores, np.append(0, np.full(len(scores) - 1, 5.0)))
    assert np.array_equal(token_marginals.round(3), scores > 0)


def test_tagger_learns_transitions_between_adjacent_tags():
    def make_sequences(token_ids: list[int]) -> Sequences:
        features = np.arange(3, dtype=np.uint64)[:, None]
        return Sequences(
            np.array(token_ids), features, np.arange(len(token_ids)) % 2 == 0
        )

    tagger = ChainTagger.fit(
        make_sequences([0, 2, 1, 2] * 50), np.array([0, 0, 1, 1] * 50, bool)
    )
    assert tagger.tag(make_sequences([1, 2, 0, 2])).round().tolist() == [1, 1, 0, 0]


def assert_detects_insult_spans(spark, model: ToxicityModel) -> None:
    test_texts = {doc_id: make_document_text(doc_id) for doc_id in range(1000, 1100)}
    test_texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text("long", 100_000)])
    ) | {None: make_document_text(4)}
    scored = model.score(
        documents(spark, [*test_texts.items(), (1000, test_texts[1000])])
    ).collect()
    assert len(scored) == len(test_texts) + 1
    for doc_id, score, spans in scored:
        expected_spans = [
            match.span()
            for match in INSULT_SPAN_PATTERN.finditer(test_texts[doc_id] or "")
        ]
        assert list(map(tuple, spans)) == expected_spans
        assert 0 <= score <= 1 and (score >= 0.5) == bool(expected_spans)


def test_learns_spans_from_document_labels_despite_duplicates(spark):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(300)]
    rows += [(doc_id, f"one {make_document_text(0)}") for doc_id in range(400, 600, 4)]
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    docs_df = documents(spark, [*rows, (1, None)])
    assert_detects_insult_spans(
        spark, ToxicityModel.from_labels(docs_df, labels_df, sample_bytes=30_000)
    )


def test_sampling_limits_shuffle_when_labels_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 10)
    rows = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(500)]
    docs_df = materialize(documents(spark, rows))
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in rows]
    )
    shuffle_bytes = track_shuffle_bytes(monkeypatch, spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ToxicityModel.from_labels(docs_df, labels_df, sample_bytes=10_000)
    assert 0 < sum(shuffle_bytes) < sum(len(text) for _, text in rows) / 4


@pytest.mark.parametrize("budget", [3000, 1_000_000])
def test_sampling_before_join_matches_sampling_after_join(spark, either_join, budget):
    texts = [*EDGE_CASE_TEXTS, *(make_document_text(i % 150) for i in range(200))]
    docs_df = documents(spark, [*enumerate(texts), (9, "ba"), (None, "ke")]).select(
        "doc_id", "text"
    )
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(190)]
    labels_df = table(
        spark, LABELS_SCHEMA, [*label_rows, (8, 0), (195, 2), (196, None), (None, 1)]
    )
    joined_df = fitting.with_labels(docs_df, labels_df).drop("doc_id")
    expected = fitting.bounded_sample(joined_df, F.octet_length("text"), budget)
    sample = fitting.sample_labelled_texts(
        docs_df, fitting.get_consistent_labels(labels_df), budget
    )
    assert sample.to_pylist() == expected.to_pylist()
    assert set(sample["label"].to_pylist()) == {0, 1}


def test_learns_from_annotated_spans_and_round_trips_through_save(spark, tmp_path):
    texts = [make_document_text(seed) for seed in range(200)]
    rows = [
        (text, [match.span() for match in INSULT_SPAN_PATTERN.finditer(text)])
        for text in texts
    ]
    rows += [(None, None), ("ba ke", [(None, 1), (4, 2), None])]
    examples_df = table(
        spark, "text string, spans array<struct<start int, end int>>", rows
    )
    model = ToxicityModel.from_spans(examples_df)
    assert_detects_insult_spans(spark, model)

    model.save(spark, f"{tmp_path}/model")
    docs_df = documents(spark, list(enumerate(texts)))
    assert_rows_equal(
        ToxicityModel.load(spark, f"{tmp_path}/model").score(docs_df),
        model.score(docs_df),
    )


def test_predicts_non_toxic_without_training_data(spark):
    model = ToxicityModel.from_labels(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert (
        model.score(documents(spark, [(1, make_document_text(0))])).first().score < 0.5
    )
    assert model.score(documents(spark, [])).isEmpty()
