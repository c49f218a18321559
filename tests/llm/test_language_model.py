"""Tests for compressed sequences, the trie and the sharded model against naive implementations."""

from bisect import bisect_left
from collections import Counter
from itertools import product
from math import hypot, log, log10
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdgraph.llm import language_model, trigrams
from holdgraph.llm.elias_fano import EliasFano, PackedInts, join_parts
from holdgraph.llm.language_model import TrigramModel
from holdgraph.llm.packets import pack_keys, unpack_keys
from holdgraph.llm.trie import ID_BITS, Trie, encode_level, memory_map_file
from holdgraph.llm.trigrams import (
    STEP,
    Grams,
    Smoothing,
    Vocabulary,
    sum_ngram_counts,
    token_hashes,
    windows,
)
from holdgraph.sources.folders import Folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_text,
    split_words,
)

SMOOTHING = Smoothing(bigram=8, trigram=2)
TRAINING_TEXTS = [
    *(generate_text(seed, 80) for seed in range(40)),
    *["To be or not to be"] * 5,
    *EDGE_CASE_TEXTS,
]
IDS = st.sampled_from(
    [0, 2, 2**21, 2**30, 2**32 - 1, 2**63, 2**64 - 1]
) | st.integers(0, 2**64 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**55), 2**55)))
def test_packed_ints_round_trip(values):
    packed = PackedInts(PackedInts.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**40), min_size=1).map(sorted))
def test_elias_fano_access_and_successor(values):
    sequence = EliasFano(EliasFano.encode(np.array(values)))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [0, 2**50, *values, *(value + 1 for value in values)]
    positions, is_equal = sequence.successor(np.array(targets))
    assert positions.tolist() == [bisect_left(values, value) for value in targets]
    assert is_equal.tolist() == [value in values for value in targets]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**40), min_size=1).map(sorted))
def test_with_next_returns_adjacent_values(values):
    values = np.repeat(values, 5)
    current, following = EliasFano(EliasFano.encode(values)).with_next(
        np.arange(len(values) - 1)
    )
    assert np.array_equal(current, values[:-1]) and np.array_equal(
        following, values[1:]
    )


def test_single_child_lookup_skips_successor_search():
    words = np.arange(100)
    levels = encode_level(words, words), encode_level(words << ID_BITS | 7, words + 1)
    keys = np.array(list(product(words, (6, 7, 8))))
    original_successor = EliasFano.successor
    with patch.object(
        EliasFano, "successor", autospec=True, side_effect=original_successor
    ) as spy:
        _, values = Trie(join_parts(*levels)).path_values(keys)
    assert values.tolist() == [(word + 1) * (child == 7) for word, child in keys]
    assert sum(len(call.args[1]) for call in spy.call_args_list) < len(words)


def test_vocabulary_lookup_skips_search_for_most_frequent_words():
    hashes = token_hashes(pa.array([" ".join(map(str, range(2000)))])).values
    rare, frequent = hashes[:1000], hashes[1000:]
    vocabulary = Vocabulary.of(
        frequent, np.arange(2000, 999, -1), 2_000_000, len(hashes)
    )
    with patch.object(trigrams, "positions_in", wraps=trigrams.positions_in) as spy:
        ids = vocabulary.ids_of(hashes)
    assert ids.tolist() == [*rare, *range(3, 1003), trigrams.END]
    assert np.isin(frequent, spy.call_args.args[1]).mean() < 0.3


def test_memory_mapped_trie_is_compact_and_matches_longest_prefix(tmp_path):
    rng = np.random.default_rng(0)
    ids = rng.zipf(1.3, (3, 200_000)) % 50_000
    keys = np.ascontiguousarray(ids.T)
    assert np.array_equal(unpack_keys(pack_keys(keys)), keys)

    queries = [ids[0], ids[0] << ID_BITS | ids[1]]
    queries.append(np.unique(queries[1], return_inverse=True)[1] << ID_BITS | ids[2])
    levels = [np.unique(query[:150_000]) for query in queries]
    join_parts(*(encode_level(paths, paths % 200 - 99) for paths in levels)).tofile(
        tmp_path / "t"
    )
    assert (tmp_path / "t").stat().st_size < 3.5 * sum(map(len, levels))
    expected = [
        np.isin(query, paths) * (query % 200 - 99)
        for paths, query in zip(levels, queries, strict=True)
    ]
    assert np.array_equal(
        Trie(memory_map_file(tmp_path / "t")).path_values(keys), expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(IDS, IDS, IDS), min_size=1))
def test_ngrams_with_arbitrary_ids_round_trip_and_are_counted(rows):
    keys = np.array(rows * 2, np.uint64).view(np.int64)
    distinct, counts = sum_ngram_counts(
        unpack_keys(pack_keys(keys)), np.ones(len(keys), np.int64)
    )
    actual = zip(
        map(tuple, distinct.view(np.uint64).tolist()), counts.tolist(), strict=True
    )
    assert list(actual) == sorted(Counter(rows * 2).items())


class ReferenceModel:
    """Reference trigram model using the textbook formulas, without shards, tries or rounding."""

    def __init__(self, texts):
        self.words = Counter(token for text in texts for token in self.tokens(text))
        self.mass = self.words.total() + (len(self.words) + 1) / 2
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            for u, v, w in self.windows(text):
                self.grams.update([(u, v, w), (v, w)])
                self.contexts.update([(u, v), v])

    def tokens(self, text) -> list[str]:
        return [*split_words(ascii_lower(text)), " end"]

    def unigram(self, word: str) -> float:
        return (self.words[word] + 0.5) / self.mass

    def windows(self, text):
        words = self.tokens(text)
        return zip(
            [" start", " start", *words], [" start", *words], words, strict=False
        )

    def scores(self, text) -> tuple[float, float]:
        unigram_score = score = sum(
            log10(self.unigram(word)) for word in self.tokens(text)
        )
        a, b = SMOOTHING.bigram, SMOOTHING.trigram
        for u, v, w in self.windows(text):
            unigram = self.unigram(w)
            bigram = (self.grams[v, w] + a * unigram) / (self.contexts[v] + a)
            score += log10(
                (self.grams[u, v, w] + b * bigram) / (self.contexts[u, v] + b) / unigram
            )
        return unigram_score, score

    def left_out_likelihood(self, a: float, b: float) -> float:
        total = 0
        for u, v, w in (ngram for ngram in self.grams if len(ngram) == 3):
            unigram = (self.words[w] - 0.5) / (self.mass - 1)
            count = self.grams[u, v, w]
            bigram = (self.grams[v, w] - 1 + a * unigram) / (self.contexts[v] - 1 + a)
            total += count * log(
                (count - 1 + b * bigram) / (self.contexts[u, v] - 1 + b)
            )
        return total


def assert_scores(spark, model: TrigramModel, ref: ReferenceModel) -> None:
    texts = dict(
        enumerate(
            [
                *TRAINING_TEXTS,
                generate_text("new", 300),
                "be to not or be to",
                "a b " * 50_000,
            ]
        )
    )
    texts[None] = "TO BE or NOT"
    docs = documents(spark, [*texts.items(), (0, texts[0])])
    scored = model.score(docs, lane_tokens=5000).collect()
    assert len(scored) == len(texts) + 1
    assert model.n_tokens == ref.words.total()
    for row in scored:
        tokens, (unigram_score, score) = ref.tokens(texts[row.doc_id]), ref.scores(
            texts[row.doc_id]
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in ref.words for t in tokens),
        )
        assert row.unigram_score == pytest.approx(unigram_score, rel=1e-9)
        # Rounding errors mostly cancel across distinct n-grams but accumulate for repeated ones.
        bigram_counts = Counter(
            window[1:] for window in ref.windows(texts[row.doc_id])
        ).values()
        assert abs(row.score - score) <= STEP * min(
            len(tokens), 2 * hypot(*bigram_counts)
        )


def test_saved_model_scores_from_memory_mapped_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "SHELF_SHARDS", 3)
    TrigramModel.fit(
        documents(spark, enumerate(TRAINING_TEXTS)), str(tmp_path / "model"), SMOOTHING
    )
    assert len(list(tmp_path.glob("model/tries/*.trie"))) > 1
    assert_scores(
        spark,
        TrigramModel.load(spark, str(tmp_path / "model")),
        ReferenceModel(TRAINING_TEXTS),
    )


def test_scores_with_remote_storage_and_small_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(Folder, "is_mounted", lambda folder: False)
    docs = documents(spark, enumerate(TRAINING_TEXTS))
    model = TrigramModel.fit(docs, smoothing=SMOOTHING, max_words=30, shard_tokens=150)
    assert_scores(spark, model, ReferenceModel(TRAINING_TEXTS))


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    phrases = ["quince medlar sloe rowan", "gannet petrel skua fulmar"]
    scrambled = ["quince sloe medlar rowan", "gannet skua petrel fulmar"]
    training_docs = documents(spark, enumerate([*TRAINING_TEXTS, *phrases, phrases[0]]))
    docs = documents(
        spark,
        enumerate([*phrases, *scrambled, *TRAINING_TEXTS, generate_text("new", 300)]),
    )

    def fit_and_score(max_words: int) -> list[float]:
        model = TrigramModel.fit(
            training_docs, smoothing=SMOOTHING, max_words=max_words
        )
        return [row.score for row in sorted(model.score(docs).collect())]

    expected = fit_and_score(2**20)
    seen_twice, seen_once, seen_twice_scrambled, seen_once_scrambled = expected[:4]
    assert seen_twice > seen_twice_scrambled + 5 and seen_once > seen_once_scrambled + 5
    for max_words in (0, 30):
        assert fit_and_score(max_words) == pytest.approx(expected, rel=1e-9)


def test_tuning_selects_weak_smoothing_only_for_predictive_contexts():
    def tune_smoothing(texts) -> Smoothing:
        hashes = token_hashes(pa.array(texts)).values
        words, counts = np.unique(hashes, return_counts=True)
        vocabulary = Vocabulary.of(words, counts, counts.sum(), len(words))
        ngram_counts = sum_ngram_counts(
            windows(vocabulary.ids_of(hashes)), np.ones_like(hashes)
        )
        return Smoothing.tuned(
            Grams.of(*ngram_counts, vocabulary).likelihoods(vocabulary.mass)
        )

    assert (
        tune_smoothing([generate_text(seed, 200) for seed in range(100)]).trigram > 100
    )
    assert (
        tune_smoothing([generate_text(seed % 3, 200) for seed in range(100)]).trigram
        < 10
    )


def test_smoothing_is_tuned_on_full_corpus_counts(spark, tmp_path):
    texts = [*TRAINING_TEXTS, *[generate_text("copied", 80)] * 200]
    ref = ReferenceModel(texts)
    candidates = list(product([4**n for n in range(1, 9)], repeat=2))
    expected = [ref.left_out_likelihood(*strengths) for strengths in candidates]
    path = str(tmp_path / "model")
    model = TrigramModel.fit(documents(spark, enumerate(texts)), path, max_words=100)
    assert model.smoothing == Smoothing(*candidates[np.argmax(expected)])
    assert TrigramModel.load(spark, path).smoothing == model.smoothing
    totals = np.sum([row.likelihoods for row in model.shards.collect()], axis=0)
    assert totals == pytest.approx(expected, rel=1e-9)


def test_empty_input(spark):
    model = TrigramModel.fit(documents(spark, []))
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()
