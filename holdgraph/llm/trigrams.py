"""Numerical routines for the trigram model: word ids, n-gram counts and smoothing.

The model uses hierarchical Dirichlet priors (MacKay and Peto, 1995), with counts ``c``:

    P(w | v)    = (c(v w)   + a P(w))     / (c(v)   + a)
    P(w | u, v) = (c(u v w) + b P(w | v)) / (c(u v) + b)

The last denominator does not depend on ``w``, so it is applied one token earlier, at ``v``. A
token's contribution to its text's log probability then depends only on counts of n-grams ending in
its last two words. The trie is sharded by that bigram, and the per-shard results are summed.

Frequent words have small ids; all other words use their hash as the id. Each shard assigns local
ids to its rare words, so every word keeps its own n-grams.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdgraph.llm.arrays import HASH_MULTIPLIER, Ragged, mix64, positions_in, runs
from holdgraph.llm.elias_fano import PackedInts, join_parts, split_parts
from holdgraph.llm.texts import Texts
from holdgraph.llm.trie import ID_BITS, Trie, encode_level

START, END, UNKNOWN = range(3)
END_HASH = 0
# Shards quantise log10 probabilities to multiples of this step, so sums are order-independent.
STEP = 1 / 32
_STRENGTHS = 4.0 ** np.arange(1, 9)
# Ids at or above this value are replaced by their rank for sorting, so two ids fit in one int64.
_FIRST_WIDE = 2**30


def token_hashes(strings: pa.Array) -> Ragged:
    """Hash each text's ASCII-lowercased words and append an end-of-text marker."""
    texts = Texts(pc.ascii_lower(strings))
    hashes = np.insert(
        texts.word_hashes.view(np.int64), texts.word_offsets[1:], END_HASH
    )
    return Ragged(hashes, texts.word_offsets + np.arange(len(texts) + 1))


def windows(ids: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each token as (w, v, u). ``ids`` must cover whole texts."""
    prev_ids = np.roll(ids, 1)
    prev_ids[prev_ids == END] = START
    prev2_ids = np.where(prev_ids == START, START, np.roll(prev_ids, 1))
    return np.stack([ids, prev_ids, prev2_ids], axis=1)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    last, prev, _ = keys.view(np.uint64).T
    return ((mix64(last * HASH_MULTIPLIER + prev) >> 32) * n_shards >> 32).view(
        np.int64
    )


def sum_ngram_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams, sorted by unsigned id, and the total count of each."""

    def compact_ids(ids: np.ndarray) -> np.ndarray:
        ids = ids.astype(np.uint64)
        wide_indices = np.flatnonzero(ids >= _FIRST_WIDE)
        ids[wide_indices] = (
            _FIRST_WIDE + np.unique(ids[wide_indices], return_inverse=True)[1]
        )
        return ids.view(np.int64)

    paths = compact_ids(keys[:, 0]) << ID_BITS | compact_ids(keys[:, 1])
    order = np.argsort(paths)
    _, lengths = runs(paths[order])
    paths = (
        np.repeat(np.arange(len(lengths)), lengths) << ID_BITS
        | compact_ids(keys[:, 2])[order]
    )
    secondary_order = np.argsort(paths)
    order, (starts, _) = order[secondary_order], runs(paths[secondary_order])
    return keys.take(order[starts], axis=0), np.add.reduceat(counts[order], starts)


@dataclass(frozen=True)
class Vocabulary:
    """Maps the sorted ``hashes`` of frequent words to small ``ids``; all other words are rare.

    Ids are assigned by descending ``counts``, so common words get the smallest. ``mass`` is the
    smoothed token total: the number of training tokens, plus 0.5 per distinct token and 0.5 for
    the unknown token. ``guesses`` is a lookup table from the low bits of a hash to the index of
    the most frequent word with those bits. Only tokens that miss in this table need a search.
    """

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    n_tokens: int
    mass: float
    guesses: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, n_tokens: int, n_distinct: int):
        ranked = np.lexsort([hashes, -counts, hashes != END_HASH])
        counts_by_id = np.concatenate(
            [[0, counts[ranked[:1]].sum(), 0], counts[ranked[1:]]]
        )
        counts_by_id[START] = counts_by_id[END]
        ids = np.append(END, np.arange(UNKNOWN + 1, len(counts_by_id)))[: len(ranked)]
        hash_order = np.argsort(hashes[ranked])
        mass = n_tokens + (n_distinct + 1) / 2
        lookup = np.zeros(2 << len(hashes).bit_length(), np.int32)
        buckets, top_ranks = np.unique(
            hashes[ranked] & len(lookup) - 1, return_index=True
        )
        lookup[buckets] = np.argsort(hash_order)[top_ranks]
        hashes = hashes[ranked][hash_order]
        ids = ids[hash_order].astype(np.int32)
        return cls(hashes, ids, counts_by_id, n_tokens, mass, lookup)

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return hashes.copy()
        candidates = self.guesses.take(hashes & len(self.guesses) - 1).astype(np.int64)
        ids = self.ids.take(candidates).astype(np.int64)
        misses = np.flatnonzero(self.hashes.take(candidates) != hashes)
        missed_hashes, codes = np.unique(hashes[misses], return_inverse=True)
        positions = positions_in(self.hashes, missed_hashes)
        ids[misses] = np.where(positions < 0, missed_hashes, self.ids[positions])[codes]
        return ids

    def is_rare(self, ids: np.ndarray) -> np.ndarray:
        return ids.view(np.uint64) >= len(self.counts)

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id, or 0 for rare words."""
        return self.counts[np.where(self.is_rare(ids), UNKNOWN, ids)]


@dataclass(frozen=True)
class Grams:
    """A shard's sorted trigrams, with local ids for ``rare_words`` following the frequent ids."""

    keys: np.ndarray
    counts: np.ndarray
    rare_words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        counts: np.ndarray,
        vocabulary: Vocabulary,
        repeated: Iterable[tuple[np.ndarray, np.ndarray]] = (),
    ) -> "Grams":
        """Build from the output of :func:`sum_ngram_counts`, remapping rare word ids in place.

        ``repeated`` holds the hashes and corpus counts of rare words that occur more than once.
        """
        first_rare = len(vocabulary.counts)
        is_rare = vocabulary.is_rare(keys)
        rare_words, codes = np.unique(
            keys[is_rare].view(np.uint64), return_inverse=True
        )
        keys[is_rare] = first_rare + codes
        word_counts = np.append(vocabulary.counts, np.ones(len(rare_words), np.int64))
        for hashes, totals in repeated:
            word_counts[
                first_rare + np.searchsorted(rare_words, hashes.view(np.uint64))
            ] = totals
        return cls(keys, counts, rare_words, word_counts)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, ...]:
        """Start index, number of distinct trigrams and total count for each trailing bigram."""
        starts, n_trigrams = runs(self.keys[:, 0] << ID_BITS | self.keys[:, 1])
        return starts, n_trigrams, np.add.reduceat(self.counts, starts)

    def likelihoods(self, mass: float) -> np.ndarray:
        """Return this shard's share of the corpus log likelihood for each candidate ``(a, b)``.

        Uses leave-one-out estimation. For singleton trigrams, which are the majority, the
        numerator reduces to ``b P(w | v)``, so they are aggregated per bigram.
        """
        starts, n_trigrams, vw = self.pairs
        last = self.keys[starts, 0]
        prev = self.keys[starts, 1]
        unigram = (self.word_counts[last] - 0.5) / (mass - 1)
        v = self.word_counts[prev]
        is_single = self.counts == 1
        n_single = np.add.reduceat(is_single, starts, dtype=np.int64)
        uvw = self.counts[~is_single]
        idx = np.repeat(np.arange(len(starts)), n_trigrams - n_single)
        loo_uvw, sums = uvw - 1.0, []
        for a in _STRENGTHS:
            bigram = (vw - 1 + a * unigram) / (v - 1 + a)
            single_ll, bigram = (n_single * np.log(bigram)).sum(), bigram[idx]
            sums.append(
                [
                    single_ll + (uvw * np.log(loo_uvw + b * bigram)).sum()
                    for b in _STRENGTHS
                ]
            )

        uv, n_contexts = np.unique(vw[last != END], return_counts=True)
        denominators = (uv * n_contexts * np.log(uv - 1 + _STRENGTHS[:, None])).sum(
            axis=1
        )
        denominators += vw[prev == START].sum() * np.log(
            self.word_counts[START] - 1 + _STRENGTHS
        )
        return (
            np.array(sums) + n_single.sum() * np.log(_STRENGTHS) - denominators
        ).ravel()


class Shard:
    """N-gram and rare word counts for one shard of trigrams, partitioned by trailing bigram."""

    def __init__(self, buffer: np.ndarray, vocabulary: Vocabulary):
        self._rare_words, rare_counts, trie = split_parts(buffer)
        self._rare_counts = PackedInts(rare_counts)
        self._trie = Trie(trie)
        self._vocabulary = vocabulary

    @staticmethod
    def encode(ngrams: Grams) -> np.ndarray:
        starts, n_trigrams, bigram_counts = ngrams.pairs
        last = ngrams.keys[starts, 0]
        prev = ngrams.keys[starts, 1]
        words = last[runs(last)[0]]
        parents = np.repeat(np.arange(len(starts)), n_trigrams)
        trie = join_parts(
            encode_level(words, ngrams.word_counts[words]),
            encode_level(last << ID_BITS | prev, bigram_counts),
            encode_level(parents << ID_BITS | ngrams.keys[:, 2], ngrams.counts),
        )
        rare_counts = ngrams.word_counts[
            len(ngrams.word_counts) - len(ngrams.rare_words) :
        ]
        return join_parts(ngrams.rare_words, PackedInts.encode(rare_counts), trie)

    def counts(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return c(v), c(w), c(v w) and c(u v w). The first two are valid only if c(v w) > 0."""
        first_rare = len(self._vocabulary.counts)
        keys = keys.copy()
        rare_indices = np.flatnonzero(self._vocabulary.is_rare(keys))
        words, codes = np.unique(
            keys.take(rare_indices).view(np.uint64), return_inverse=True
        )
        positions = positions_in(self._rare_words, words)
        keys.put(
            rare_indices,
            np.where(positions < 0, UNKNOWN, first_rare + positions)[codes],
        )
        prev_counts = self._vocabulary.counts_of(keys[:, 1])
        is_rare = keys[:, 1] >= first_rare
        prev_counts[is_rare] = self._rare_counts[keys[is_rare, 1] - first_rare]
        return prev_counts, *self._trie.path_values(keys)


@dataclass(frozen=True)
class Smoothing:
    """Prior strengths ``a`` and ``b``: the pseudo-counts given to the lower-order distribution."""

    bigram: float = 1000.0
    trigram: float = 100.0

    @classmethod
    def tuned(cls, likelihoods: np.ndarray) -> "Smoothing":
        """Select the strengths that maximise the summed :meth:`Grams.likelihoods`.

        Ties are broken in favour of the largest strengths.
        """
        if not len(likelihoods):
            return cls()
        best = np.flatnonzero(np.isclose(likelihoods, likelihoods.max(), rtol=1e-10))[
            -1
        ]
        return cls(*(float(_STRENGTHS[i]) for i in divmod(best, len(_STRENGTHS))))

    def backoffs(self, ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """Return each token's log10 backoff weight. ``END`` carries the weight for ``START``."""
        counts = vocabulary.counts_of(ids)
        start_factor = 1 + counts * (ids == END) / self.trigram
        return -np.log10((1 + counts / self.bigram) * start_factor)

    def steps(self, keys: np.ndarray, shard: Shard, mass: float) -> np.ndarray:
        """Return each trigram's log10 probability gain over backoff, in multiples of ``STEP``."""
        v, w, vw, uvw = shard.counts(keys)
        prior = self.bigram * (w + 0.5) / mass
        bigram_factor = (1 + vw / prior) / (1 + vw * (keys[:, 0] != END) / self.trigram)
        trigram_factor = 1 + uvw * (v + self.bigram) / (self.trigram * (vw + prior))
        return np.rint(np.log10(bigram_factor * trigram_factor) / STEP).astype(np.int32)
