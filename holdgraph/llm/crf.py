"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

With tags 0 and 1, any such CRF assigns a tag sequence the unnormalised log probability
``sum(scores[t] * y[t]) + sum(couplings[t] * y[t - 1] * y[t])``. Sequences are concatenated
with a coupling of 0 at each first token, which makes them independent. Messages are stored as the
odds of tag 1, so they need no rescaling regardless of sequence length.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from holdgraph.llm.arrays import positions_in

# Clip log odds to avoid overflow. Beyond this limit, probabilities are effectively 0 or 1.
_MAX_LOG_ODDS = 30.0


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)``, starting from 0.

    Two steps compose into one of the same form, so recursive halving avoids a loop over tokens.
    """
    x = b.copy()
    if len(x) > 1:
        a0, b0, c0 = a[:-1:2], b[:-1:2], c[:-1:2]
        a1, b1, c1 = a[1::2], b[1::2], c[1::2]
        scale = 1 / (c1 * b0 + 1)
        x[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
        x_prev = x[1:-1:2]
        x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


def _forward_messages(odds: np.ndarray, pair_potentials: np.ndarray) -> np.ndarray:
    """Return each token's forward message: the factor by which earlier tokens scale its odds."""
    prev_odds = np.roll(odds, 1)
    return _solve_recurrence(pair_potentials * prev_odds, np.ones(len(odds)), prev_odds)


def marginals(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``P(y[t] = 1)`` and ``P(y[t - 1] = 1, y[t] = 1)`` using forward-backward."""
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    pair_potentials = np.exp(couplings.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    forward = odds * _forward_messages(odds, pair_potentials)
    marginal_odds = (
        forward * _forward_messages(odds[::-1], np.roll(pair_potentials[::-1], 1))[::-1]
    )
    tag_probs = marginal_odds / (1 + marginal_odds)
    conditional_prev_odds = pair_potentials * np.roll(forward, 1)
    return tag_probs, tag_probs * conditional_prev_odds / (1 + conditional_prev_odds)


@dataclass(frozen=True)
class Sequences:
    """Dictionary-encoded tokens. ``codes`` indexes ``features``, one row of hashes per word."""

    codes: np.ndarray
    features: np.ndarray
    is_first: np.ndarray


def _minimise_rprop(
    gradient_fn: Callable, weights: np.ndarray, n_steps: int
) -> np.ndarray:
    """Minimise with Rprop. Per-weight step sizes let rare features train as fast as common ones."""
    step_sizes = np.full(len(weights), 0.1)
    prev_sign = np.zeros(len(weights))
    for _ in range(n_steps):
        sign = np.sign(gradient_fn(weights))
        sign_product = sign * prev_sign
        step_sizes *= np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1)
        prev_sign = np.where(sign_product < 0, 0, sign)
        weights = weights - prev_sign * step_sizes
    return weights


def _predict_marginals(
    weights: np.ndarray, feature_idx: np.ndarray, tokens: Sequences
) -> tuple[np.ndarray, ...]:
    bias, coupling = weights[-2:]
    word_scores = bias + np.where(feature_idx >= 0, weights[feature_idx], 0).sum(axis=1)
    return marginals(word_scores[tokens.codes], coupling * ~tokens.is_first)


@dataclass(frozen=True)
class ChainTagger:
    """A CRF tagger with one weight per sorted feature, followed by the bias and the coupling."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, tokens: Sequences, tags: np.ndarray, ridge: float = 0.05, n_steps: int = 40
    ) -> "ChainTagger":
        """Fit by regularised maximum likelihood. With no training data, tag 1 is assumed rare."""
        features, feature_idx = np.unique(tokens.features, return_inverse=True)
        n_pairs = np.sum(tags & np.roll(tags, 1) & ~tokens.is_first)
        prior = np.concatenate([np.zeros(len(features)), [-6.0, 0.0]])

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            tag_probs, pair_probs = _predict_marginals(weights, feature_idx, tokens)
            word_grad = np.bincount(tokens.codes, tag_probs - tags, len(feature_idx))
            feature_grad = np.bincount(
                feature_idx.ravel(),
                word_grad.repeat(feature_idx.shape[1]),
                len(features),
            )
            shared_grad = word_grad.sum(), pair_probs[~tokens.is_first].sum() - n_pairs
            return np.concatenate([feature_grad, shared_grad]) + ridge * (
                weights - prior
            )

        return cls(features, _minimise_rprop(compute_gradient, prior, n_steps))

    def tag(self, tokens: Sequences) -> np.ndarray:
        """Return the probability of tag 1 for each token. Unseen features have zero weight."""
        return _predict_marginals(
            self.weights, positions_in(self.features, tokens.features), tokens
        )[0]
