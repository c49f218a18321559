"""Score document quality with a Bradley-Terry model and filter the corpus by score quantile.

A document's strength is a weighted sum of its text features. The probability that it is preferred
to another is the logistic function of their difference in strength. Pairs only determine a
ranking, so the quality threshold is chosen afterwards, as a quantile of all strengths.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.llm.arrays import Ragged
from holdgraph.llm.fitting import bounded_sample, fit_logistic, with_labels
from holdgraph.llm.measures import Measures
from holdgraph.llm.texts import map_text_chunks
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize

# Each entry returns (numerator, denominator). Features are the clipped ratio and its square root.
RATIO_FEATURES = {
    "length": lambda stats: (np.log1p(stats.n_words), 12),
    "words": lambda stats: (stats.n_words, stats.word_chars),
    "lines": lambda stats: (stats.n_lines, stats.n_words),
    "non_letters": lambda stats: (stats.word_chars - stats.n_letters, stats.word_chars),
    "capitals": lambda stats: (stats.n_capitals, stats.n_letters),
    "digits": lambda stats: (stats.n_digits, stats.word_chars),
    "symbols": lambda stats: (stats.n_symbols, stats.n_words),
    "stops": lambda stats: (stats.count_of("."), stats.n_words),
    "commas": lambda stats: (stats.count_of(",;:"), stats.n_words),
    "outcries": lambda stats: (stats.count_of("!?"), stats.n_words),
    "brackets": lambda stats: (stats.count_of("()[]{}"), stats.n_words),
    "repeated_lines": lambda stats: (stats.n_dup_lines, stats.n_lines),
    "repeated_phrases": lambda stats: (stats.n_repeat_words, stats.n_words),
    "echoes": lambda stats: (stats.n_echo_words, stats.n_words),
}
N_FEATURES = 2 * len(RATIO_FEATURES)

# Features are in [0, 1], so a strength histogram with this bin width is small at any corpus size.
_SCORE_BIN_WIDTH = 0.001
_PAIRS_PER_EXAMPLE = 5
_L2_PENALTY = 0.1


def _features(strings: pa.Array) -> dict:
    measures = Measures(strings)
    ratio_terms = (feature_fn(measures) for feature_fn in RATIO_FEATURES.values())
    ratios = np.column_stack(
        [num / np.maximum(denom, 1) for num, denom in ratio_terms]
    ).clip(0, 1)
    values = np.hstack([ratios, np.sqrt(ratios)]).astype(np.float32).ravel()
    return {
        "features": Ragged(values, np.arange(len(strings) + 1) * N_FEATURES).to_arrow()
    }


def _to_feature_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(float)
    )


def fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
    """Fit weights that minimise logistic loss on the pairwise feature differences."""
    return fit_logistic(winners - losers, np.ones(len(winners)), _L2_PENALTY)


class QualityRanker:
    """Learns feature weights and scores the documents of a corpus, reading their texts only once.

    Scores depend only on the text, so identical texts tie, and the threshold never splits ties.
    Null text is treated as empty. Rows with a null ID are scored but excluded from training.
    Without training data, all documents tie and pass.
    """

    def __init__(self, docs: DataFrame):
        features = map_text_chunks(_features, "features array<float>")["features"]
        self.features = materialize(docs.select("doc_id", features.alias("features")))

    def learn_preferences(
        self, pairs: DataFrame, max_pairs: int = 100_000
    ) -> np.ndarray:
        """Fit weights on a sample of about ``max_pairs`` (winner, loser) document ID pairs."""
        pairs = pairs.select("winner", "loser")
        for join_key in pairs.columns:
            features = self.features.toDF(join_key, f"{join_key}_features")
            pairs = skew_join(pairs, features, join_key)
        sample = bounded_sample(
            pairs.withColumn("label", F.lit(1)), F.lit(1), max_pairs
        )
        return fit_bradley_terry(
            _to_feature_matrix(sample["winner_features"]),
            _to_feature_matrix(sample["loser_features"]),
        )

    def learn_labels(self, labels: DataFrame, max_examples: int = 20_000) -> np.ndarray:
        """Fit weights from (doc_id, label) using random pairs that prefer label 1 to label 0.

        The pairs are drawn from a sample of about ``max_examples`` documents per label.
        """
        sample = bounded_sample(
            with_labels(self.features, labels), F.lit(1), max_examples
        )
        features = _to_feature_matrix(sample["features"])
        is_positive = sample["label"].to_numpy() == 1
        positives = features[is_positive]
        negatives = features[~is_positive]
        if not len(positives) or not len(negatives):
            return np.zeros(N_FEATURES)
        n_pairs = _PAIRS_PER_EXAMPLE * max(len(positives), len(negatives))
        rng = np.random.default_rng(0)
        winners, losers = (
            group[rng.permutation(n_pairs) % len(group)]
            for group in (positives, negatives)
        )
        return fit_bradley_terry(winners, losers)

    def best_quantile(self, weights: np.ndarray, labels: DataFrame) -> float:
        """Return the fraction of the corpus to reject that minimises classification errors.

        Among tied thresholds, the one nearest their midpoint is chosen to maximise the margin.
        """
        label_counts = [F.count_if(F.col("label") == label) for label in (0, 1)]
        labelled = with_labels(self.features, labels, "left")
        bins, bin_counts, n_negative, n_positive = _score_histogram(
            labelled, weights, *label_counts
        )
        if not n_positive.sum():
            return 0.0
        errors = np.cumsum(n_positive) - n_positive + np.cumsum(n_negative[::-1])[::-1]
        best_idx = np.flatnonzero(errors == errors.min())
        midpoint = (bins[max(best_idx[0] - 1, 0)] + bins[best_idx[-1]]) / 2
        return float(
            bin_counts[: best_idx[bins[best_idx] >= midpoint][0]].sum()
            / bin_counts.sum()
        )

    def score(
        self, weights: np.ndarray, quantile: float, passing: float = 0.5
    ) -> DataFrame:
        """Return (doc_id, strength, score, kept), rejecting at most the bottom ``quantile``.

        ``score`` is the probability of being preferred to a baseline, calibrated so that a
        document exactly at the threshold scores ``passing``.
        """
        bins, bin_counts = _score_histogram(self.features, weights)
        n_rejected_bins = np.searchsorted(
            np.cumsum(bin_counts) / max(bin_counts.sum(), 1), quantile, "right"
        )
        bin_edges = (
            np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2]) if len(bins) else [0, 0]
        )
        threshold = (
            (bin_edges[n_rejected_bins] + 1 + bin_edges[n_rejected_bins + 1])
            / 2
            * _SCORE_BIN_WIDTH
        )
        baseline_strength = float(threshold - np.log(passing / (1 - passing)))
        score = 1 / (1 + F.exp(baseline_strength - F.col("strength")))
        return self.features.select(
            "doc_id", _linear_score(weights).alias("strength")
        ).withColumns({"score": score, "kept": score >= passing})


def _linear_score(weights: np.ndarray) -> Column:
    return sum(
        F.col("features")[i] * weight for i, weight in enumerate(weights.tolist())
    )


def _score_histogram(
    df: DataFrame, weights: np.ndarray, *extra_counts: Column
) -> list[np.ndarray]:
    """Return the sorted non-empty strength bins, their row counts and any ``extra_counts``."""
    score_bin = F.floor(_linear_score(weights) / _SCORE_BIN_WIDTH).alias("step")
    histogram = (
        df.groupBy(score_bin).agg(F.count("*"), *extra_counts).toArrow().sort_by("step")
    )
    return [column.to_numpy() for column in histogram.columns]
