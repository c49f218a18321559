"""Classify URLs with hand-written rules, falling back to models trained on rule-labelled URLs.

One character-level model is trained on the allowed URLs and one on the blocked URLs. Each is a
variable-order Markov model with Witten-Bell smoothing: a context is weighted by its observed counts
and interpolated with the next shorter one. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.llm.columns import ascii_lower, empty_if_null
from holdgraph.plans.lookups import join_stage
from holdgraph.plans.stages import Stage, materialize, stage

ALLOW, BLOCK = VERDICTS = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Match pages against the rules and return (page_id, url, host, path, rule, verdict).

    The longest matching rule applies, with ties broken by list order. Rule and verdict are null
    if no rule matches. Host and path are empty for a URL that is null or has no ``://``.
    """
    url = empty_if_null("url")
    host = F.col("host")
    path = F.col("path")
    matches = [
        F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return pages.select(
        "page_id",
        url.alias("url"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _explode_char_ngrams(order: int) -> Column:
    """Pad ``url`` with start and end markers and explode it into n-grams of size ``order + 1``."""
    padded = F.concat(
        F.lit(_START * order), ascii_lower(empty_if_null("url")), F.lit(_END)
    )
    ngram_pattern = F.lit(f"(?s)(?=(.{{{order + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern, 1)).alias("gram")


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's last character as ``symbol``, with one row per ``context`` length."""
    contexts = [
        F.substring("gram", order + 1 - length, length) for length in range(order + 1)
    ]
    symbol = F.substring("gram", order + 1, 1)
    return ngrams.select(
        "*", symbol.alias("symbol"), F.explode(F.array(*contexts)).alias("context")
    )


def _interpolated_probability(verdict: str) -> Column:
    """Interpolate an n-gram's ``levels``, shortest context first, under one verdict's model."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        total = level[f"{verdict}_total"]
        n_distinct = level[f"{verdict}_kinds"]
        smoothed = F.try_divide(
            F.zeroifnull(level[verdict]) + n_distinct * lower_order_prob,
            total + n_distinct,
        )
        return F.coalesce(smoothed, lower_order_prob)

    return F.aggregate("levels", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


@dataclass(frozen=True)
class UrlModels:
    """N-gram counts for the allow and block models, with contexts of up to ``order`` characters."""

    symbols: Stage
    contexts: Stage
    order: int

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 4) -> "UrlModels":
        """Fit both models on the distinct (url, verdict) rows."""
        ngram_counts = (
            examples.select("url", "verdict")
            .distinct()
            .select("verdict", _explode_char_ngrams(order))
            .groupBy("gram")
            .agg(
                *(
                    F.count_if(F.col("verdict") == verdict).alias(verdict)
                    for verdict in VERDICTS
                )
            )
        )
        symbols = stage(
            _explode_contexts(ngram_counts, order)
            .groupBy("context", "symbol")
            .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
        )
        contexts = symbols.rows.groupBy("context").agg(
            *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
            *(
                F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
                for verdict in VERDICTS
            ),
        )
        return cls(symbols, stage(contexts), order)

    def log_ratios(self, urls: DataFrame, key: str) -> DataFrame:
        """Return (key, log_ratio), the block/allow log-likelihood ratio in nats per character."""
        ngrams = urls.select(key, _explode_char_ngrams(self.order))
        levels = _explode_contexts(ngrams.select("gram").distinct(), self.order)
        levels = join_stage(levels, self.symbols, ["context", "symbol"], "left")
        levels = join_stage(levels, self.contexts, "context", "left")
        level = F.struct(F.length("context"), *self.contexts.rows.columns, *VERDICTS)
        # Cast to decimal so the sum does not depend on row order.
        ratio = F.log(
            _interpolated_probability(BLOCK) / _interpolated_probability(ALLOW)
        ).cast("decimal(8,4)")
        ratios = stage(
            levels.groupBy("gram")
            .agg(F.sort_array(F.collect_list(level)).alias("levels"))
            .select("gram", ratio.alias("ratio"))
        )
        mean = F.sum("ratio").cast("double") / F.count("*")
        return (
            join_stage(ngrams, ratios, "gram").groupBy(key).agg(mean.alias("log_ratio"))
        )


def _block_probability(held_out: DataFrame) -> Column:
    """Calibrate ``log_ratio`` on labelled URLs as two Gaussians with equal priors and variance."""
    moments = (
        held_out.groupBy("verdict")
        .agg(F.avg("log_ratio"), F.var_pop("log_ratio"))
        .collect()
    )
    means = {verdict: mean for verdict, mean, _ in moments}
    if len(means) < len(VERDICTS) or means[BLOCK] <= means[ALLOW]:
        return F.lit(None).cast("double")
    variance = max(sum(variance for *_, variance in moments) / 2, _MIN_VARIANCE)
    slope = round((means[BLOCK] - means[ALLOW]) / variance, 6)
    midpoint = round((means[BLOCK] + means[ALLOW]) / 2, 6)
    return 1 / (1 + F.exp(slope * (midpoint - F.col("log_ratio"))))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_threshold: float = 0.95,
) -> DataFrame:
    """Return (page_id, url, host, path, rule, verdict, log_ratio, block_probability) per row.

    Rule-labelled URLs are split 80/20 into training and calibration sets. A URL that matches no
    rule is blocked if its ``block_probability`` exceeds ``block_threshold``.

    If the URL is null or empty, or the rules give too few examples to separate the classes, the
    probability is null and an unmatched URL is allowed. Duplicate rows and rows without a
    ``page_id`` are classified as usual, but URLs are deduplicated for training.
    """
    labelled = materialize(
        apply_rules(pages, rules).withColumn("row", F.monotonically_increasing_id())
    )
    has_label = F.col("verdict").isNotNull()
    is_held_out = F.pmod(F.xxhash64("url"), _CALIBRATION_FOLDS) == 0
    models = UrlModels.fit(labelled.where(has_label & ~is_held_out), order)
    scored = materialize(
        labelled.join(models.log_ratios(labelled, "row"), "row").drop("row")
    )

    held_out = scored.where(has_label & is_held_out).select(
        "url", "verdict", "log_ratio"
    )
    probability = F.when(F.col("url") != "", _block_probability(held_out.distinct()))
    model_verdict = F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "verdict": F.coalesce("verdict", model_verdict),
            "block_probability": probability,
        }
    )
