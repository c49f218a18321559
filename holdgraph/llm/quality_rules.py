"""Filter low-quality documents with a rule cascade that short-circuits on the first rejection.

Rule order affects only the cost, not the result. It is chosen greedily on a sample: the next rule
is the one that rejects the most remaining documents per second.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from holdgraph.llm.columns import empty_if_null
from holdgraph.llm.measures import Measures
from holdgraph.llm.texts import chunks, map_batches, map_text_chunks

# Spreading the sample over all tasks would measure per-call overhead rather than per-text cost.
_PROFILING_TASKS = 4


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` flags texts by their measures and must treat each independently."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


BASE_RULES = (
    Rule("too_short", lambda stats: stats.n_words < 10),
    Rule(
        "repeated_phrases",
        lambda stats: 100 * stats.n_repeat_words > 20 * stats.n_words,
    ),
)
STYLE_RULES = (
    Rule("symbols", lambda stats: 100 * stats.n_symbols > 10 * stats.n_words),
    Rule("shouting", lambda stats: 100 * stats.n_capitals > 50 * stats.n_letters),
    Rule("exclamations", lambda stats: 100 * stats.count_of("!") > 30 * stats.n_words),
    Rule("few_letters", lambda stats: 100 * stats.n_letters < 40 * stats.word_chars),
    Rule("repeated_lines", lambda stats: 100 * stats.n_dup_lines > 50 * stats.n_lines),
    Rule("stutter", lambda stats: 100 * stats.n_echo_words > 30 * stats.n_words),
)
RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class RuleProfile:
    """A rule's CPU time and rejection mask on the profiling sample."""

    seconds: float
    rejected: np.ndarray


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> dict[Rule, RuleProfile]:
    """Profile each rule independently on a random sample of about ``sample_size`` documents."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            seconds, rejected = [], []
            for rule in rules:
                start_time = time.thread_time()
                mask = rule.rejects(Measures(chunk["text"]))
                seconds.append(time.thread_time() - start_time)
                rejected.append(mask.tolist())
            yield pa.record_batch({"seconds": [seconds], "rejected": [rejected]})

    chunk_results = (
        docs.select(empty_if_null("text").alias("text"))
        .sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
        .repartition(_PROFILING_TASKS)
        .transform(
            map_batches,
            profile_partition,
            "seconds array<double>, rejected array<array<boolean>>",
        )
        .collect()
    )
    return {
        rule: RuleProfile(
            sum(row.seconds[i] for row in chunk_results),
            np.array([flag for row in chunk_results for flag in row.rejected[i]], bool),
        )
        for i, rule in enumerate(rules)
    }


def order_rules_by_efficiency(profiles: Mapping[Rule, RuleProfile]) -> tuple[Rule, ...]:
    """Order rules by marginal rejections per second, breaking ties by cost, then input order."""
    remaining_rules, ordered_rules, passed = list(profiles), [], True

    def get_priority(rule: Rule) -> tuple[float, float]:
        profile = profiles[rule]
        return (
            np.sum(profile.rejected & passed) / max(profile.seconds, 1e-9),
            -profile.seconds,
        )

    while remaining_rules:
        ordered_rules.append(max(remaining_rules, key=get_priority))
        remaining_rules.remove(ordered_rules[-1])
        passed = passed & ~profiles[ordered_rules[-1]].rejected
    return tuple(ordered_rules)


def find_rejection_reasons(
    measures: Measures, n_texts: int, rules: Sequence[Rule]
) -> np.ndarray:
    """Return the name of the first rule that rejects each text, or None if it passes them all."""
    reasons = np.full(n_texts, None)
    row_indices = np.arange(n_texts)
    for rule in rules:
        rejected = rule.rejects(measures)
        reasons[row_indices[rejected]] = rule.name
        if rejected.all():
            break
        if rejected.any():
            row_indices = row_indices[~rejected]
            measures = measures.of_rows(np.flatnonzero(~rejected))
    return reasons


@dataclass(frozen=True)
class Cascade:
    """Applies rules in order, in a single pass over the texts and without a shuffle.

    Each row is evaluated on its text alone, so duplicate rows and null IDs need no special
    handling. A null text has no words, so the default rules reject it as too short.
    """

    rules: tuple[Rule, ...]

    @classmethod
    def tuned(
        cls, docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
    ) -> "Cascade":
        """Build a cascade with its rule order tuned on ``docs``, or unchanged if they are empty."""
        return cls(order_rules_by_efficiency(profile_rules(docs, rules, sample_size)))

    def report(self, docs: DataFrame, measure_names: Sequence[str] = ()) -> DataFrame:
        """Return (doc_id, the requested :class:`Measures`, rejected_by, kept) for every row."""
        evaluated = docs.select("doc_id", self._verdict(measure_names).alias("verdict"))
        return evaluated.selectExpr(
            "doc_id", "verdict.*", "verdict.rejected_by IS NULL AS kept"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        return docs.where(self._verdict(())["rejected_by"].isNull())

    def _verdict(self, measure_names: Sequence[str]) -> Column:
        rules = self.rules

        def evaluate_rules(texts: pa.Array) -> dict[str, np.ndarray]:
            measures = Measures(texts)
            columns = {name: getattr(measures, name) for name in measure_names}
            return columns | {
                "rejected_by": find_rejection_reasons(measures, len(texts), rules)
            }

        fields = [*(f"{name} bigint" for name in measure_names), "rejected_by string"]
        return map_text_chunks(evaluate_rules, ", ".join(fields))
