"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The tagger is trained on span-annotated texts. When only document-level labels are available, spans
are first derived from the words that occur almost exclusively in toxic documents.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.llm.arrays import HASH_MULTIPLIER, factorize, concat_ranges, runs
from holdgraph.llm.columns import empty_if_null
from holdgraph.llm.crf import ChainTagger, Sequences
from holdgraph.llm.fitting import (
    get_consistent_labels,
    bounded_sample,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)
from holdgraph.llm.texts import Texts, chunks, map_batches, map_text_chunks
from holdgraph.plans.lookups import join_stage
from holdgraph.plans.stages import stage, write_table

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Slices used as word features: the full word, two prefixes and a suffix.
_SLICES = ((0, None), (0, 5), (0, 7), (-4, None))
# Terms are full words and prefixes; prefixes pool the counts of rare word forms.
_TERM_SLICES = _SLICES[:2]
_COUNT_CHUNK_BYTES = 4 * 2**20
# Toxic term thresholds: toxic-to-clean frequency ratio, and log-likelihood ratio in nats.
_MIN_LIFT, _MIN_EVIDENCE = 20, 8
_LOW_DENSITY = 0.002


def _hash_word_slices(words: pa.Array, slices=_SLICES) -> np.ndarray:
    """Lowercase the words, trim their punctuation and return one column of hashes per slice."""
    terms = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    features = (
        pc.binary_join_element_wise(str(i), pc.utf8_slice_codeunits(terms, *bounds), "")
        for i, bounds in enumerate(slices)
    )
    return np.column_stack([Texts(feature).word_hashes for feature in features])


def _build_sequences(texts: Texts, slices=_SLICES) -> Sequences:
    words = texts.words().dictionary_encode()
    features = _hash_word_slices(words.dictionary, slices)
    return Sequences(words.indices.to_numpy(), features, texts.is_first_word)


def _term_counts(
    texts: Texts, terms: np.ndarray, is_toxic: np.ndarray
) -> Iterator[pa.RecordBatch]:
    prev_terms = np.roll(terms, 1) * ~texts.is_first_word
    contexts = prev_terms * HASH_MULTIPLIER + np.roll(terms, -1) * (
        texts.words_left > 1
    )
    clean_terms, codes = factorize(terms[~is_toxic])
    for term, context, n_clean in (
        (
            terms[is_toxic],
            contexts[is_toxic].view(np.int64),
            np.zeros(is_toxic.sum(), np.int64),
        ),
        (clean_terms, pa.nulls(len(clean_terms), pa.int64()), np.bincount(codes)),
    ):
        yield pa.record_batch(
            {"term": term.view(np.int64), "context": context, "n_clean": n_clean}
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (term, context, n_clean) rows.

    Toxic texts emit one row per occurrence, with a hash of the two neighbouring terms as context.
    Occurrences in clean texts are pre-aggregated into counts.
    """
    for chunk in chunks(batches, _COUNT_CHUNK_BYTES):
        texts = Texts(chunk["text"])
        tokens = _build_sequences(texts, _TERM_SLICES)
        is_toxic = chunk["label"].to_numpy()[texts.text_of_word] == 1
        for terms in tokens.features.T:
            yield from _term_counts(texts, terms[tokens.codes], is_toxic)


def select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return hashes of the terms most indicative of toxicity across all (text, label) rows.

    Toxic occurrences are deduplicated by their neighbouring terms, so duplicate texts do not
    inflate the counts.
    """
    counts = stage(
        map_batches(
            examples, _count_terms, "term bigint, context bigint, n_clean bigint"
        )
        .groupBy("term")
        .agg(
            F.count_distinct("context").alias("toxic"), F.sum("n_clean").alias("clean")
        ),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    if not counts["toxic"] or not counts["clean"]:
        return np.zeros(0, np.uint64)
    toxic, clean = F.col("toxic"), F.col("clean")
    base_rate = counts["toxic"] / (counts["toxic"] + counts["clean"])
    rate = toxic / (toxic + clean)
    llr = toxic * F.log(rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - rate) / (1 - base_rate))
    )
    terms = (
        counts.rows.where(
            toxic / counts["toxic"] >= _MIN_LIFT * clean / counts["clean"]
        )
        .where(llr >= _MIN_EVIDENCE)
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    counts.release()
    return terms["term"].to_numpy().view(np.uint64)


def _words_in_spans(texts: Texts, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that overlap any (start, end) span of their text."""
    text_keys = pc.list_parent_indices(spans).to_numpy() << 32
    offsets = map(texts.code_points_before, texts.word_bytes)
    starts, ends = (texts.text_of_word << 32 | offset for offset in offsets)
    first = np.searchsorted(
        ends, text_keys + spans.flatten().field("start").to_numpy(), "right"
    )
    stop = np.searchsorted(starts, text_keys + spans.flatten().field("end").to_numpy())
    tags = np.zeros(len(starts), bool)
    tags[concat_ranges(first, stop - first)] = True
    return tags


def _tags_to_spans(texts: Texts, tags: np.ndarray) -> pa.ListArray:
    """Merge consecutive tagged words into (start, end) spans, in code points."""
    first, lengths = runs(2 * texts.text_of_word + tags)
    first, last = first[tags[first]], (first + lengths - 1)[tags[first]]
    starts, ends = texts.word_bytes
    bounds = (
        texts.code_points_before(pos).astype(np.int32)
        for pos in (starts[first], ends[last])
    )
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    offsets = np.searchsorted(first, texts.word_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, spans)


def _stack_text_features(
    max_prob: np.ndarray, sum_sq: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    density = np.log1p(sum_sq / np.maximum(n_words, 1) / _LOW_DENSITY)
    return np.column_stack([np.ones(len(sum_sq)), max_prob, np.log1p(sum_sq), density])


def _aggregate_word_probabilities(texts: Texts, probs: np.ndarray) -> np.ndarray:
    """Aggregate word probabilities into one feature row per text.

    Squaring keeps small probabilities from accumulating over a long clean text.
    """
    max_prob = texts.by_text(probs).reduce(np.maximum)
    return _stack_text_features(
        max_prob, texts.by_text(probs**2).reduce(), texts.n_words
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map a text's marginals to a score.

    Both are fitted on a sample of whole texts, about ``sample_bytes`` per class (toxic and clean),
    which also bounds the model size.
    """

    tagger: ChainTagger
    calibration: np.ndarray

    @classmethod
    def from_spans(
        cls, examples: DataFrame, sample_bytes: int = 3_000_000
    ) -> "ToxicityModel":
        """Train on (text, spans) rows. Spans are (start, end) in code points; none means clean."""
        valid_spans = F.filter(
            "spans", lambda span: span["start"].between(0, span["end"] - 1)
        )
        df = examples.select(
            empty_if_null("text").alias("text"), valid_spans.alias("spans")
        )
        df = df.withColumn(
            "label", (F.zeroifnull(F.array_size("spans")) > 0).cast("int")
        )
        sample = bounded_sample(df, F.octet_length("text"), sample_bytes)
        texts = Texts(sample["text"])
        tags = _words_in_spans(texts, sample["spans"].combine_chunks())
        return cls._fit(texts, tags, sample["label"].to_numpy())

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_bytes: int = 3_000_000,
        max_terms: int = 100_000,
    ) -> "ToxicityModel":
        """Train on (doc_id, label) rows (1 = toxic) by tagging the top ``max_terms`` terms."""
        df = docs.select("doc_id", empty_if_null("text").alias("text"))
        valid_labels = get_consistent_labels(labels)
        terms = select_toxic_terms(
            join_stage(df, valid_labels, "doc_id").drop("doc_id"), max_terms
        )
        sample = sample_labelled_texts(df, valid_labels, sample_bytes)
        texts = Texts(sample["text"])
        is_toxic = sample["label"].to_numpy() == 1
        is_term = np.isin(_hash_word_slices(texts.words(), _TERM_SLICES), terms).any(
            axis=1
        )
        return cls._fit(texts, is_term & is_toxic[texts.text_of_word], is_toxic)

    @classmethod
    def _fit(
        cls, texts: Texts, tags: np.ndarray, labels: np.ndarray
    ) -> "ToxicityModel":
        tokens = _build_sequences(texts)
        tagger = ChainTagger.fit(tokens, tags)
        # Two synthetic examples, one clean and one toxic, orient the score with little or no data.
        synthetic = _stack_text_features(
            np.array([0, 1]), np.array([0, 5]), np.array([100, 100])
        )
        features = np.vstack(
            [_aggregate_word_probabilities(texts, tagger.tag(tokens)), synthetic]
        )
        return cls(tagger, fit_logistic(features, np.append(labels, [0, 1]), ridge=0.1))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        arrays = {
            "features": [self.tagger.features.view(np.int64)],
            "weights": [self.tagger.weights],
            "calibration": [self.calibration],
        }
        write_table(spark.createDataFrame(pa.table(arrays)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`, for scoring unlabelled corpora."""
        row = spark.read.parquet(path).first()
        features = np.array(row.features, np.int64).view(np.uint64)
        return cls(
            ChainTagger(features, np.array(row.weights)), np.array(row.calibration)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score, spans) for each document, in one pass and without a shuffle.

        ``score`` is between 0 and 1. ``spans`` are the runs of words with a toxicity probability
        of at least 0.5, as (start, end) in code points. Results depend only on the text, so
        duplicate rows and null ids need no special handling. A null or empty text is scored as
        having no toxic words.
        """
        tagger_broadcast = docs.sparkSession.sparkContext.broadcast(vars(self.tagger))
        calibration = self.calibration

        def score_chunk(strings: pa.Array) -> dict:
            texts = Texts(strings)
            probs = ChainTagger(**tagger_broadcast.value).tag(_build_sequences(texts))
            return {
                "score": sigmoid(
                    _aggregate_word_probabilities(texts, probs) @ calibration
                ).round(9),
                "spans": _tags_to_spans(texts, probs >= 0.5),
            }

        result = map_text_chunks(
            score_chunk, "score double, spans array<struct<start int, end int>>"
        )
        return docs.select("doc_id", result.alias("judged")).select(
            "doc_id", "judged.*"
        )
