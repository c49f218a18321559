"""Named corpus reports, each applying one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.llm import corpus
from holdgraph.llm.contamination import Decontaminator
from holdgraph.llm.credentials import STRICT_DETECTORS, LIVE, CredentialScanner
from holdgraph.llm.language_model import TrigramModel
from holdgraph.llm.lines import LineDeduplicator
from holdgraph.llm.near_duplicates import cluster_near_duplicates
from holdgraph.llm.packing import build_packing_manifest, pack_documents
from holdgraph.llm.quality_ranker import QualityRanker
from holdgraph.llm.quality_rules import Cascade
from holdgraph.llm.toxicity import ToxicityModel
from holdgraph.llm.urls import classify_urls

# Held-out folds for the classifiers and the language model, respectively.
_UNLABELLED_FOLD, _UNREAD_FOLD = 0, 1
_TOXIC_FROM, _GOOD_FROM = 0.5, 0.3


def _training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labels = corpus.read(spark, data_dir, "labels").where(
        ~corpus.in_fold(_UNLABELLED_FOLD)
    )
    return labels.select("doc_id", F.col(name).alias("label"))


def _predictions(
    scored: DataFrame, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    held_out = corpus.in_fold(_UNLABELLED_FOLD).alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *extra_cols)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    decontaminator = Decontaminator(corpus.read(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontaminator.report(corpus.read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(
        corpus.read(spark, data_dir, "documents"), corpus.NEAR_DUPLICATE_MINHASH
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the manifest mapping each document's tokens to positions in the training sequences."""
    docs = corpus.read(spark, data_dir, "documents")
    tokenizer_file = corpus.tokenizer_file(tokenizer_dir)
    return build_packing_manifest(
        pack_documents(
            docs, tokenizer_file, corpus.END_OF_DOCUMENT, corpus.SEQUENCE_LENGTH
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, with toxic spans formatted as start:end."""
    docs = corpus.read(spark, data_dir, "documents")
    model = ToxicityModel.from_labels(docs, _training_labels(spark, data_dir, "toxic"))
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return _predictions(
        model.score(docs), _TOXIC_FROM, F.array_join(spans, ",").alias("spans")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic text statistics and whether it passes all quality rules."""
    docs = corpus.read(spark, data_dir, "documents")
    measure_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    report = Cascade.tuned(docs).report(docs, measure_names)
    return report.select(
        "doc_id", *measure_names, base_failed.alias("base_failed"), "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matches for known credential patterns, and which values appear live.

    The corpus has no repositories, so each document is treated as one, with its source as owner.
    """
    scanner = CredentialScanner(owner="source", repository="doc_id")
    kinds = [detector.kind for detector in STRICT_DETECTORS]

    def filter_findings(field: str, value: str) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def build_spans(
        findings: Column, kind: str, start_field: str, end_field: str
    ) -> Column:
        def to_sortable_span(finding: Column) -> Column:
            label = F.concat_ws(
                ":", F.lit(kind), finding[start_field], finding[end_field]
            )
            rank = F.lit([*kinds, LIVE].index(kind))
            return F.struct(
                finding[start_field].alias("at"),
                rank.alias("rank"),
                label.alias("label"),
            )

        return F.transform(findings, to_sortable_span)

    def format_spans(*span_arrays: Column) -> Column:
        return F.array_join(
            F.array_distinct(F.sort_array(F.concat(*span_arrays))["label"]), ","
        )

    pattern_spans = [
        build_spans(filter_findings("kind", kind), kind, "start", "end")
        for kind in kinds
    ]
    live_spans = build_spans(
        filter_findings("verdict", LIVE), LIVE, "value_start", "value_end"
    )
    return scanner.report(corpus.read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(*pattern_spans), 256).alias("base_sha256"),
        format_spans(*pattern_spans, live_spans).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and the matching rule if any."""
    classified = classify_urls(corpus.read(spark, data_dir, "pages"), corpus.URL_RULES)
    return classified.drop("url")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines removed per document and a hash of the remaining text."""
    report = LineDeduplicator().report(corpus.read(spark, data_dir, "documents"))
    return report.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted quality score and whether it meets the tuned threshold."""
    ranker = QualityRanker(corpus.read(spark, data_dir, "documents"))
    labels = _training_labels(spark, data_dir, "quality")
    weights = ranker.learn_labels(labels)
    scored = ranker.score(weights, ranker.best_quantile(weights, labels), _GOOD_FROM)
    return _predictions(scored, _GOOD_FROM, "strength")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a unigram baseline and a trigram model."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.in_fold(_UNREAD_FOLD)
    model = TrigramModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )
