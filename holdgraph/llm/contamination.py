"""Detect and remove benchmark text in training documents using only built-in Spark functions.

The hashes of the benchmark's word n-grams are broadcast, and every sliding window of every document
is checked against them during the scan. Only the matches are shuffled. Each is then verified
against the n-gram's words, so a hash collision cannot cause a false positive.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdgraph.llm.columns import (
    ascii_lower,
    document_key,
    wrap_with_document_key,
    empty_if_null,
    unwrap_with_text,
)
from holdgraph.plans.lookups import flag_listed, join_sparse, join_stage
from holdgraph.plans.stages import Stage, read_stages, stage

# Every non-alphanumeric ASCII character is a word separator. List them individually: Java regex
# uses a lookup table for single characters but tests ranges sequentially, which is much slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Prefilter on a window's prefix before hashing the full window; this prunes nearly all candidates.
_PREFIX_WORDS = 3


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(empty_if_null("text")), F.lit(_WORD), 0
    ).alias("words")


def _prefix_hash(start: Column, n_words: int) -> Column:
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(n_words)))


@dataclass(frozen=True)
class Decontaminator:
    """Detects n-gram overlap between documents and a ``benchmark`` of (item_id, text).

    Each item is split into n-grams of ``ngram_words`` words; a shorter item forms a single n-gram.
    Matching ignores ASCII case and punctuation. A document is contaminated if matching n-grams
    cover at least ``min_hit_percent`` percent of its words.

    At most ``broadcast_ngrams`` hashes are broadcast at once. A larger benchmark is processed in
    batches of that size, with one scan of the documents per batch.

    Null and empty texts have no words and never match. Duplicate items count once. An item with a
    null id still matches but is omitted from ``item_ids``. Each text is evaluated independently,
    even if its ``doc_id`` is null or duplicated.
    """

    benchmark: DataFrame
    ngram_words: int = 13
    min_hit_percent: int = 5
    broadcast_ngrams: int = 4_000_000

    def report(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_words, n_hit, item_ids, spans, contaminated) per distinct document.

        ``spans`` holds the matched ranges as (start, end) word offsets, with ``end`` exclusive.
        """
        return self._findings(docs).select("document.doc_id", "*").drop("document")

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated documents, leaving the remaining rows unchanged."""
        contaminated = stage(
            self._findings(docs).where("contaminated").select("document")
        )
        flagged = flag_listed(
            wrap_with_document_key(docs), contaminated, "document", "contaminated"
        )
        return flagged.where("NOT contaminated").select("row.*")

    def cut_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words and their trailing punctuation and whitespace, keeping all rows."""
        matched_spans = stage(
            self._findings(docs).where("n_hit > 0").select("document", "spans")
        )
        # Segment 0 is the text before the first word, so word i starts segment i + 1.
        word_start = f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
        segments = F.split(F.concat(F.lit(" "), "row.text"), word_start)
        starts = F.array_prepend(F.transform("spans", lambda span: span["end"] + 1), 0)
        ends = F.array_append(F.col("spans.start"), F.size("pieces") - 1)
        clean_slices = F.zip_with(
            starts, ends, lambda a, b: F.slice("pieces", a + 1, b - a + 1)
        )
        rows = join_sparse(wrap_with_document_key(docs), matched_spans, "document")
        rows = rows.withColumn("pieces", F.when(F.col("spans").isNotNull(), segments))
        return unwrap_with_text(
            rows, F.substr(F.array_join(F.flatten(clean_slices), ""), F.lit(2))
        )

    def _ngrams(self) -> Stage:
        """Stage the benchmark's space-separated n-grams as (ngram, item_ids)."""
        length = F.least(F.size("words"), F.lit(self.ngram_words))
        return stage(
            self.benchmark.select("item_id", _words())
            .where(F.size("words") > 0)
            .withColumn(
                "start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
            )
            .groupBy(
                F.array_join(F.slice("words", "start", length), " ").alias("ngram")
            )
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
            shortest=F.min(F.size(F.split("ngram", " "))),
        )

    def _scan(self, docs: DataFrame, ngrams: DataFrame, prefix_words: int) -> DataFrame:
        """Return (document, n_words, start, end, ngram) for windows that match a benchmark hash.

        A row is always emitted for each document's first position, so every document is reported.
        """
        tokenized = ngrams.withColumn("words", F.split("ngram", " "))
        prefixes = tokenized.select(
            _prefix_hash(F.lit(0), prefix_words).alias("opening"),
            F.size("words").alias("length"),
        )
        hashes = tokenized.select(
            F.xxhash64("words").alias("hash"), F.lit(True).alias("is_known")
        )
        start = F.col("start")
        is_first = F.zeroifnull(start) == 0
        window = F.slice("words", start + 1, "length")
        return (
            docs.select(document_key(), _words())
            .select("*", F.posexplode_outer("words").alias("start", "word"))
            .withColumn("opening", _prefix_hash(start, prefix_words))
            .join(F.broadcast(prefixes.distinct()), "opening", "left")
            .where(is_first | F.col("length").isNotNull())
            .withColumn("hash", F.xxhash64(window))
            .join(F.broadcast(hashes), "hash", "left")
            .where(is_first | F.col("is_known"))
            .select(
                "document",
                F.size("words").cast("bigint").alias("n_words"),
                start,
                F.least(start + F.col("length"), F.size("words")).alias("end"),
                F.when(F.col("is_known"), F.array_join(window, " ")).alias("ngram"),
            )
        )

    def _findings(self, docs: DataFrame) -> DataFrame:
        ngrams = self._ngrams()
        prefix_words = min(ngrams["shortest"] or 1, _PREFIX_WORDS)
        n_batches = ceil(ngrams.count / self.broadcast_ngrams) or 1
        batch_id = F.pmod(F.xxhash64("ngram"), n_batches)
        batches = (ngrams.rows.where(batch_id == batch) for batch in range(n_batches))
        scanned = read_stages(
            [stage(self._scan(docs, batch, prefix_words)) for batch in batches]
        )

        verified = join_stage(
            scanned.where(F.col("ngram").isNotNull()), ngrams, "ngram"
        )
        word_counts = (
            scanned.where(F.zeroifnull("start") == 0).groupBy("document").max("n_words")
        )
        n_hit = F.zeroifnull("n_hit")
        n_words = F.col("max(n_words)")
        return word_counts.join(
            _merge_overlapping_hits(verified), "document", "left"
        ).select(
            "document",
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= self.min_hit_percent * n_words)).alias(
                "contaminated"
            ),
        )


def _merge_overlapping_hits(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping hits into (document, n_hit, item_ids, spans)."""
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("start")
    end = F.greatest("end", "reached")
    is_span_start = F.col("reached").isNull() | (start > F.col("reached"))
    is_span_end = F.col("next_start").isNull() | (F.col("next_start") > end)
    return (
        hits.dropDuplicates(["document", "start", "end", "item_ids"])
        .withColumns(
            {"reached": prev_max_end, "next_start": F.lead("start").over(window)}
        )
        .groupBy("document")
        .agg(
            F.sum(end - F.greatest("start", "reached")).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_list(F.when(is_span_start, start))).alias("start"),
            F.sort_array(F.collect_list(F.when(is_span_end, end))).alias("end"),
        )
        .select(
            "document", "n_hit", "item_ids", F.arrays_zip("start", "end").alias("spans")
        )
    )
