"""A distributed trigram language model of a whole corpus, stored as sharded Elias-Fano tries.

No n-grams are pruned and no single machine holds the model. Training counts trigram windows per
task, partitions them by their last two words and builds one trie per shard. Shard size is limited
by what a task can build, but a task can memory-map a group of shards, called a *shelf*. Scoring
shuffles each window to one of its shelf's partitions, called *lanes*, and returns one sum per
document and shelf.

The most frequent words get compact ids, which are broadcast. Other words are shuffled as hashes,
and their counts are looked up with a join. Scores are the same either way.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.llm.arrays import Ragged, lengths_to_offsets, runs, sum_by_key
from holdgraph.llm.columns import empty_if_null
from holdgraph.llm.packets import (
    group_by_destination,
    concat_into_blocks,
    pack_keys,
    pack_numbers,
    unpack_keys,
    unpack_numbers,
)
from holdgraph.llm.texts import chunks, map_batches, map_text_chunks
from holdgraph.llm.trie import memory_map_file
from holdgraph.llm.trigrams import (
    END_HASH,
    STEP,
    Grams,
    Shard,
    Smoothing,
    Vocabulary,
    assign_shards,
    sum_ngram_counts,
    token_hashes,
    windows,
)
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, scratch_path, stage, write_table
from holdgraph.sources.folders import Folder

# About 1 GB of tries, shared by an executor's tasks through the page cache.
SHELF_SHARDS = 128
# Number of tokens a task buffers before emitting them.
_BLOCK_TOKENS = 1_000_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = (token_hashes(chunk["text"]).values for chunk in chunks(batches))
    chunk_counts = (np.unique(hashes, return_counts=True) for hashes in tokens)
    for block in concat_into_blocks(chunk_counts, _BLOCK_TOKENS):
        yield pa.record_batch(list(sum_by_key(*block)), ["word", "count"])


def _count_windows(
    shared: Broadcast, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(**shared.value)
    tokens = (token_hashes(chunk["text"]).values for chunk in chunks(batches))
    window_keys = ((windows(vocabulary.ids_of(hashes)),) for hashes in tokens)

    def build_packet(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        return {"shard": shard, "keys": pack_keys(keys), "counts": pack_numbers(counts)}

    for (block,) in concat_into_blocks(window_keys, _BLOCK_TOKENS):
        keys, counts = sum_ngram_counts(block, np.ones(len(block), np.int64))
        yield pa.RecordBatch.from_pylist(
            [
                build_packet(shard, keys.take(idx, 0), counts[idx])
                for shard, idx in group_by_destination(assign_shards(keys, n_shards))
            ]
        )


def _route_rare_words(
    shared: Broadcast, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each rare token with the shards of its window and the next, which need its count."""
    vocabulary = Vocabulary(**shared.value)
    for chunk in chunks(batches):
        keys = windows(vocabulary.ids_of(token_hashes(chunk["text"]).values))
        rare_idx = np.flatnonzero(vocabulary.is_rare(keys[:, 0]))
        shards = (assign_shards(keys[rare_idx + offset], n_shards) for offset in (0, 1))
        yield pa.record_batch(
            [keys[rare_idx, 0], *shards], ["word", "shard", "next_shard"]
        )


def _emit_word_count_packets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    routed_counts = (
        tuple(batch[name].to_numpy() for name in ("word", "count", destination))
        for batch in batches
        if batch.num_rows
        for destination in ("shard", "next_shard")
    )
    for words, counts, shards in concat_into_blocks(routed_counts, _BLOCK_TOKENS):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "words": words[idx].tobytes(),
                    "counts": pack_numbers(counts[idx]),
                }
                for shard, idx in group_by_destination(shards)
            ]
        )


def _build_shard(
    shared: Broadcast, folder: str, tuning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a shard's trie, merging counts incrementally so duplicate windows are stored once."""
    vocabulary = Vocabulary(**shared.value)
    rare_word_counts = []

    def decode_packets() -> Iterator[tuple[np.ndarray, ...]]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            [counts] = unpack_numbers(row["counts"])
            if row["keys"] is None:
                rare_word_counts.append((np.frombuffer(row["words"], np.int64), counts))
                continue
            yield unpack_keys(row["keys"]), counts

    totals = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    for block in concat_into_blocks(decode_packets(), _BLOCK_TOKENS // 2):
        totals = [np.concatenate(pair) for pair in zip(totals, block, strict=True)]
        totals = sum_ngram_counts(*totals)
    if n_tokens := totals[1].sum():
        ngrams = Grams.of(*totals, vocabulary, rare_word_counts)
        likelihoods = ngrams.likelihoods(vocabulary.mass) if tuning else np.zeros(0)
        trie = Shard.encode(ngrams)
        # Each task attempt uses a unique file name. Only the successful one is saved in the table.
        file_name, trie_bytes = (
            (f"{uuid.uuid4().hex}.trie", b"") if folder else ("", trie.tobytes())
        )
        if file_name:
            trie.tofile(Path(folder, file_name))
        yield pa.record_batch(
            {
                "n_tokens": [n_tokens],
                "file": [file_name],
                "trie": [trie_bytes],
                "likelihoods": [likelihoods],
            }
        )


def _emit_window_packets(
    shared: Broadcast,
    n_shards: int,
    shelf_size: int,
    n_lanes: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-lane packets of windows, with document keys and window counts per document."""
    vocabulary = Vocabulary(**shared.value)
    lane_offsets = lengths_to_offsets(n_lanes)

    def assign_lanes(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        tokens = token_hashes(chunk["text"])
        keys = windows(vocabulary.ids_of(tokens.values))
        documents = np.repeat(chunk["document"].to_numpy(), tokens.lengths)
        shelves = assign_shards(keys, n_shards) // shelf_size
        return keys, documents, lane_offsets[shelves] + documents % n_lanes[shelves]

    def build_packet(lane: int, keys: np.ndarray, documents: np.ndarray) -> dict:
        starts, lengths = runs(documents)
        return {
            "lane": lane,
            "keys": pack_keys(keys),
            "documents": documents[starts].tobytes(),
            "lengths": pack_numbers(lengths),
        }

    for keys, documents, lanes in concat_into_blocks(
        map(assign_lanes, chunks(batches)), _BLOCK_TOKENS
    ):
        yield pa.RecordBatch.from_pylist(
            [
                build_packet(lane, keys.take(idx, 0), documents[idx])
                for lane, idx in group_by_destination(lanes)
            ]
        )


def _score_windows(
    shared: Broadcast,
    smoothing: Smoothing,
    n_shards: int,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield (document, steps) for one partition. Its trie rows must precede its window packets."""
    vocabulary, tries = Vocabulary(**shared.value), {}

    def decode_packets() -> Iterator[tuple[np.ndarray, ...]]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["keys"] is None:
                tries[row["shard"]] = row["file"], row["trie"]
                continue
            documents = np.frombuffer(row["documents"], np.int64)
            yield unpack_keys(row["keys"]), documents, unpack_numbers(row["lengths"])[0]

    def load_shard(file_name: str, trie_bytes: bytes) -> Shard:
        words = (
            memory_map_file(f"{folder}/{file_name}")
            if file_name
            else np.frombuffer(trie_bytes, np.uint64)
        )
        return Shard(words, vocabulary)

    for keys, documents, lengths in concat_into_blocks(
        decode_packets(), 2 * _BLOCK_TOKENS
    ):
        steps = np.zeros(len(keys), np.int32)
        for shard, idx in group_by_destination(assign_shards(keys, n_shards)):
            if shard in tries:
                shard_keys = keys.take(idx, 0)
                steps[idx] = smoothing.steps(
                    shard_keys, load_shard(*tries[shard]), vocabulary.mass
                )
        totals = Ragged(steps, lengths_to_offsets(lengths)).reduce()
        yield pa.record_batch([documents, totals], ["document", "steps"])


def _trie_folder(model_folder: Folder) -> str:
    """Return the mounted path of the trie folder, or an empty string for remote storage."""
    if not model_folder.is_mounted():
        return ""
    return (
        model_folder.file_system.makeQualified((model_folder / "tries").hadoop_path)
        .toUri()
        .getPath()
    )


def _build_vocabulary(counts: DataFrame, max_words: int) -> Vocabulary:
    """Build a vocabulary of the words whose count exceeds a cutoff.

    The cutoff is the lowest count, at least 1, that leaves no more than ``max_words`` words. The
    count histogram is safe to collect, as N tokens have fewer than sqrt(2N) distinct counts.
    """
    histogram = counts.groupBy("count").agg(F.count("*")).toArrow().sort_by("count")
    count, n_words = (column.to_numpy()[::-1] for column in histogram.columns)
    cutoff = int(count[np.cumsum(n_words) > max_words].max(initial=1))
    frequent = counts.where(
        (F.col("count") > cutoff) | (F.col("word") == END_HASH)
    ).toArrow()
    totals = int(count @ n_words), int(n_words.sum())
    return Vocabulary.of(
        frequent["word"].to_numpy(), frequent["count"].to_numpy(), *totals
    )


def _tune_smoothing(shards: DataFrame) -> Smoothing:
    likelihoods = shards.select(
        F.posexplode("likelihoods").alias("candidate", "likelihood")
    )
    totals = sorted(likelihoods.groupBy("candidate").sum("likelihood").collect())
    return Smoothing.tuned(np.array([total for _, total in totals]))


@dataclass(frozen=True)
class TrigramModel:
    """A trigram model persisted in a folder as the ``words`` and ``shards`` tables.

    On a mounted file system, each trie is a file that scoring tasks memory-map. Remote storage
    cannot be memory-mapped, so its tries are stored inline in ``shards``, with one shard per shelf.
    """

    folder: Folder
    words: DataFrame
    shards: DataFrame
    n_shards: int
    vocabulary: Vocabulary
    smoothing: Smoothing

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str | None = None,
        smoothing: Smoothing | None = None,
        max_words: int = 2**20,
        shard_tokens: int = 2_000_000,
    ) -> "TrigramModel":
        """Train on every row's text and save to a new folder at ``path``, or to scratch storage.

        ``max_words`` limits only the broadcast vocabulary: n-grams are stored for all words.
        Unless ``smoothing`` is given, it is tuned by the leave-one-out likelihood of all tokens.
        """
        spark = docs.sparkSession
        folder = Folder(spark, path or scratch_path(spark, "trigrams"))
        texts = docs.select(empty_if_null("text").alias("text"))
        partial_counts = map_batches(texts, _count_words, "word bigint, count bigint")
        words = write_table(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            (folder / "words").path,
        )
        vocabulary = _build_vocabulary(words, max_words)

        n_shards = max(
            ceil(vocabulary.mass / shard_tokens), spark.sparkContext.defaultParallelism
        )
        shared = spark.sparkContext.broadcast(vars(vocabulary))
        (folder / "tries").create()
        count_windows = partial(_count_windows, shared, n_shards)
        build_shard = partial(
            _build_shard, shared, _trie_folder(folder), smoothing is None
        )
        route_rare_words = partial(_route_rare_words, shared, n_shards)
        word_counts = (
            map_batches(
                texts, route_rare_words, "word bigint, shard bigint, next_shard bigint"
            )
            .transform(skew_join, words.where("count > 1"), "word")
            .transform(
                map_batches,
                _emit_word_count_packets,
                "shard bigint, words binary, counts binary",
            )
        )
        settings = {"n_shards": n_shards, "max_words": max_words}
        settings |= asdict(smoothing) if smoothing else {}
        shard_schema = (
            "n_tokens bigint, file string, trie binary, likelihoods array<double>"
        )
        shards = (
            map_batches(
                texts, count_windows, "shard bigint, keys binary, counts binary"
            )
            .unionByName(word_counts, allowMissingColumns=True)
            .repartitionById(n_shards, F.col("shard").cast("int"))
            .transform(map_batches, build_shard, shard_schema)
            .withColumn("shard", F.spark_partition_id())
            .withColumns({name: F.lit(value) for name, value in settings.items()})
        )
        shards = write_table(shards, (folder / "shards").path)
        smoothing = smoothing or _tune_smoothing(shards)
        return cls(folder, words, shards, n_shards, vocabulary, smoothing)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrigramModel":
        """Load a model saved by :meth:`fit`."""
        folder = Folder(spark, path)
        words, shards = (
            spark.read.parquet((folder / name).path) for name in ("words", "shards")
        )
        smoothing_columns = [
            name for name in asdict(Smoothing()) if name in shards.columns
        ]
        settings = shards.select("n_shards", "max_words", *smoothing_columns).first()
        n_shards, max_words, *smoothing_params = settings or (1, 0)
        vocabulary = _build_vocabulary(words, max_words)
        smoothing = (
            Smoothing(*smoothing_params)
            if smoothing_params
            else _tune_smoothing(shards)
        )
        return cls(folder, words, shards, n_shards, vocabulary, smoothing)

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self.vocabulary.n_tokens

    def score(self, docs: DataFrame, lane_tokens: int = 4_000_000) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, unigram_score, score). Scores are log10 probabilities.

        ``unigram_score`` is exact and uses add-0.5 smoothing. ``score`` is accurate to within one
        quantisation step per token. A shelf expected to receive more than ``lane_tokens`` tokens
        is split across multiple tasks.

        A null or empty text is a single end-of-text token. Every row is scored on its own text,
        including duplicates and rows with a null id. A model trained on no texts assigns every
        token probability 1.
        """
        sc = docs.sparkSession.sparkContext
        text = empty_if_null("text")
        shared = sc.broadcast(vars(self.vocabulary))
        document = F.xxhash64("doc_id", text).alias("document")
        texts = docs.select("doc_id", document, text.alias("text"))
        unigram_stats = stage(
            self._without_context(texts, shared), n_tokens=F.sum("n_tokens")
        )

        rare_words = unigram_stats.rows.select(
            "document", F.explode("rare_words").alias("word")
        )
        rare_word_corrections = skew_join(rare_words, self.words, "word").select(
            "document",
            F.lit(1).alias("known"),
            F.log10(2 * F.col("count") + 1).alias("gain"),
            (-F.log10(1 + F.col("count") / self.smoothing.bigram)).alias(
                "rare_backoff"
            ),
        )
        n_lanes = max(
            (unigram_stats["n_tokens"] or 0) / lane_tokens, sc.defaultParallelism - 1
        )
        steps = materialize(self._ask_shelves(texts, shared, n_lanes))
        totals = (
            unigram_stats.rows.select("document", F.lit(1).alias("copies"))
            .unionByName(rare_word_corrections, allowMissingColumns=True)
            .unionByName(steps, allowMissingColumns=True)
            .groupBy("document")
            .agg(
                *(
                    (F.zeroifnull(F.sum(name)) / F.sum("copies")).alias(name)
                    for name in ("known", "gain", "rare_backoff", "steps")
                )
            )
        )
        unigram_score = F.col("unigram_score") + F.col("gain")
        backoff = F.col("backoff") + F.col("rare_backoff")
        return skew_join(unigram_stats.rows, totals, "document").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("known").cast("bigint")).alias("n_known"),
            unigram_score.alias("unigram_score"),
            (unigram_score + backoff + F.col("steps") * STEP).alias("score"),
        )

    def _without_context(self, texts: DataFrame, shared: Broadcast) -> DataFrame:
        """Compute per-text statistics from the vocabulary alone, treating rare words as unknown."""
        smoothing = self.smoothing

        def compute_stats(strings: pa.Array) -> dict:
            vocabulary = Vocabulary(**shared.value)
            tokens = token_hashes(strings)
            ids = vocabulary.ids_of(tokens.values)
            counts = vocabulary.counts_of(ids)

            def sum_per_text(values: np.ndarray) -> np.ndarray:
                return Ragged(values, tokens.offsets).reduce()

            return {
                "n_tokens": tokens.lengths,
                "n_known": sum_per_text(counts > 0),
                "unigram_score": sum_per_text(
                    np.log10((counts + 0.5) / vocabulary.mass)
                ),
                "backoff": sum_per_text(smoothing.backoffs(ids, vocabulary)),
                "rare_words": tokens.where(vocabulary.is_rare(ids)).to_arrow(),
            }

        schema = (
            "n_tokens bigint, n_known bigint, unigram_score double, backoff double,"
            " rare_words array<bigint>"
        )
        stats_df = texts.withColumn("described", map_text_chunks(compute_stats, schema))
        return stats_df.select("doc_id", "document", "described.*")

    def _ask_shelves(
        self, texts: DataFrame, shared: Broadcast, extra_lanes: float
    ) -> DataFrame:
        """Score windows against the tries and return (document, steps).

        Each shelf gets one partition, plus a share of ``extra_lanes`` proportional to its number
        of training tokens.
        """
        folder = _trie_folder(self.folder)
        shelf_size = SHELF_SHARDS if folder else 1
        shards = self.shards.withColumn("shelf", F.expr(f"shard div {shelf_size}"))
        n_lanes = np.ones(ceil(self.n_shards / shelf_size), np.int64)
        for shelf, shelf_tokens in shards.groupBy("shelf").sum("n_tokens").collect():
            n_lanes[shelf] += int(extra_lanes * shelf_tokens / self.n_tokens)

        lane_offsets = lengths_to_offsets(n_lanes)
        start, end = (F.lit(lane_offsets)[F.col("shelf") + offset] for offset in (0, 1))
        lane = F.explode(F.sequence(start, end - 1)).alias("lane")
        packets = map_batches(
            texts.select("document", "text"),
            partial(_emit_window_packets, shared, self.n_shards, shelf_size, n_lanes),
            "lane bigint, keys binary, documents binary, lengths binary",
        )
        score_windows = partial(
            _score_windows, shared, self.smoothing, self.n_shards, folder
        )
        return (
            shards.select(lane, "shard", "file", "trie")
            .unionByName(packets, allowMissingColumns=True)
            .repartitionById(int(lane_offsets[-1]), F.col("lane").cast("int"))
            .sortWithinPartitions(F.isnull("shard"))
            .transform(map_batches, score_windows, "document bigint, steps bigint")
        )
