"""Vectorised word-level operations on batches of texts, for use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdgraph.llm.arrays import HASH_MULTIPLIER, Ragged, mix64, lengths_to_offsets
from holdgraph.llm.columns import empty_if_null

# Process texts in chunks of about this size so the arrays fit in the CPU cache. A single text is
# never split, so memory use is bounded by the larger of the chunk size and the longest text.
CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 64
# By default a batch can reach 64 MB, and both the JVM and the Python worker hold copies of it.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Texts:
    """A batch of non-null texts stored as one UTF-8 byte array, with a space after each text.

    Words are delimited by ASCII whitespace. Per-word arrays are flattened across all texts; use
    :meth:`by_text` to group them into one row per text.
    """

    def __init__(self, strings: pa.Array | pa.ChunkedArray):
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        self.strings = strings.cast(pa.string())
        space_terminated = pc.binary_join_element_wise(self.strings, "", " ")
        self.offsets = lengths_to_offsets(pc.binary_length(space_terminated).to_numpy())
        self.data = np.frombuffer(
            space_terminated.buffers()[2] or b"", np.uint8, self.offsets[-1]
        )

    def __len__(self) -> int:
        return len(self.strings)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int32).astype(np.int64)

    @cached_property
    def is_space(self) -> np.ndarray:
        return (self.data == ord(" ")) | self.between("\t", "\r")

    @cached_property
    def is_continuation(self) -> np.ndarray:
        """Mask of UTF-8 continuation bytes."""
        return self.between("\x80", "\xbf")

    @cached_property
    def word_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte offsets of each word in ``data``."""
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        return boundaries[0::2].copy(), boundaries[1::2].copy()

    @cached_property
    def word_offsets(self) -> np.ndarray:
        return np.searchsorted(self.word_bytes[0], self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def words_left(self) -> np.ndarray:
        """Number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.word_offsets[1:], self.n_words) - np.arange(
            self.word_offsets[-1]
        )

    @cached_property
    def is_first_word(self) -> np.ndarray:
        return np.diff(self.text_of_word, prepend=-1) > 0

    def by_text(self, word_values: np.ndarray) -> Ragged:
        return Ragged(word_values, self.word_offsets)

    def words(self) -> pa.StringArray:
        starts, ends = self.word_bytes
        offsets = pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32))
        data = pa.py_buffer(self.data[~self.is_space])
        return pa.StringArray.from_buffers(len(starts), offsets, data)

    def code_points_before(self, byte_pos: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within each text."""
        continuations = np.flatnonzero(self.is_continuation)
        start = self.offsets[np.searchsorted(self.offsets, byte_pos, "right") - 1]
        n_skipped = np.searchsorted(continuations, byte_pos) - np.searchsorted(
            continuations, start
        )
        return byte_pos - start - n_skipped

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """64-bit hash of each word, vectorised across words in 8-byte blocks."""
        starts, ends = self.word_bytes
        lengths = ends - starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_block(start: np.ndarray, n_left: np.ndarray) -> np.ndarray:
            return blocks[start] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)]

        hashes = mix64(
            read_block(starts, lengths) ^ (lengths.view(np.uint64) * HASH_MULTIPLIER)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            n_left = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ read_block(starts[pending] + offset, n_left)
            )
            pending = pending[n_left > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[starts[i] : ends[i]])
        return hashes

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at its text's end."""
        hashes = self.word_hashes.copy()
        for shift in range(1, width):
            hashes *= HASH_MULTIPLIER
            hashes[:-shift] += self.word_hashes[shift:] * (
                self.words_left[:-shift] > shift
            )
        return mix64(hashes)


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their non-null ``text`` column."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[rows] for rows in _chunk_slices(batch["text"], chunk_bytes)
            )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` on small batches, then release unused memory since workers are reused."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_text_chunks(
    function: Callable[[pa.Array], Mapping],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map ``text`` to a struct column; ``function`` returns one array per field for each chunk."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct(columns: Mapping) -> pa.StructArray:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = _chunk_slices(texts, chunk_bytes)
        return pa.concat_arrays([to_struct(function(texts[rows])) for rows in slices])

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(
        empty_if_null("text")
    )
