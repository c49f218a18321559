"""Compressed integer sequences that support vectorised random access without decompression.

Each is stored as a single array of 64-bit words, which may be a view of a memory-mapped file.
"""

from functools import cached_property

import numpy as np

from holdgraph.llm.arrays import lengths_to_offsets, runs

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Entry 8 * b + k is the position of the k-th set bit of the byte b.
_SELECT_IN_BYTE = (
    np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").astype(np.uint8).ravel()
)
_PACK_CHUNK_SIZE = 2**16


def join_parts(*parts: np.ndarray) -> np.ndarray:
    """Concatenate word arrays, prefixed by a header with their count and lengths."""
    return np.concatenate([np.array([len(parts), *map(len, parts)], np.uint64), *parts])


def split_parts(words: np.ndarray) -> list[np.ndarray]:
    """Return views of the arrays concatenated by :func:`join_parts`."""
    n_parts = int(words[0])
    return np.split(words[1 + n_parts :], np.cumsum(words[1:n_parts], dtype=np.int64))


class PackedInts:
    """Integers bit-packed as deltas from their minimum, at the smallest width (up to 57 bits)."""

    def __init__(self, words: np.ndarray):
        self._smallest, self._width = words[:2].view(np.int64).tolist()
        self._words = words[2:]
        self._next_words = words[3:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        width = (int(values.max(initial=min_value)) - min_value).bit_length()
        words = np.zeros(len(values) * width // 64 + 4, np.uint64)
        words[:2] = np.array([min_value, width]).view(np.uint64)
        for start in range(0, len(values), _PACK_CHUNK_SIZE):
            deltas = (values[start : start + _PACK_CHUNK_SIZE] - min_value).astype(
                np.uint64
            )
            bit_offset = np.arange(start, start + len(deltas)) * width
            word_idx = 2 + (bit_offset >> 6)
            shift = (bit_offset & 63).view(np.uint64)
            np.add.at(words, word_idx, deltas << shift)
            np.add.at(words, word_idx + 1, deltas >> 1 >> (63 - shift))
        return words

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._width
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        deltas = self._words.take(word_idx) >> shift
        deltas |= self._next_words.take(word_idx) << (64 - shift)
        deltas &= (1 << self._width) - 1
        return deltas.view(np.int64) + self._smallest

    def bisect(
        self, start: np.ndarray, end: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each sorted range for the index of the first value >= its target.

        Ranges are sorted by iteration count, so the active searches form a contiguous slice.
        """
        sizes = end - start
        n_iterations = np.frexp(sizes)[1].astype(np.uint8)
        order = np.argsort(n_iterations, kind="stable")
        lo = start.take(order)
        sizes = sizes.take(order)
        targets = targets.take(order)
        for n_done in np.cumsum(np.bincount(n_iterations))[:-1]:
            half = sizes[n_done:] >> 1
            lo[n_done:] += (self[lo[n_done:] + half] < targets[n_done:]) * (
                sizes[n_done:] - half
            )
            sizes[n_done:] = half
        indices = np.empty_like(lo)
        indices[order] = lo
        return indices


class EliasFano:
    """Elias-Fano encoding of sorted non-negative integers, in about 2 + log2(mean gap) bits each.

    The low bits of each value are bit-packed. The high bits identify its bucket, and a bit vector
    has a 0 at the start of every bucket, followed by a 1 for each value in that bucket.
    """

    def __init__(self, words: np.ndarray):
        header, lows, self._bits = split_parts(words)
        self._low_width, self._n_buckets = header.tolist()
        self._lows = PackedInts(lows)
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._bits))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return np.arange(0, 64 * len(self._ones_before), 64) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values``, which must not be empty, as an array of words."""
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        n_buckets = (int(values[-1]) >> low_width) + 1
        bits = np.zeros(((n_buckets + len(values)) // 64 + 2) * 64, bool)
        bits[(values >> low_width) + np.arange(1, len(values) + 1)] = True
        return join_parts(
            np.array([low_width, n_buckets], np.uint64),
            PackedInts.encode(values & (1 << low_width) - 1),
            np.packbits(bits, bitorder="little").view(np.uint64),
        )

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        bucket = self._select(index, ones=True) - index - 1
        return bucket << self._low_width | self._lows[index]

    def with_next(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``index`` and ``index + 1``."""
        position, next_position = self._select_two(index, ones=True)
        return (
            (position - index - 1) << self._low_width | self._lows[index],
            (next_position - index - 2) << self._low_width | self._lows[index + 1],
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._low_width, self._n_buckets)
        low_bits = targets & (1 << self._low_width) - 1
        run_starts, run_lengths = runs(bucket)
        bucket = bucket.take(run_starts)
        start_bit, end_bit = self._select_two(bucket, ones=False)
        start = np.repeat(start_bit - bucket, run_lengths)
        end = np.repeat(end_bit - bucket - 1, run_lengths)
        index = self._lows.bisect(start, end, low_bits)
        return index, (index < end) & (self._lows[index] == low_bits)

    def _select_two(
        self, rank: np.ndarray, ones: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`_select` for ``rank`` and ``rank + 1``, which usually share a word."""
        position = self._select(rank, ones)
        word = self._bits.take(position >> 6)
        rest = (word if ones else ~word) >> ((position & 63) + 1).view(np.uint64)
        next_position = position + np.bitwise_count(rest ^ (rest - 1))
        misses = np.flatnonzero(rest == 0)
        next_position[misses] = self._select(rank[misses] + 1, ones)
        return position, next_position

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1 bit (0 bit if ``ones`` is false) of zero-based ``rank``."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(prefix_counts, rank, "right") - 1
        word = self._bits[word_idx] if ones else ~self._bits[word_idx]
        local_rank = (rank - prefix_counts[word_idx]).astype(np.uint8)
        position = np.zeros(len(word_idx), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(word.astype(half_dtype))
            in_upper_half = (local_rank >= lower_popcount).view(np.uint8)
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            local_rank -= lower_popcount * in_upper_half
            position += shift
            word = (word >> shift).astype(half_dtype)
        return 64 * word_idx + (
            position + _SELECT_IN_BYTE.take(word.astype(np.uint16) << 3 | local_rank)
        )
