"""Batch n-grams into compressed rows, cutting shuffle size to a fifth of one row per n-gram."""

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

from holdgraph.llm.arrays import runs
from holdgraph.llm.trie import ID_MASK


def pack_numbers(*columns: np.ndarray) -> bytes:
    """Compress columns of unsigned 32-bit integers, one byte plane at a time."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = []
    for column in columns:
        values = column.astype(np.uint32)
        for shift in range(0, 32, 8):
            blocks.append(
                compressor.compress((values >> shift).astype(np.uint8).tobytes())
            )
            blocks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*blocks, compressor.flush()])


def unpack_numbers(packet: bytes, n_columns: int = 1) -> np.ndarray:
    decompressed = zstandard.ZstdDecompressor().decompressobj().decompress(packet)
    byte_planes = np.frombuffer(decompressed, np.uint8).reshape(n_columns, 4, -1)
    values = byte_planes[:, 3].astype(np.uint32)
    for plane in (2, 1, 0):
        values <<= 8
        values |= byte_planes[:, plane]
    return values.astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Compress rows of three 64-bit IDs, storing each in 32 bits where possible.

    The few IDs that overflow are replaced by a 0 sentinel and appended at full width.
    """
    is_overflow = keys.view(np.uint64) >= ID_MASK
    encoded_ids = keys.astype(np.uint32) + 1
    encoded_ids[is_overflow] = 0
    packed = pack_numbers(*encoded_ids.T)
    overflow = zstandard.compress(keys[is_overflow].tobytes(), 1)
    return len(packed).to_bytes(8) + packed + overflow


def unpack_keys(packet: bytes) -> np.ndarray:
    overflow_offset = 8 + int.from_bytes(packet[:8])
    keys = np.stack(unpack_numbers(packet[8:overflow_offset], 3), axis=1)
    keys -= 1
    keys[keys < 0] = np.frombuffer(
        zstandard.decompress(packet[overflow_offset:]), np.int64
    )
    return keys


def concat_into_blocks(
    batches: Iterable[tuple[np.ndarray, ...]], block_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate array tuples into blocks whose first array has about ``block_size`` entries."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= block_size:
            block = [np.concatenate(arrays) for arrays in zip(*buffer, strict=True)]
            buffer, n_buffered = [], 0
            yield block
    if buffer:
        yield [np.concatenate(arrays) for arrays in zip(*buffer, strict=True)]


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct destination with its indices in ascending order."""
    downcast = destinations.astype(np.min_scalar_type(destinations.max()))
    order = np.argsort(downcast, kind="stable")
    starts, _ = runs(downcast[order])
    return zip(
        downcast[order[starts]].tolist(), np.split(order, starts[1:]), strict=True
    )
