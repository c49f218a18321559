"""Map-side connected components over the edges within a single partition."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Process edges in chunks of this size to bound task memory regardless of partition size.
CHUNK_EDGES = 2_000_000


def _min_component_labels(src: np.ndarray, other: np.ndarray, n_ids: int) -> np.ndarray:
    """Label each vertex index in ``range(n_ids)`` with the smallest index in its component."""
    labels = np.arange(n_ids)
    while len(src):
        np.minimum.at(labels, np.maximum(src, other), np.minimum(src, other))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        labels_differ = labels[src] != labels[other]
        src = labels[src[labels_differ]]
        other = labels[other[labels_differ]]
    return labels


def _find_chunk_representatives(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    ids = endpoints.dictionary.take(rank_order)
    labels = _min_component_labels(
        *np.argsort(rank_order)[codes].reshape(2, -1), len(ids)
    )
    return pa.record_batch([ids, ids.take(labels)], ["id", "into"])


def best_connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each id to the best-ranked id connected to it within a chunk.

    Reads (src, dst, src_rank, dst_rank) batches and yields (id, into) batches.
    """
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= CHUNK_EDGES:
            yield _find_chunk_representatives(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _find_chunk_representatives(pa.Table.from_batches(chunk))


# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
