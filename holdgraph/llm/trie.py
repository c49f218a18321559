"""An Elias-Fano encoded trie of word-id sequences, with an integer value at every node.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(SIGIR 2017). Each level stores a parent's children contiguously and in sorted order. Offsetting
their ids by the last value of the previous sibling group makes the level monotonically increasing,
so a child is found by a successor search relative to its group's offset. Node values have low
cardinality, so they are dictionary-encoded.
"""

import numpy as np

from holdgraph.llm.arrays import factorize, lengths_to_offsets, runs
from holdgraph.llm.elias_fano import EliasFano, PackedInts, join_parts, split_parts

# A path packs the parent's index within its level above a word id of this many bits.
ID_BITS = 32
ID_MASK = 2**ID_BITS - 1


def encode_level(paths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode one trie level from the sorted, distinct paths to its nodes."""
    starts, n_children = runs(paths >> ID_BITS)
    ids = (paths & ID_MASK) + 1
    ids += np.repeat(lengths_to_offsets(ids[starts + n_children - 1])[:-1], n_children)
    distinct_values, codes = factorize(values.astype(np.int64))
    return join_parts(
        EliasFano.encode(np.append(starts, len(paths))),
        EliasFano.encode(np.append(0, ids)),
        PackedInts.encode(codes),
        distinct_values.view(np.uint64),
    )


class _Level:
    def __init__(self, words: np.ndarray):
        pointers, ids, codes, values = split_parts(words)
        self._pointers = EliasFano(pointers)
        self._ids = EliasFano(ids)
        self._places = PackedInts(codes)
        self._values = values.view(np.int64)

    def values(self, nodes: np.ndarray) -> np.ndarray:
        return self._values[self._places[nodes]]

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, id) pair, or -1 if there is none.

        Most parents have a single child, so the first child is checked before searching.
        """
        starts, run_lengths = runs(parents)
        first, end = self._pointers.with_next(parents[starts])
        base, min_id = self._ids.with_next(first)
        run_indices = np.repeat(np.arange(len(starts)), run_lengths)
        first, end, base, min_id = (
            array.take(run_indices) for array in (first, end, base, min_id)
        )
        targets = base + ids + 1
        nodes = np.where(targets == min_id, first, -1)
        pending = np.flatnonzero((targets > min_id) & (end - first > 1))
        positions, is_match = self._ids.successor(targets[pending])
        nodes[pending] = np.where(
            is_match & (positions <= end[pending]), positions - 1, -1
        )
        return nodes


class Trie:
    """A trie whose levels were serialised by :func:`join_parts` and are searched in place."""

    def __init__(self, words: np.ndarray):
        self._levels = [_Level(level) for level in split_parts(words)]

    def path_values(self, keys: np.ndarray) -> np.ndarray:
        """Return the value at each level along each key's path, or 0 for a missing prefix."""
        values = np.zeros((len(self._levels), len(keys)), np.int64)
        nodes = np.zeros(len(keys), np.int64)
        # Sort the keys so that shared prefixes are adjacent and looked up only once.
        active_rows = np.argsort(keys[:, 0] << ID_BITS | keys[:, 1])
        for level, ids, level_values in zip(self._levels, keys.T, values, strict=True):
            paths = nodes << ID_BITS | ids[active_rows]
            starts, run_lengths = runs(paths)
            children = level.children(nodes[starts], paths[starts] & ID_MASK)
            found = children >= 0
            active_rows = active_rows[np.repeat(found, run_lengths)]
            nodes = np.repeat(children[found], run_lengths[found])
            level_values[active_rows] = np.repeat(
                level.values(children[found]), run_lengths[found]
            )
        return values


def memory_map_file(path: str) -> np.ndarray:
    """Memory-map a file so that pages are read on demand and shared between tasks."""
    return np.asarray(np.memmap(path, np.uint64, "r"))
