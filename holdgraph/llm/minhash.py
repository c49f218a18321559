"""MinHash primitives for near-duplicate detection: shingling, signatures and candidate matching."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdgraph.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    factorize,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from holdgraph.llm.texts import Texts

SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"
SHINGLES_SCHEMA = "n_shingles bigint, shingles array<bigint>"


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive words with A-Z lowercased, or all words of a shorter
    text. Two signatures collide in each of their ``n_coordinates`` with probability equal to the
    similarity. ``miss_chance`` bounds the false negative rate for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_coordinates: int = 64
    miss_chance: float = 1e-7

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates required for an exact comparison."""
        n, p = self.n_coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_chance for probability in binomial_cdf)
        )

    @property
    def slack(self) -> float:
        """Maximum ratio of unshared to shared shingles in a match, plus a rounding tolerance."""
        return (100 - self.min_percent) / self.min_percent + 1e-9

    def shingle_sets(self, strings: pa.Array) -> Ragged:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        texts = Texts(pc.ascii_lower(strings))
        is_shingle = (texts.words_left >= self.shingle_words) | texts.is_first_word
        shingles = texts.by_text(texts.window_hashes(self.shingle_words)).where(
            is_shingle
        )
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return shingles.where(is_first_occurrence)

    def shingles(self, strings: pa.Array) -> dict:
        """Return the size and hashes of each text's shingle set."""
        sets = self.shingle_sets(strings)
        signed_hashes = Ragged(sets.values.view(np.int64), sets.offsets)
        return {"n_shingles": sets.lengths, "shingles": signed_hashes.to_arrow()}

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return a signature per non-empty set. Each entry packs a coordinate and its min hash."""
        coordinates = np.arange(self.n_coordinates, dtype=np.uint64)
        starts = sets.offsets[:-1][sets.lengths > 0]
        permutations = mix64((coordinates + 1) * HASH_MULTIPLIER) | 1
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(sets.values * multiplier, starts)
                for multiplier in permutations
            ]
        )
        return (min_hashes - min_hashes % self.n_coordinates + coordinates).view(
            np.int64
        )

    def sketch(self, strings: pa.Array) -> dict:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        sets = self.shingle_sets(strings)
        offsets = lengths_to_offsets((sets.lengths > 0) * self.n_coordinates)
        return {
            "n_shingles": sets.lengths,
            "digest": [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
            "signature": Ragged(self.signatures(sets).ravel(), offsets).to_arrow(),
        }

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the (src, dst) edges that merge clusters within a tile.

        ``tile`` has columns (doc_id, text, prefix, cluster, probes). Each probe row collects
        candidates from the posting lists of its prefix, excluding its own cluster. Candidates with
        enough collisions across the full signature are verified by exact Jaccard similarity.
        """
        sets = self.shingle_sets(tile["text"])
        signatures = self.signatures(sets)
        sizes = sets.lengths
        min_collisions = self.min_collisions
        distinct_hashes, codes = factorize(sets.values)
        shingles = Ragged(codes, sets.offsets)
        posting_lists = _PostingLists(tile["prefix"].combine_chunks())
        doc_ids = tile["doc_id"].to_numpy()
        cluster_ids = tile["cluster"].to_numpy().copy()

        edges = []
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            candidates = np.flatnonzero(
                posting_lists.meets(probe) & (cluster_ids != cluster_ids[probe])
            )
            candidates = candidates[
                np.sum(signatures[candidates] == signatures[probe], axis=1)
                >= min_collisions
            ]
            in_probe = np.zeros(len(distinct_hashes), bool)
            in_probe[shingles[probe]] = True
            candidate_codes = codes[
                concat_ranges(sets.offsets[candidates], sizes[candidates])
            ]
            intersection_sizes = Ragged(
                in_probe[candidate_codes], lengths_to_offsets(sizes[candidates])
            ).reduce()
            union_sizes = sizes[probe] + sizes[candidates] - intersection_sizes
            for neighbor in candidates[
                100 * intersection_sizes >= self.min_percent * union_sizes
            ]:
                if cluster_ids[neighbor] != cluster_ids[probe]:
                    edges.append((doc_ids[probe], doc_ids[neighbor]))
                    cluster_ids[cluster_ids == cluster_ids[neighbor]] = cluster_ids[
                        probe
                    ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )


class _PostingLists:
    """Inverted index from each (coordinate, value) key to the rows whose prefix contains it."""

    def __init__(self, prefixes: pa.ListArray):
        lengths = prefixes.value_lengths().to_numpy()
        self._prefixes = Ragged(
            prefixes.flatten().to_numpy(), lengths_to_offsets(lengths)
        )
        order = np.argsort(self._prefixes.values)
        self._keys, self._rows = (
            self._prefixes.values[order],
            self._prefixes.rows[order],
        )

    def meets(self, row: int) -> np.ndarray:
        """Return a boolean mask of the rows that share a posting list with ``row``."""
        starts = np.searchsorted(self._keys, self._prefixes[row])
        ends = np.searchsorted(self._keys, self._prefixes[row], "right")
        is_candidate = np.zeros(len(self._prefixes), bool)
        is_candidate[self._rows[concat_ranges(starts, ends - starts)]] = True
        return is_candidate
