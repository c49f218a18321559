"""Per-text statistics used by quality rules and as model features."""

from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdgraph.llm.arrays import HASH_MULTIPLIER, runs
from holdgraph.llm.columns import WHITESPACE
from holdgraph.llm.texts import Texts

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    _, run_lengths = runs(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = np.repeat(run_lengths > 1, run_lengths)
    return is_duplicate


class Measures:
    """Lazily computed text statistics. Each measure is an array with one entry per text."""

    def __init__(self, strings: pa.Array):
        self._strings = strings

    def of_rows(self, row_indices: np.ndarray) -> "Measures":
        """Return the measures for a subset of rows, reusing any cached values."""
        subset = Measures(self._strings.take(row_indices))
        for name, values in vars(self).items():
            if not name.startswith("_"):
                setattr(subset, name, values[row_indices])
        return subset

    @cached_property
    def _texts(self) -> Texts:
        return Texts(self._strings)

    def count_of(self, characters: str) -> np.ndarray:
        """Count occurrences of ``characters``, which must be ASCII and exclude the space."""
        masks = (self._texts.data == code for code in characters.encode("ascii"))
        return self._texts.count_bytes(reduce(np.logical_or, masks))

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words, delimited by ASCII whitespace."""
        return self._texts.n_words

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return self._texts.count_bytes(
            ~(self._texts.is_space | self._texts.is_continuation)
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of symbol characters typical of markup and navigation menus."""
        return self.count_of(SYMBOLS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._texts.count_bytes(self._texts.between("A", "Z"))

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._texts.count_bytes(self._texts.between("0", "9"))

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Number of ASCII letters plus all non-ASCII code points."""
        is_other_letter = self._texts.between("a", "z") | self._texts.between(
            "\xc0", "\xff"
        )
        return self.n_capitals + self._texts.count_bytes(is_other_letter)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self.count_of("\n") + 1

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        line_lists = pc.split_pattern(self._strings, "\n")
        lines = line_lists.flatten()
        text_idx = pc.list_parent_indices(line_lists).to_numpy()
        has_word = pc.binary_length(pc.ascii_ltrim(lines, WHITESPACE)).to_numpy() > 0
        keys = np.sort(
            (text_idx << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
        )
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(line_lists)
        )

    @cached_property
    def n_echo_words(self) -> np.ndarray:
        """Number of words that repeat the immediately preceding word."""
        texts = self._texts
        matches_previous = texts.word_hashes == np.roll(texts.word_hashes, 1)
        return texts.by_text(matches_previous & ~texts.is_first_word).reduce()

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a 5-gram that occurs more than once in the same text."""
        texts = self._texts
        keys = (
            texts.window_hashes(REPEAT_WORDS)
            + texts.text_of_word.view(np.uint64) * HASH_MULTIPLIER
        )
        starts_repeat = _duplicate_mask(keys) & (texts.words_left >= REPEAT_WORDS)
        covered = starts_repeat.copy()
        for offset in range(1, REPEAT_WORDS):
            covered[offset:] |= starts_repeat[:-offset]
        return texts.by_text(covered).reduce()
