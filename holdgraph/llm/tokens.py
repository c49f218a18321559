"""Turning texts into token ids inside a task, as little-endian unsigned 32-bit numbers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdgraph.llm.arrays import lengths_to_offsets
from holdgraph.llm.texts import Texts

ID = np.dtype("<u4")

# The cache of a task starts afresh beyond this size.
_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 500
_SPACING_PROBE = " It's 42,  naïve,\tcafé!\r\n\n(one)\x0btwo...\x0cthree.four . "


def _array_from_buffers(
    kind: pa.DataType, data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _pre_tokenize(strings: pa.Array) -> Texts:
    """Detach full stops and commas from the letter before, which leaves fewer distinct words."""
    texts = Texts(strings)
    is_mark = (texts.data == ord(".")) | (texts.data == ord(","))
    cuts = np.flatnonzero(is_mark[1:] & texts.between("a", "z")[:-1]) + 1
    offsets = texts.offsets + np.searchsorted(cuts, texts.offsets)
    return Texts(
        _array_from_buffers(pa.string(), np.insert(texts.data, cuts, ord(" ")), offsets)
    )


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Whether it drops white space and cuts wherever :func:`_as_words` does."""

    def pieces(text: str) -> list[str]:
        normal = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    if tokenizer.pre_tokenizer is None:
        return False
    words = _pre_tokenize(pa.array([_SPACING_PROBE])).words().to_pylist()
    return pieces(_SPACING_PROBE) == [piece for word in words for piece in pieces(word)]


class Encoder:
    """A ``tokenizers`` definition that adds no special tokens and never truncates or pads.

    A tokenizer that splits into words gives a text the ids of its words. Each distinct word is
    then encoded only once, which is many times faster. Any other is given whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _splits_on_word_boundaries(self._tokenizer)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [at for token, at in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._forget()

    def encode(self, strings: pa.Array) -> pa.BinaryArray:
        if not self.by_word:
            encoded = [
                self._encode_text(text).tobytes() for text in strings.to_pylist()
            ]
            return pa.array(encoded, pa.binary())
        texts = _pre_tokenize(strings)
        words = texts.words().dictionary_encode()
        per_word = self._ids_of(words.dictionary).take(words.indices)
        offsets = lengths_to_offsets(pc.binary_length(per_word).to_numpy())
        return _array_from_buffers(
            pa.binary(), per_word.buffers()[2], offsets[texts.word_offsets]
        )

    def _encode_text(self, text: str) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, ID)

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Tokens that mark the end of a word spare plain words the tracking of positions."""
        listed = words.to_pylist()
        if self._ends_word.any() and pc.all(pc.utf8_is_alpha(words)).as_py():
            ids = self._encode_text(" ".join(listed))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return _array_from_buffers(
                    pa.binary(), ids, np.append(0, ends) * ID.itemsize
                )
        encoded = self._tokenizer.encode(
            listed, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return _array_from_buffers(
            pa.binary(), np.array(encoded.ids, ID), offsets * ID.itemsize
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _ids_of(self, words: pa.StringArray) -> pa.BinaryArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(places < 0)
        missing = missing[
            pc.sort_indices(pc.utf8_is_alpha(words.take(missing))).to_numpy()
        ]
        places[missing] = len(self._words) + np.arange(len(missing))
        new = words.take(missing)
        calls = (
            new[at : at + _WORDS_PER_CALL] for at in range(0, len(new), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, calls)])
        self._words = pa.concat_arrays([self._words, new])
        return self._ids.take(places)
