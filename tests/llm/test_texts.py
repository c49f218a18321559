"""Tests for vectorised text operations and metrics against pure-Python references."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdgraph.llm.measures import Measures
from holdgraph.llm.texts import Texts, chunks
from tests.llm.corpora import split_words

TEXT_FRAGMENTS = [
    *"aAb1é\U0001f600#|\x00 \n\t\r\x0b\x0c\x1c\xa0",
    "a a a a a ",
    "x" * 8,
    "y" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


def count_words_in_repeated_ngrams(words: list[str]) -> int:
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    return len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_offsets_and_hashes_match_reference(strings):
    texts = Texts(pa.array(["skipped", *strings])[1:])
    words = [word for text in strings for word in split_words(text)]
    assert texts.words().to_pylist() == words
    hashes = texts.word_hashes.tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
    spans = [
        match.span() for text in strings for match in re.finditer(r"[^ \t-\r]+", text)
    ]
    assert (
        list(zip(*map(texts.code_points_before, texts.word_bytes), strict=True))
        == spans
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_measures_match_reference(strings):
    measures = Measures(pa.array(strings, pa.string()))
    for i, text in enumerate(strings):
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        assert measures.n_words[i] == len(words)
        assert measures.word_chars[i] == len("".join(words))
        assert measures.n_symbols[i] == len(re.findall("[#*$%&|<>]", text))
        assert measures.n_dup_lines[i] == len(lines) - len(set(lines))
        assert measures.n_repeat_words[i] == count_words_in_repeated_ngrams(words)
        assert measures.n_echo_words[i] == sum(map(str.__eq__, words, words[1:]))


def test_chunks_are_size_bounded_and_do_not_split_texts():
    strings = [
        "a" * size for size in np.random.default_rng(0).integers(0, 900, 200)
    ] + ["b" * 9000]
    batch = pa.record_batch({"text": strings})
    text_chunks = [chunk["text"].to_pylist() for chunk in chunks([batch], 2000)]
    assert sum(text_chunks, []) == strings
    assert all(len("".join(chunk[1:])) < 2000 for chunk in text_chunks)
