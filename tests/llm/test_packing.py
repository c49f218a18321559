"""Round-trip tests for sequence packing against the tokenizer's output on full texts."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from holdgraph.llm import tokens
from holdgraph.llm.corpus import tokenizer_file
from holdgraph.llm.packing import (
    assemble_sequences,
    build_packing_manifest,
    pack_documents,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal

END, PAD = 1, 0
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 1,234.5 -- don't <|endoftext|>go e\u0301 \u0301x ΟΔΟΣ a.'s b,.! it's.",
    *(generate_text(seed, 3 * seed) for seed in range(20)),
]


def ids_in(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == name.startswith("word")
    for text in TEXTS[1:]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        encoded = encoder.encode(pa.array([text, "", text])).to_pylist()
        assert list(map(ids_in, encoded)) == [expected, [], expected]


def test_sequences_are_full_and_contain_each_token_once(spark):
    rows = [*enumerate(TEXTS), (3, "one"), (None, "no id")]
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    pieces_df = pack_documents(
        documents(spark, rows, partitions=40), tokenizer_file(), END, length=100
    )

    unpacked, global_offset = [], 0
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert divmod(global_offset, 100) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(ids_in(piece.ids)) <= 100 - piece.offset
        if piece.start == 0:
            unpacked.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (unpacked[-1][0], len(unpacked[-1][2]))
        unpacked[-1][2].extend(ids_in(piece.ids))
        global_offset += piece.length
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        unpacked, [(doc_id, len(ids) + 1, [*ids, END]) for doc_id, ids in encoded]
    )

    checksums = [(zlib.crc32(piece.ids),) for piece in pieces_df.collect()]
    assert_rows_equal(build_packing_manifest(pieces_df).select("ids_crc32"), checksums)


@pytest.mark.parametrize(
    ("n_documents", "last"), [(11, [END] * 3 + [PAD] * 5), (12, [END] * 4)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_documents, last
):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(n_documents)])
    sequences_df = assemble_sequences(
        pack_documents(docs_df, tokenizer_file(), END, 8), PAD, 8
    ).orderBy("sequence_id")
    first, second = sequences_df.collect()
    assert (ids_in(first.ids), ids_in(second.ids)) == ([END] * 8, last)
    assert [boundary.offset for boundary in first.boundaries] == list(range(8))


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), tokenizer_file(), END).isEmpty()
