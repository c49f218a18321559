"""Tests for decontamination against a brute-force comparison of every n-gram with every item."""

import re

import pytest
from pyspark.sql import functions as F

from holdgraph.llm import contamination
from holdgraph.llm.contamination import Decontaminator
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    check_passthrough_columns,
    generate_text,
)
from tests.support import assert_rows_equal, table

QUESTION = generate_text("question", 30)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[10:])),
    (3, "What is 6*7?"),
    (4, "Zürich"),
    (5, None),
    (6, "?!"),
    (None, "an item without an id"),
]
QUESTION_13_GRAM = " ".join(QUESTION.split()[:13])
ROWS = [
    (1, f"{generate_text(1, 20)} {QUESTION} {generate_text(2, 5)}"),
    (2, ",\n".join(QUESTION.replace("a", "A").split()[3:18])),
    (3, " ".join(QUESTION.split()[:12])),
    (4, "so WHAT is 6-7 in zürich, not ZÜRICH; what is 6"),
    (5, f"{QUESTION_13_GRAM} q {generate_text(5, 246)}"),
    (6, f"{QUESTION_13_GRAM} q {generate_text(6, 247)}"),
    (7, f"{generate_text(7, 60_000)} {QUESTION}"),
    (8, "Zürich Zürich"),
    (8, "another text of the same id"),
    (None, "An item without an ID."),
    *((-index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
]


def plain_words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(text) -> tuple:
    words = plain_words(text)
    hits = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = plain_words(item)
        n = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + n]) for start in range(len(item) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hits.update(range(start, start + n))
                item_ids.add(item_id)
    return (
        len(words),
        len(hits),
        sorted(item_ids - {None}),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return table(spark, "item_id bigint, text string", BENCHMARK_ITEMS).withColumn(
        "words", F.lit(0)
    )


@pytest.mark.parametrize("broadcast_ngrams", [1000, 8])
def test_report_matches_brute_force_with_one_or_many_blocks(
    spark, benchmark, broadcast_ngrams
):
    decontaminator = Decontaminator(benchmark, broadcast_ngrams=broadcast_ngrams)
    report = decontaminator.report(documents(spark, ROWS + ROWS[:2])).drop("spans")
    assert_rows_equal(report, [(doc_id, *brute_force(text)) for doc_id, text in ROWS])


def test_hash_collisions_cause_no_false_positives(spark, benchmark, monkeypatch):
    monkeypatch.setattr(
        contamination.F, "xxhash64", lambda *columns: F.lit(0).cast("bigint")
    )
    report = Decontaminator(benchmark).report(documents(spark, ROWS[:4])).drop("spans")
    assert_rows_equal(
        report, [(doc_id, *brute_force(text)) for doc_id, text in ROWS[:4]]
    )


def test_only_contaminated_rows_are_dropped(spark, benchmark, either_join):
    rows = ROWS + ROWS[:3]
    cleaned = check_passthrough_columns(
        Decontaminator(benchmark).drop_documents(documents(spark, rows))
    )
    assert_rows_equal(cleaned, [row for row in rows if not brute_force(row[1])[-1]])


def test_cut_spans_preserves_surrounding_text(spark, benchmark):
    cases = [
        (
            f"Before: {QUESTION}. Between, what is 6*7?! After\n",
            "Before: Between, After\n",
        ),
        ("(Zürich Zürich) End", "(End"),
        (QUESTION, ""),
        ("Left  alone. ", "Left  alone. "),
        (None, None),
    ]
    docs = documents(spark, [(1, text) for text, _ in cases])
    cleaned = check_passthrough_columns(Decontaminator(benchmark).cut_spans(docs))
    assert_rows_equal(cleaned, [(1, text) for _, text in cases])


def test_empty_tables(spark, benchmark):
    assert Decontaminator(benchmark).report(documents(spark, [])).isEmpty()
    report = Decontaminator(benchmark.limit(0)).report(
        documents(spark, [(1, QUESTION)])
    )
    assert_rows_equal(report, [(1, 30, 0, [], [], False)])


def test_word_regex_splits_only_on_ascii_separators_and_uses_no_ranges(spark):
    codes = [*range(300), 0x2028, 0x1F600]
    docs = documents(spark, [(code, f"a{chr(code)}b") for code in codes])
    report = Decontaminator(
        table(spark, "item_id bigint, text string", [(1, "c")])
    ).report(docs)
    expected = [
        (code, 2 if code < 128 and not chr(code).isalnum() else 1) for code in codes
    ]
    assert_rows_equal(report.select("doc_id", "n_words"), expected)
    assert "-" not in contamination._WORD
