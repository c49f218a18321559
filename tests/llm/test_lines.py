"""Tests for line deduplication on handwritten documents."""

from holdgraph.llm.lines import LineDeduplicator
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, check_passthrough_columns
from tests.support import assert_rows_equal

FOOTER = "Subscribe to our école"
SHORT_LINE = "é" * 19
RARE_LINE = "a line that only two documents have"
CASES = [
    # (doc_id, input text, expected text)
    (1, f"first\n{FOOTER}\n{SHORT_LINE}\n{FOOTER}\n", f"first\n{SHORT_LINE}\n"),
    (
        2,
        f" \tSUBSCRIBE TO OUR éCOLE\r\n{SHORT_LINE}\n{RARE_LINE}",
        f"{SHORT_LINE}\n{RARE_LINE}",
    ),
    (3, FOOTER.upper(), FOOTER.upper()),
    (4, FOOTER, ""),
    (5, f"{RARE_LINE}\n{FOOTER}", RARE_LINE),
    (5, f"{RARE_LINE}\n{FOOTER}", RARE_LINE),
    (5, f"{FOOTER}\n{RARE_LINE}\nother", f"{RARE_LINE}\nother"),
    (6, f"{FOOTER}\n" * 30_000 + "end", "end"),
    (None, f"nameless\n{FOOTER}", "nameless"),
    (9, f"{FOOTER}\n{SHORT_LINE}\n{FOOTER}", f"{FOOTER}\n{SHORT_LINE}\n{FOOTER}"),
    *((-index, text, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
]


def test_duplicate_lines_are_kept_only_in_highest_doc_id(spark, either_join):
    docs = documents(spark, [case[:2] for case in CASES])
    cleaned = check_passthrough_columns(LineDeduplicator().clean(docs))
    assert_rows_equal(cleaned, [(doc_id, expected) for doc_id, _, expected in CASES])


def test_report_counts_lines_before_deduplication(spark):
    rows = [(1, FOOTER), (2, f"a\n{FOOTER}\n"), (3, FOOTER), (4, None), (5, "")]
    assert_rows_equal(
        LineDeduplicator().report(documents(spark, rows)),
        [
            (1, 1, 1, ""),
            (2, 3, 1, "a\n"),
            (3, 1, 0, FOOTER),
            (4, 1, 0, ""),
            (5, 1, 0, ""),
        ],
    )


def test_empty_input(spark):
    assert LineDeduplicator().report(documents(spark, [])).isEmpty()
