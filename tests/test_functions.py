"""Tests for ID encoding, parsing and other column expressions."""

from datetime import date
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdgraph.functions import parsing
from holdgraph.functions.ids import encode_id, id_text, institution_key, legal_rep_key
from holdgraph.functions.text import comparable
from holdgraph.functions.times import utc_day, utc_midnight
from tests.support import assert_rows_equal, day, table, collect_tuples


def apply_column_functions(spark, texts, *functions):
    """Apply each column function to the input strings and return one result tuple per string."""
    columns = (
        function(F.col("text")).alias(f"c{n}") for n, function in enumerate(functions)
    )
    return collect_tuples(table(spark, "text string", zip(texts)).select(*columns))


def test_encodes_known_ids(spark):
    encoders = encode_id, partial(encode_id, keep_digits=True)
    assert apply_column_functions(
        spark, ["E001", "P77", "123", "12a国z", ""], *encoders
    ) == [
        (111111111169484849, 111111111111169001),
        (111111111111805555, 111111111111118077),
        (111111111111495051, 111111111111111123),
        (111149509722269122, 111111129722269122),
        (111111111111111111, 111111111111111111),
    ]
    legal_rep_ids = apply_column_functions(
        spark, ["E001"], lambda key: encode_id(legal_rep_key(key))
    )
    assert legal_rep_ids == [(111111116948484949,)]
    institution_ids = apply_column_functions(
        spark, ["Acme"], lambda name: encode_id(institution_key(name, F.lit("R9")))
    )
    assert institution_ids == [(149494898101998257,)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(max_size=25) | st.text("09az~ \t\x7fé", min_size=8), min_size=60)
)
def test_ids_encode_utf16_code_units_of_any_key(spark, keys):
    def compute_expected_id(key, keep_digits):
        units = memoryview(key.encode("utf-16")[2:]).cast("H")
        codes = (
            chr(unit) if keep_digits and 48 <= unit <= 57 else str(unit)
            for unit in units
        )
        return "".join(codes).rjust(18, "1")[-18:]

    assert_rows_equal(
        apply_column_functions(
            spark, keys, id_text, partial(id_text, keep_digits=True)
        ),
        [
            (compute_expected_id(key, False), compute_expected_id(key, True))
            for key in keys
        ],
    )


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parsing.integer,
            {"-007": -7, str(2**63 - 1): 2**63 - 1},
            ["+1", "1.0", " 1", str(2**63)],
        ),
        (
            parsing.plain_decimal,
            {"1": 1.0, "00.50": 0.5},
            [".5", "1.", "-1", "1e2", "1\n", "٣"],
        ),
        (
            parsing.scientific_decimal,
            {"-5.0E-4": -0.0005},
            ["NaN", "Infinity", "1d", "1e"],
        ),
        (
            parsing.iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-1", "2024"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, parse, good, bad):
    expected = {**good, **dict.fromkeys([*bad, "", None])}
    assert apply_column_functions(spark, expected, parse) == list(
        zip(expected.values())
    )


def test_comparable_normalizes_only_case_and_ascii_whitespace(spark):
    normalized = apply_column_functions(
        spark, [" 1\tALLÉE \v Road\r\n", "a\u00a0B"], comparable
    )
    assert normalized == [("1 allée road",), ("a\u00a0b",)]


def test_day_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps = table(spark, "t timestamp", [(day(0.99),), (day(-20000.25),)])
    days = timestamps.select(
        utc_day("t").alias("day"), utc_midnight("t").alias("midnight")
    )
    assert collect_tuples(days) == [
        (day(0).date(), day(0)),
        (day(-20001).date(), day(-20001)),
    ]
