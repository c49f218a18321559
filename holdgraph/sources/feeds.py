"""Record layouts and parsers for the raw enterprise and investment feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.ids import institution_key, is_person_investor
from holdgraph.functions.parsing import (
    evaluate_once,
    iso_date,
    plain_decimal,
    split_fields,
)

SEPARATOR = "\u0001"

# Expected field count per line, and zero-based positions of the fields in use.
ENTERPRISE_WIDTH = 13
ENTERPRISE_FIELDS = {
    "company_key": 1,
    "name": 2,
    "reg_number": 3,
    "capital": 5,
    "status": 8,
    "record_date": 12,
}
INVESTMENT_WIDTH = 35
INVESTMENT_FIELDS = {
    "company_key": 1,
    "investor_number": 3,
    "investor_name": 4,
    "investor_type": 5,
    "amount": 6,
    "share_text": 8,
    "record_date": 9,
    "person_key": 33,
}


def _with_fields(lines: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    split_df = lines.select(
        "*", evaluate_once(fields=split_fields(F.col("line"), SEPARATOR))
    )
    field_exprs = [
        f"get(fields, {position}) AS {name}" for name, position in positions.items()
    ]
    return split_df.selectExpr(*lines.columns, "size(fields) AS n_fields", *field_exprs)


def parse_enterprises(lines: DataFrame) -> DataFrame:
    """Parse enterprise lines into typed columns. Missing or unparseable values become null."""
    return _with_fields(lines, ENTERPRISE_FIELDS).withColumns(
        {
            "capital": plain_decimal(F.col("capital")),
            "record_date": iso_date(F.col("record_date")),
        }
    )


def parse_investments(lines: DataFrame) -> DataFrame:
    """Parse investment lines into typed columns and derive ``is_person`` and ``investor_key``."""
    is_person = is_person_investor(F.col("investor_type"))
    institution_col = institution_key(F.col("investor_name"), F.col("investor_number"))
    return _with_fields(lines, INVESTMENT_FIELDS).withColumns(
        {
            "is_person": is_person,
            "investor_key": F.when(is_person, F.col("person_key")).otherwise(
                institution_col
            ),
            "amount": plain_decimal(F.col("amount")),
            "share": plain_decimal(F.col("share_text")),
            "record_date": iso_date(F.col("record_date")),
        }
    )


def is_field_missing(field: str) -> Column:
    """Return whether a parsed line is too short to contain the given string field."""
    return F.col(field).isNull()


def complete_enterprises(lines: DataFrame) -> DataFrame:
    """Parse enterprise lines and keep those with exactly the expected field count."""
    return parse_enterprises(lines).where(F.col("n_fields") == ENTERPRISE_WIDTH)


def complete_investments(lines: DataFrame) -> DataFrame:
    """Parse investment lines and keep those with exactly the expected field count."""
    return parse_investments(lines).where(F.col("n_fields") == INVESTMENT_WIDTH)
