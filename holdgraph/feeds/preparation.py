"""Build graph vertices and edges from feed lines.

Ids remain 18-character strings here because graph files preserve their leading zeros.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import CodeBook
from holdgraph.functions.ids import id_text, legal_rep_key
from holdgraph.functions.shares import synthetic_share
from holdgraph.functions.text import text_digest
from holdgraph.ownership.stakes import classify_control
from holdgraph.plans.ordered import Ordering
from holdgraph.plans.stages import union_all
from holdgraph.sources.feeds import (
    is_field_missing,
    parse_enterprises,
    parse_investments,
)
from holdgraph.sources.graph_files import as_graph_lines
from holdgraph.sources.screening import validate_rows, fail_unless


def encode_enterprises(lines: DataFrame, keep_digits: bool = False) -> DataFrame:
    """Add ``company`` and ``legal_rep`` ids and any rejection ``reason`` to enterprise lines."""
    key = F.col("company_key")
    return validate_rows(
        parse_enterprises(lines), too_few_fields=is_field_missing("company_key")
    ).select(
        *lines.columns,
        "reason",
        id_text(key, keep_digits).alias("company"),
        id_text(legal_rep_key(key), keep_digits).alias("legal_rep"),
    )


def _parse_with_synthetic_shares(lines: DataFrame, seed: int) -> DataFrame:
    """Parse lines, generating each share from the line's hash and row number among duplicates.

    This keeps the shares deterministic regardless of file location or partitioning.
    """
    duplicate_ordering = Ordering(["digest"], ["line_id"])
    sliced = duplicate_ordering.sliced(lines.withColumn("digest", text_digest("line")))
    share = synthetic_share(F.struct("digest", "copy"), seed)
    parsed = parse_investments(duplicate_ordering.with_row_number(sliced, "copy"))
    return parsed.withColumns({"share": share, "share_text": share.cast("string")})


def encode_investments(
    lines: DataFrame, keep_digits: bool = False, share_seed: int | None = None
) -> DataFrame:
    """Add ``investor`` and ``company`` ids and any rejection ``reason`` to investment lines.

    For feeds without shares, set ``share_seed`` to generate them instead of parsing them.
    """
    parsed = (
        parse_investments(lines)
        if share_seed is None
        else _parse_with_synthetic_shares(lines, share_seed)
    )
    validated = validate_rows(
        parsed,
        too_few_fields=is_field_missing("person_key"),
        bad_share=fail_unless(F.col("share") > 0),
    )
    return validated.select(
        *lines.columns,
        "reason",
        id_text(F.col("investor_key"), keep_digits).alias("investor"),
        id_text(F.col("company_key"), keep_digits).alias("company"),
        "is_person",
        "share",
        "share_text",
    )


def enterprise_vertices(enterprises: DataFrame, codes: CodeBook) -> DataFrame:
    """Return (id, vtype) for the company on each enterprise line."""
    return enterprises.select("company", F.lit(codes.enterprise)).toDF("id", "vtype")


def legal_rep_vertices(enterprises: DataFrame, codes: CodeBook) -> DataFrame:
    """Return (id, vtype) for the legal representative on each enterprise line."""
    return enterprises.select("legal_rep", F.lit(codes.person)).toDF("id", "vtype")


def investor_vertices(investments: DataFrame, codes: CodeBook) -> DataFrame:
    """Return (id, vtype) for each line's investor, treating institutions as enterprises."""
    vtype = F.when(F.col("is_person"), codes.person).otherwise(codes.enterprise)
    return investments.select("investor", vtype).toDF("id", "vtype")


def all_vertices(
    enterprises: DataFrame, investments: DataFrame, codes: CodeBook
) -> DataFrame:
    """Union the enterprise, investor and legal representative vertices without deduplicating."""
    return (
        enterprise_vertices(enterprises, codes)
        .union(investor_vertices(investments, codes))
        .union(legal_rep_vertices(enterprises, codes))
    )


def legal_rep_edges(enterprises: DataFrame, codes: CodeBook) -> DataFrame:
    """Return (src, dst, rel) edges from legal representative to company."""
    return enterprises.select("legal_rep", "company", F.lit(codes.legal_rep)).toDF(
        "src", "dst", "rel"
    )


def weighted_edges(investments: DataFrame) -> DataFrame:
    """Return (src, dst, share) edges from investor to company, preserving the raw share string."""
    return investments.select("investor", "company", "share_text").toDF(
        "src", "dst", "share"
    )


def control_edges(investments: DataFrame) -> DataFrame:
    """Return (src, dst, rel) edges from investor to company, classified as control or minority."""
    weighted = investments.select("investor", "company", "share").toDF(
        "src", "dst", "share"
    )
    return classify_control(weighted).drop("share")


def graph_lines(
    enterprises: DataFrame,
    investments: DataFrame,
    codes: CodeBook,
    build_investment_edges: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Build the ``vertices`` and ``edges`` file lines from the valid rows of both feeds."""
    edges = build_investment_edges(investments), legal_rep_edges(enterprises, codes)
    return {
        "vertices": as_graph_lines(all_vertices(enterprises, investments, codes)),
        "edges": union_all(map(as_graph_lines, edges)),
    }
