"""Data quality checks for the feeds: invalid lines, id collisions and unregistered companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.ids import encode_id, legal_rep_key
from holdgraph.functions.shares import is_fraction
from holdgraph.functions.text import text_digest
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.lookups import flag_listed
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, stage
from holdgraph.sources.feeds import (
    ENTERPRISE_WIDTH,
    INVESTMENT_WIDTH,
    complete_enterprises,
    complete_investments,
    is_field_missing,
    parse_enterprises,
    parse_investments,
)
from holdgraph.sources.screening import validate_rows, fail_unless


def layout_checks(expected_field_count: int) -> dict[str, Column]:
    """Return checks for blank lines, wrong field counts and empty company keys."""
    return {
        "blank": F.col("line") == "",
        "field_count": F.col("n_fields") != expected_field_count,
        "no_company_key": F.col("company_key") == "",
    }


def bad_share() -> Column:
    """Return a condition that is true unless the share is a plain decimal in (0, 1]."""
    return fail_unless(is_fraction(F.col("share")))


def _flag_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_repeat``, true if a line with a lower id has the same text. Compares hashes only."""
    digests = materialize(lines.select("line_id", text_digest("line").alias("digest")))
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("line_id").alias("first_copy"), F.count("*").alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )
    duplicates = skew_join(digests, duplicate_digests, "digest").where(
        "line_id > first_copy"
    )
    return flag_listed(
        lines, stage(duplicates.select("line_id")), "line_id", "is_repeat"
    )


def check_feeds(enterprise_lines: DataFrame, investment_lines: DataFrame) -> DataFrame:
    """Return all lines of both feeds with ``feed``, ``n_fields`` and first failure ``reason``."""
    final_checks = {
        "bad_date": F.col("record_date").isNull(),
        "repeat": F.col("is_repeat"),
    }
    flagged_enterprises, flagged_investments = run_concurrently(
        enterprise_lines.sparkSession,
        lambda: _flag_duplicate_lines(enterprise_lines),
        lambda: _flag_duplicate_lines(investment_lines),
    )
    investor = F.when(F.col("is_person"), F.col("person_key")).otherwise(
        F.col("investor_name")
    )
    enterprises = validate_rows(
        parse_enterprises(flagged_enterprises),
        **layout_checks(ENTERPRISE_WIDTH),
        **final_checks,
    )
    investments = validate_rows(
        parse_investments(flagged_investments),
        **layout_checks(INVESTMENT_WIDTH),
        no_investor=investor == "",
        bad_share=bad_share(),
        **final_checks,
    )
    columns = [*enterprise_lines.columns, "n_fields", "reason"]
    return enterprises.select(F.lit("enterprise").alias("feed"), *columns).union(
        investments.select(F.lit("investment"), *columns)
    )


def encode_company_keys(enterprise_lines: DataFrame) -> DataFrame:
    """Return company and legal representative ids in both encodings for each distinct key."""
    key = F.col("company_key")
    keys = (
        parse_enterprises(enterprise_lines)
        .select(key)
        .where(key.isNotNull())
        .distinct()
    )
    return keys.select(
        key,
        encode_id(key).alias("id"),
        encode_id(key, keep_digits=True).alias("id_digits_kept"),
        encode_id(legal_rep_key(key)).alias("rep_id"),
        encode_id(legal_rep_key(key), keep_digits=True).alias("rep_id_digits_kept"),
    )


def find_id_collisions(
    enterprise_lines: DataFrame, investment_lines: DataFrame
) -> DataFrame:
    """Find 18-digit ids shared by multiple keys. These merge distinct entities in graph files."""

    def extract_keys(
        lines: DataFrame, other_key: Column, other_is_person: Column
    ) -> DataFrame:
        company = F.struct(
            F.col("company_key").alias("key"), F.lit(False).alias("is_person")
        )
        other = F.struct(other_key.alias("key"), other_is_person.alias("is_person"))
        return lines.select(F.inline(F.array(company, other)))

    enterprises = parse_enterprises(enterprise_lines).where(
        ~is_field_missing("company_key")
    )
    investments = parse_investments(investment_lines).where(
        ~is_field_missing("person_key")
    )
    return (
        extract_keys(enterprises, legal_rep_key(F.col("company_key")), F.lit(True))
        .union(extract_keys(investments, F.col("investor_key"), F.col("is_person")))
        .groupBy("key")
        .agg(F.bool_or("is_person").alias("is_person"))
        .groupBy(encode_id(F.col("key")).alias("id"))
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if("is_person").alias("n_person_keys"),
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
        )
        .where(F.col("n_keys") > 1)
    )


def find_orphan_investments(
    enterprise_lines: DataFrame, investment_lines: DataFrame
) -> DataFrame:
    """Find companies that were not in the register when an investment in them was delivered."""
    registered_at = F.col("registered_at")
    registrations = (
        complete_enterprises(enterprise_lines)
        .groupBy("company_key")
        .agg(F.min("delivered_at").alias("registered_at"))
    )
    return (
        complete_investments(investment_lines)
        .where(F.col("company_key") != "")
        .groupBy("company_key", "delivered_at")
        .count()
        .join(registrations, "company_key", "left")
        .where(fail_unless(registered_at <= F.col("delivered_at")))
        .groupBy("company_key", "registered_at")
        .agg(
            F.sum("count").alias("n_lines"),
            F.min("delivered_at").alias("first_seen_at"),
        )
        .select(
            "company_key",
            F.when(registered_at.isNull(), "missing").otherwise("late").alias("status"),
            "n_lines",
            "first_seen_at",
            registered_at,
        )
    )
