"""Company register history and duplicate key detection, derived from the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.text import comparable, null_if_empty
from holdgraph.operators.components import connected_components
from holdgraph.operators.versions import latest_rows, validity_periods
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize
from holdgraph.sources.feeds import complete_enterprises, complete_investments


def build_register_history(enterprise_lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each company's name, status and capital by record date.

    Keeps the last delivered line per company and date. Lines without a date are dropped.
    """
    text_columns = (
        null_if_empty(F.col(field)).alias(field) for field in ("name", "status")
    )
    arrival_order = ["delivered_at", "line_id"]
    records = (
        complete_enterprises(enterprise_lines)
        .where((F.col("company_key") != "") & F.col("record_date").isNotNull())
        .withColumns(
            {
                "valid_from": F.col("record_date"),
                "entry": F.struct(*text_columns, "capital"),
            }
        )
        .select("company_key", "valid_from", "entry", *arrival_order)
    )
    states = latest_rows(records, ["company_key", "valid_from"], arrival_order).drop(
        *arrival_order
    )
    return validity_periods(states, ["company_key"], "entry").select(
        "company_key", "version", "entry.*", "valid_from", "valid_to"
    )


def find_duplicate_keys(
    enterprise_lines: DataFrame, investment_lines: DataFrame
) -> DataFrame:
    """Return (company_key, main_key, n_keys) for companies with multiple keys across the feeds.

    Keys match if they differ only in case and whitespace or share a registration number, and
    matching is transitive. The main key is the one on the most lines. Keys are linked to their
    match attributes rather than to each other, so a common value causes no pairwise explosion.
    """
    key = F.col("company_key")
    entries = materialize(
        complete_enterprises(enterprise_lines)
        .select(key, "reg_number")
        .union(complete_investments(investment_lines).select(key, F.lit("")))
        .where(comparable(key) != "")
        .groupBy(key, F.concat(F.lit("key "), key).alias("id"), "reg_number")
        .count()
    )
    match_attrs = F.array(
        F.concat(F.lit("spelling "), comparable(key)),
        F.concat(F.lit("number "), null_if_empty(F.col("reg_number"))),
    )
    components = connected_components(
        entries.select("id", F.explode(match_attrs)).toDF("src", "dst")
    )
    keys = (
        entries.groupBy("id", key)
        .agg(F.sum("count").alias("n_lines"))
        .join(components, "id")
    )
    keys = materialize(keys.select(key, "n_lines", "component"))
    companies = keys.groupBy("component").agg(
        F.min_by(key, F.struct(-F.col("n_lines"), key)).alias("main_key"),
        F.count("*").alias("n_keys"),
    )
    duplicates = companies.where(F.col("n_keys") > 1)
    return skew_join(keys, duplicates, "component").select(key, "main_key", "n_keys")
