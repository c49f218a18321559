"""Exact and fuzzy matching of institutional investors against the enterprise register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.ids import institution_key
from holdgraph.functions.text import comparable
from holdgraph.operators.edit_distance import edit_distance_join
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize
from holdgraph.sources.feeds import complete_enterprises, complete_investments


def _get_institutional_investments(investment_lines: DataFrame) -> DataFrame:
    return complete_investments(investment_lines).where(~F.col("is_person"))


def match_investors(
    enterprise_lines: DataFrame, investment_lines: DataFrame
) -> DataFrame:
    """Return (investor_name, investor_number, method, n_candidates, company_key) per institution.

    Matches on key first, then registration number, then normalized name. ``company_key`` is set
    only when the first method with any candidates matches exactly one company.
    """
    register = materialize(
        complete_enterprises(enterprise_lines)
        .where(F.col("company_key") != "")
        .select("company_key", "reg_number", comparable(F.col("name")).alias("name"))
        .distinct()
    )
    name = F.col("investor_name")
    number = F.col("investor_number")
    join_keys_by_method = {
        "key": (institution_key(name, number), F.col("company_key")),
        "number": (number, F.col("reg_number")),
        "name": (comparable(name), F.col("name")),
    }
    investors = (
        _get_institutional_investments(investment_lines).select(name, number).distinct()
    )
    for method, (investor_join_key, register_join_key) in join_keys_by_method.items():
        match_summary = F.struct(
            F.lit(method).alias("method"),
            F.count_distinct("company_key").alias("n_candidates"),
            F.min("company_key").alias("company_key"),
        )
        candidates = (
            register.where(register_join_key != "")
            .groupBy(register_join_key.alias("sought"))
            .agg(match_summary.alias(method))
        )
        investors = skew_join(
            investors.withColumn("sought", investor_join_key),
            candidates,
            "sought",
            "left",
        )
    first_match = F.coalesce(*join_keys_by_method)
    return investors.select(
        name,
        number,
        F.coalesce(first_match["method"], F.lit("none")).alias("method"),
        F.coalesce(first_match["n_candidates"], F.lit(0)).alias("n_candidates"),
        F.when(first_match["n_candidates"] == 1, first_match["company_key"]).alias(
            "company_key"
        ),
    )


def suggest_names(
    enterprise_lines: DataFrame, investment_lines: DataFrame
) -> DataFrame:
    """Return (investor_name, register_name, distance) for unmatched names, up to edit distance 2."""

    def get_distinct_names(df: DataFrame, column: str) -> DataFrame:
        normalized_names = df.select(comparable(F.col(column)).alias("name")).distinct()
        return normalized_names.where(F.col("name") != "")

    registered = materialize(
        get_distinct_names(complete_enterprises(enterprise_lines), "name")
    )
    unmatched = get_distinct_names(
        _get_institutional_investments(investment_lines), "investor_name"
    )
    unmatched = materialize(unmatched.join(registered, "name", "left_anti"))
    return edit_distance_join(unmatched, registered).toDF(
        "investor_name", "register_name", "distance"
    )
