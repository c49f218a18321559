"""Find the maximum-product ownership chain from any person to each company.

The holder search greedily follows the largest stake at each hop, so it can miss a smaller stake
whose holder is wholly owned by one person. This search considers all chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import HOLDER_CODES
from holdgraph.operators.graph import filter_by_ids, vertex_types
from holdgraph.operators.messages import aggregate_messages, pass_messages
from holdgraph.ownership.stakes import outside_stakes
from holdgraph.plans.stages import materialize


def strongest_owners(holdings: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return (company_id, person_id, cum_share, hops) for each company's maximum-product chain.

    Ties are broken by fewest hops, then by lowest person id.
    """
    stakes = materialize(outside_stakes(holdings))
    persons = vertex_types(vertices).where(F.col("vtype") == HOLDER_CODES.person)
    # Negate the cumulative share so that the strongest chain sorts first.
    empty_chain = F.expr("struct(-1D AS negated, 0 AS hops, id AS person)")
    extended_chain = F.expr(
        "struct(value.negated * share AS negated, value.hops + 1 AS hops, value.person AS person)"
    )

    direct_chains = aggregate_messages(
        persons.withColumn("value", empty_chain), stakes, extended_chain, F.min
    )
    company_ids = (
        stakes.select(F.col("dst").alias("id"))
        .distinct()
        .join(persons, "id", "left_anti")
    )
    companies = materialize(
        company_ids.join(direct_chains.toDF("id", "value"), "id", "left")
    )
    intercompany_stakes = materialize(filter_by_ids(stakes, companies, "src"))
    best_chains = pass_messages(
        companies, intercompany_stakes, F.min, F.least, send=extended_chain
    )
    return best_chains.where("value IS NOT NULL").selectExpr(
        "id AS company_id",
        "value.person AS person_id",
        "-value.negated AS cum_share",
        "value.hops",
    )
