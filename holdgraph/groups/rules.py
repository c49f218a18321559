"""The five rules by which a company belongs to a parent's corporate group.

1. The parent invests in it.
2. The parent controls it, directly or indirectly. These companies and the parent form the *core*.
3. A key person controls it: an officer of the core, or a person who controls the parent.
4. An officer of the core (a legal representative or an executive) holds a position in it.
5. A person who shares an address with a key person controls it.

Rules 3 to 5 apply only to companies outside the core.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdgraph.codes import (
    CONTROL,
    EXECUTIVE,
    GROUP_CODES,
    INVESTMENT_RELATIONS,
    LEGAL_REP,
    POSITION,
    PROPAGATING_RELATIONS,
)
from holdgraph.functions.text import join_as_string, collect_sorted_csv
from holdgraph.groups.people import normalize_addresses
from holdgraph.groups.search import get_seed_parents
from holdgraph.operators.graph import (
    filter_by_ids,
    lookup_join,
    filter_by_vertex_type,
    reverse_edges,
    typed_edges,
    drop_self_loops,
)
from holdgraph.operators.traversal import (
    PathAccumulator,
    shortest_path_accumulator,
    search,
)
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import materialize, union_all


def _role_column() -> Column:
    rel = F.col("rel")
    role = F.when(rel == CONTROL, "controller").when(rel == LEGAL_REP, "legal_rep")
    return role.otherwise("executive").alias("role")


def _find_co_residents(key_people: DataFrame, residents: DataFrame) -> DataFrame:
    """Return (parent_id, person_id, via_person) for persons sharing an address with a key person.

    Keeping the two lowest key person ids per parent and address is enough to match each resident
    to the lowest id other than their own. This avoids a quadratic join at heavily shared
    addresses, such as mailbox services.
    """
    person_rank = F.dense_rank().over(
        Window.partitionBy("parent_id", "address_key").orderBy("person_id")
    )
    key_residents = (
        skew_join(key_people, residents, "person_id")
        .withColumn("place", person_rank)
        .where(F.col("place") <= 2)
        .select("parent_id", "address_key", F.col("person_id").alias("via_person"))
    )
    return (
        skew_join(residents, key_residents, "address_key")
        .where(F.col("person_id") != F.col("via_person"))
        .groupBy("parent_id", "person_id")
        .agg(F.min("via_person").alias("via_person"))
    )


class MembershipRules:
    """Membership rules for a set of parents. Cores are computed once and reused across rules."""

    def __init__(self, relations: DataFrame, parents: DataFrame):
        self._relations = relations
        self._parents = get_seed_parents(parents)

    @cached_property
    def cores(self) -> DataFrame:
        """(parent_id, company_id) for each parent and every company it controls at any depth."""
        reachable = self._search(self._control)
        return reachable.select("parent_id", F.col("id").alias("company_id"))

    def direct_investments(self) -> DataFrame:
        """Apply rule 1 and return (parent_id, company_id, rel, company_is_parent)."""
        investments = drop_self_loops(
            typed_edges(self._relations, INVESTMENT_RELATIONS)
        )
        strongest_investments = (
            filter_by_ids(investments, self._parents, "src")
            .groupBy(F.col("src").alias("parent_id"), F.col("dst").alias("company_id"))
            .agg(F.min("rel").alias("rel"))
        )
        return lookup_join(
            strongest_investments, self._parents, "company_id", as_parent="id"
        ).select(
            *strongest_investments.columns,
            F.col("as_parent").isNotNull().alias("company_is_parent"),
        )

    def control_penetration(self) -> DataFrame:
        """Apply rule 2 and return (parent_id, company_id, depth, path).

        ``path`` is the first of the shortest control paths.
        """
        paths = self._search(self._control, shortest_path_accumulator())
        return paths.where(F.col("hops") > 0).select(
            "parent_id",
            F.col("id").alias("company_id"),
            F.col("hops").alias("depth"),
            join_as_string(F.col("trail"), ">").alias("path"),
        )

    def key_people(self, vertices: DataFrame) -> DataFrame:
        """Return (parent_id, person_id, role) for core officers and the parent's controllers."""
        return materialize(
            self._key_ties(vertices)
            .groupBy("parent_id", "person_id")
            .agg(F.min("rel").alias("rel"))
            .select("parent_id", "person_id", _role_column())
        )

    def people_control(self, key_people: DataFrame) -> DataFrame:
        """Apply rule 3 and return (parent_id, person_id, company_id, role)."""
        return self._outside_ties(key_people, CONTROL)

    def people_positions(self) -> DataFrame:
        """Apply rule 4 and return (parent_id, person_id, company_id, role, via_company)."""
        officers = self._officers.select(
            "parent_id", "person_id", _role_column(), "via_company"
        )
        return self._outside_ties(officers, POSITION)

    def shared_address(self, key_people: DataFrame, addresses: DataFrame) -> DataFrame:
        """Apply rule 5 and return (parent_id, peer_id, company_id, via_person)."""
        co_residents = _find_co_residents(
            key_people, materialize(normalize_addresses(addresses))
        )
        return self._outside_ties(co_residents, CONTROL).withColumnRenamed(
            "person_id", "peer_id"
        )

    def genealogy(self, vertices: DataFrame, addresses: DataFrame) -> DataFrame:
        """Return (parent_id, company_id) for every member company, with a flag for each rule.

        Every rule except rule 2 is a single hop from a set of seed vertices. The seeds are tagged
        with their rule and relation type, then unioned so that the edges are joined only once.
        """
        key_person_relations, residents = run_concurrently(
            vertices.sparkSession,
            lambda: self._key_ties(vertices),
            lambda: materialize(normalize_addresses(addresses)),
        )
        parents = self._parents.withColumnRenamed("id", "person_id")
        non_core_rules = {
            "people_control": (key_person_relations, CONTROL),
            "people_position": (self._officers, POSITION),
            "shared_address": (
                _find_co_residents(key_person_relations, residents),
                CONTROL,
            ),
        }
        investment_rules = [
            ("invested", (parents, rel)) for rel in INVESTMENT_RELATIONS
        ]
        single_hop_rules = [*investment_rules, *non_core_rules.items()]
        seeds = union_all(
            rule_seeds.selectExpr(
                "parent_id", "person_id", f"{rel} AS rel", f"'{rule}' AS rule"
            )
            for rule, (rule_seeds, rel) in single_hop_rules
        )
        edges = self._ties(*INVESTMENT_RELATIONS, POSITION)
        matches = skew_join(seeds, edges, ["person_id", "rel"])

        def matches_rule(rule: str) -> Column:
            return F.bool_or(F.col("rule") == rule)

        return (
            matches.select(*self.cores.columns, "rule")
            .union(self.cores.withColumn("rule", F.lit("controlled")))
            .where(F.col("company_id") != F.col("parent_id"))
            .groupBy("parent_id", "company_id")
            .agg(
                *(
                    matches_rule(rule).alias(rule)
                    for rule in ("invested", "controlled")
                ),
                *(
                    (matches_rule(rule) & ~matches_rule("controlled")).alias(rule)
                    for rule in non_core_rules
                ),
            )
        )

    def bridging_people(self, vertices: DataFrame) -> DataFrame:
        """Return (person_id, n_parents, parents, n_companies) for persons linked to 2+ cores."""
        core_edges = skew_join(
            self.cores, self._ties(*PROPAGATING_RELATIONS), "company_id"
        )
        return (
            filter_by_vertex_type(core_edges, vertices, GROUP_CODES.person, "person_id")
            .groupBy("person_id")
            .agg(
                F.size(F.collect_set("parent_id")).alias("n_parents"),
                collect_sorted_csv("parent_id").alias("parents"),
                F.count_distinct("company_id").alias("n_companies"),
            )
            .where(F.col("n_parents") > 1)
        )

    def _search(
        self, control_edges: DataFrame, accumulator: PathAccumulator | None = None
    ) -> DataFrame:
        # Nearly every company has a single controller, so few vertices are visited twice.
        return search(self._parents, control_edges, accumulator, stride=4)

    def _ties(self, *relation_types: int) -> DataFrame:
        return typed_edges(self._relations, relation_types).toDF(
            "person_id", "company_id", "rel"
        )

    @cached_property
    def _control(self) -> DataFrame:
        return materialize(typed_edges(self._relations, [CONTROL]))

    @cached_property
    def _officers(self) -> DataFrame:
        return materialize(
            skew_join(self.cores, self._ties(LEGAL_REP, EXECUTIVE), "company_id")
            .groupBy("parent_id", "person_id")
            .agg(F.min("rel").alias("rel"), F.min("company_id").alias("via_company"))
        )

    def _key_ties(self, vertices: DataFrame) -> DataFrame:
        """Return (parent_id, person_id, rel) for the relations that make someone a key person."""
        control_edges = self._control

        def find_controllers() -> DataFrame:
            # Taking one more hop from every ancestor also finds a parent in a control cycle.
            ancestors = self._search(reverse_edges(control_edges)).withColumnRenamed(
                "id", "dst"
            )
            person_edges = filter_by_vertex_type(
                skew_join(ancestors, control_edges, "dst"),
                vertices,
                GROUP_CODES.person,
                "src",
            )
            return materialize(
                person_edges.selectExpr("parent_id", "src AS person_id", "rel")
            )

        controllers, officers = run_concurrently(
            vertices.sparkSession, find_controllers, lambda: self._officers
        )
        return controllers.union(officers.select(controllers.columns))

    def _outside_ties(self, people: DataFrame, relation_type: int) -> DataFrame:
        extra_columns = people.drop("parent_id", "person_id").columns
        person_edges = skew_join(people, self._ties(relation_type), "person_id")
        non_core_edges = skew_join(
            person_edges, self.cores, ["parent_id", "company_id"], "left_anti"
        )
        return non_core_edges.select(
            "parent_id", "person_id", "company_id", *extra_columns
        ).distinct()
