"""Tests that pointer jumping gives the same results as following parent links one at a time."""

import math
import random

import pytest
from holdgraph.operators.forest import Forest
from holdgraph.plans.stages import stage
from tests.support import assert_rows_equal, table

LINK_SCHEMA = "id bigint, up bigint, weight double"


def make_links() -> dict[int, tuple[int, float]]:
    """Build small random trees and cycles, a 300-link chain, and a 70-node cycle with a 90-node tail."""
    rng = random.Random(7)
    parents = {
        n: n - n % 10 + rng.randrange(10) for n in range(400) if rng.random() < 0.8
    }
    parents |= {n: n + 1 for n in range(1000, 1300)} | {
        n: n - 999 for n in range(2000, 2300, 7)
    }
    path_ids = rng.sample(range(3000, 3160), 160)
    parents |= dict(zip(path_ids, [*path_ids[1:], path_ids[90]], strict=True))
    return {
        n: (parent, rng.choice([0.5, 0.9, 1.0, 1.5])) for n, parent in parents.items()
    }


PARENT_LINKS = make_links()


def walk_ancestors(start: int) -> tuple[list[int], list[float], bool]:
    """Follow parent links and return the visited IDs, link weights and whether a cycle was hit."""
    ids, weights = [start], []
    while ids[-1] in PARENT_LINKS and ids[-1] not in ids[:-1]:
        parent, weight = PARENT_LINKS[ids[-1]]
        ids.append(parent)
        weights.append(weight)
    return ids, weights, ids[-1] in ids[:-1]


ANCESTOR_WALKS = [walk_ancestors(start) for start in PARENT_LINKS]


@pytest.mark.parametrize("depth", [3, 4, 15, 16])
def test_chain_at_iteration_boundary_is_not_flagged_as_cyclic(spark, depth):
    links = [*((n + 1, n, 0.5) for n in range(depth)), (-1, -1, 1.0)]
    forest = Forest(table(spark, LINK_SCHEMA, links))
    assert_rows_equal(
        forest.tops.select("id", "top", "hops"),
        [(n, 0, n) for n in range(1, depth + 1)],
    )
    assert_rows_equal(forest.trapped, [(-1,)])


def test_pointer_jumping_survives_shuffle_and_cache_loss_between_iterations(spark):
    def stage_and_clear_executor_state(df, **metrics):
        staged = stage(df, **metrics)
        java_context = spark.sparkContext._jsc
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in java_context.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return staged

    links = table(spark, LINK_SCHEMA, [(n + 1, n, 1.0) for n in range(20)]).repartition(
        3, "up"
    )
    roots = Forest(links, stage_and_clear_executor_state).tops
    assert_rows_equal(
        roots.select("id", "top", "hops"), [(n, 0, n) for n in range(1, 21)]
    )
