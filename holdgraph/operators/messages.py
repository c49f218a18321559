"""Pregel-style iterative message passing using Column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.operators.graph import lookup_join
from holdgraph.plans.stages import materialize, scratch_scope, stage

Aggregate = Callable[[Column], Column]

# Materialize the senders separately once this many vertices are inactive. Spark then knows their
# size and broadcasts the few that remain in later steps instead of shuffling every edge.
_MANY_IDLE = 1_000_000


def aggregate_messages(
    senders: DataFrame, edges: DataFrame, send: Column, merge: Aggregate
) -> DataFrame:
    """Send one round of messages from ``senders`` (id, value) and return (id, message) per dst.

    ``send`` is computed from the sender's ``value`` and the edge columns.
    """
    active_edges = lookup_join(edges, senders, "src", "inner", value="value")
    return active_edges.groupBy(F.col("dst").alias("id")).agg(
        merge(send).alias("message")
    )


def pass_messages(
    initial_values: DataFrame,
    edges: DataFrame,
    merge: Aggregate,
    update: Callable[[Column, Column], Column],
    send: Column | None = None,
    compared_by: Callable[[Column], Column] = lambda value: value,
    max_steps: int | None = None,
) -> DataFrame:
    """Update (id, value) rows until they converge or ``max_steps`` is reached.

    Messages flow from src to dst; pass reversed or bidirectional edges for other directions. All
    vertices with a non-null value send in the first step. After that, a vertex sends only if
    ``compared_by(value)`` changed in the previous step. Receivers are set to
    ``update(value, message)``; other vertices are unchanged.
    """
    value, message = F.col("value"), F.col("message")
    n_active = F.count_if("active")
    state = stage(
        initial_values.select("id", "value", value.isNotNull().alias("active")),
        active=n_active,
    )
    steps = 0
    while state["active"] and steps != max_steps:
        updated = F.when(message.isNull(), value).otherwise(update(value, message))
        changed = message.isNotNull() & ~compared_by(F.col("new")).eqNullSafe(
            compared_by(value)
        )
        with scratch_scope() as scope:
            senders = state.rows.where("active")
            if state.count - state["active"] >= _MANY_IDLE:
                senders = materialize(senders)
            messages = aggregate_messages(
                senders, edges, value if send is None else send, merge
            )
            next_state = (
                state.rows.join(messages, "id", "left")
                .withColumn("new", updated)
                .select("id", F.col("new").alias("value"), changed.alias("active"))
            )
            previous, state = state, scope.keep(stage(next_state, active=n_active))
        previous.release()
        steps += 1
    return state.rows.drop("active")
