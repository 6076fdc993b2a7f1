"""Message passing along graph edges, with several iterations per query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

STEPS_PER_CHECKPOINT = 10


def propagate(
    edges: DataFrame, state: DataFrame, agg_exprs: str, along: str = "true"
) -> DataFrame:
    """Return the state of each `node` after `STEPS_PER_CHECKPOINT` steps, as one lazy plan.

    Each step joins the state to the edges on `src`, filters by the `along` predicate, and computes
    the new state of each `dst` with the SQL aggregates in `agg_exprs`. Spark shuffles the edges once
    for all steps. As in `skew_join`, adding the hash to the join key lets Spark split skewed keys.

    The merge join hint stops Spark from repeatedly collecting the edges or the state to the driver
    for a broadcast. Edges are only broadcast if the caller has added a broadcast hint.
    """
    query = "{state}"
    for _ in range(STEPS_PER_CHECKPOINT):
        query = f"""(
            SELECT /*+ MERGE(known) */ dst AS node, {agg_exprs}
            FROM {{edges}} JOIN {query} AS known ON xxhash64(src) = xxhash64(node) AND src = node
            WHERE {along}
            GROUP BY dst)"""
    return edges.sparkSession.sql(query, edges=edges, state=state)
