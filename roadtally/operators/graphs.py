"""Chain aggregation and connected components using iterative joins. No chain or component has to fit in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from roadtally.cluster import (
    materialize_with_metrics,
    estimate_task_count,
    drop_size_estimate,
)

CombineFn = Callable[[Column, Column], Column]


def take_later(_own: Column, later: Column) -> Column:
    """Return the later value, so that aggregating a chain yields the value of its last node."""
    return later


def aggregate_chains(
    nodes: DataFrame, keys: Sequence[str], combiners: Mapping[str, CombineFn]
) -> DataFrame:
    """Aggregate columns from each node to the end of its chain using pointer jumping.

    Within ``keys``, each row is a ``node`` with a ``next`` pointer; a chain ends where ``next`` is null
    or has no matching row. Chains may merge but must not contain cycles. ``combiners`` maps each column
    to a function that combines a node's value with the aggregate of the rest of the chain. Every iteration
    doubles the distance covered, so a chain of n nodes takes about log2(n) joins.
    """
    has_next = col("next").isNotNull()
    state, n_pending = _materialize_and_count(nodes, has_next)
    while n_pending:
        advanced = pointer_jump(state.filter(has_next), state, keys, combiners)
        state, n_pending = _materialize_and_count(
            state.filter(~has_next).unionByName(advanced), has_next
        )
    return state


def pointer_jump(
    nodes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, CombineFn],
) -> DataFrame:
    """Run one iteration of ``aggregate_chains``: combine each node with its target and take the target's ``next``."""
    later = col("later")
    combined = {
        name: when(later.isNull(), col(name)).otherwise(combine(col(name), later[name]))
        for name, combine in combiners.items()
    }
    successors = targets.select(
        *keys, col("node").alias("next"), struct("next", *combiners).alias("later")
    )
    return (
        nodes.join(successors, [*keys, "next"], "left")
        .withColumns({**combined, "next": later["next"]})
        .drop("later")
    )


def find_connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the smallest node of its component as ``root``. Roots themselves are omitted.

    Each edge links ``high`` to a smaller ``low`` within ``keys``. Each iteration attaches every node to its
    smallest neighbour and contracts the resulting trees, which at least halves a component every two iterations.
    """

    def relabel(df: DataFrame, column: str, trees: DataFrame) -> DataFrame:
        labels = trees.selectExpr(*keys, f"node AS {column}", "root AS renamed")
        joined = df.join(labels, [*keys, column], "left")
        return joined.withColumn(column, coalesce("renamed", column)).drop("renamed")

    roots = None
    edges, _ = _materialize_and_count(edges)
    while True:
        parents = edges.groupBy(*keys, col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        trees = aggregate_chains(
            parents.withColumn("next", col("root")), keys, {"root": take_later}
        )
        roots = (
            trees
            if roots is None
            else _materialize_and_count(
                relabel(roots, "root", trees).unionByName(trees)
            )[0]
        )
        edges, n_edges = _materialize_and_count(
            relabel(relabel(edges, "high", trees), "low", trees)
            .filter("high != low")
            .selectExpr(*keys, "greatest(high, low) AS high", "least(high, low) AS low")
            .distinct()
        )
        if not n_edges:
            return roots


def _materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize an iteration's result and count its rows, or only those matching ``condition`` if given.

    Drops the size estimate and coalesces the partitions added by unions, so the cost per iteration does not grow.
    """
    count_expr = count("*") if condition is None else count_if(condition)
    materialized, metrics = materialize_with_metrics(
        df, n_rows=count("*"), n_counted=count_expr
    )
    return (
        drop_size_estimate(materialized).coalesce(
            estimate_task_count(df.sparkSession, metrics["n_rows"])
        ),
        metrics["n_counted"],
    )
