"""Iterative algorithms on an undirected graph. Intermediate results are materialized to truncate lineage.

A graph is a DataFrame of ``node, other, weight`` that lists every edge in both directions. Every node
has a self-loop row, which only records that the node exists.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.operators.distribution import single_partition_if_tiny
from tapetalk.workspace import materialize

DAMPING = 0.85
RANK_TOLERANCE = 1e-10
ITERATIONS_PER_JOB = 8


def page_rank(
    graph: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute weighted PageRank and return ``node, neighbours, rank``.

    Isolated nodes distribute their rank uniformly. They only ever hold the base rank, so it can be
    computed up front. On an undirected graph the iteration matrix has real eigenvalues, and Chebyshev
    acceleration (Golub and Varga, 1961) needs less than a third of the steps of plain power iteration.
    The number of iterations is derived from ``tolerance``.
    """
    is_edge = F.col("node") != F.col("other")
    nodes = _checkpoint(
        graph.groupBy("node").agg(
            F.collect_list(F.when(is_edge, F.struct("other", "weight"))).alias("links"),
            F.sum(F.when(is_edge, F.col("weight")).otherwise(0.0)).alias("strength"),
        )
    )
    num_nodes, num_isolated, total_strength = nodes.selectExpr(
        "count(*)", "count_if(strength = 0)", "sum(strength)"
    ).first()
    base_rank = (
        (1 - damping) / (num_nodes - damping * num_isolated) if num_nodes else 0.0
    )
    initial_rank = base_rank + damping * (1 - base_rank * num_isolated) * F.col(
        "strength"
    ) / (total_strength or 1)
    state = nodes.withColumns({"rank": initial_rank, "earlier": initial_rank})

    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    num_iterations = (
        math.ceil(math.log(tolerance, convergence_rate)) if total_strength else 0
    )
    rank_delta = base_rank + damping * F.col("received") - F.col("earlier")
    relaxation_factor = 1.0
    for iteration in range(1, num_iterations + 1):
        updates = {
            "rank": F.col("earlier") + relaxation_factor * rank_delta,
            "earlier": F.col("rank"),
        }
        state = _propagate_rank(state).withColumns(updates)
        relaxation_factor = 1 / (
            1 - damping**2 * (2 if iteration == 1 else relaxation_factor) / 4
        )
        if iteration % ITERATIONS_PER_JOB == 0:
            state = _checkpoint(state)
    return state.select(
        "node", F.size("links").cast("bigint").alias("neighbours"), "rank"
    )


def _propagate_rank(state: DataFrame) -> DataFrame:
    """Propagate rank along edges. Each node also emits its own state, so this takes one shuffle and no join."""
    return (
        state.selectExpr("*", "explode(array_append(links, NULL)) AS link")
        .selectExpr(
            "coalesce(link.other, node) AS node",
            "if(link IS NULL, struct(links, strength, rank, earlier), NULL) AS own",
            "if(link IS NULL, 0D, rank * link.weight / strength) AS sent",
        )
        .groupBy("node")
        .agg(
            F.first("own", ignorenulls=True).alias("own"),
            F.sum("sent").alias("received"),
        )
        .select("node", "own.*", "received")
    )


def connected_components(graph: DataFrame) -> DataFrame:
    """Return ``node, component``, labelling each node with the smallest node in its connected component.

    Each iteration contracts every node into its smallest neighbour, until no edges remain. The number
    of iterations is therefore logarithmic, even for a long chain.
    """
    graph = _checkpoint(graph.select("node", "other"))
    labels = graph.filter("node = other").withColumnRenamed("other", "component")
    edges = graph.filter("other < node")
    while not edges.isEmpty():
        roots = _find_roots(edges.groupBy("node").agg(F.min("other").alias("root")))
        labels = _replace_with_roots(labels, "component", roots)
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "node", roots), "other", roots
        ).filter("node != other")
        edges = _checkpoint(
            contracted.selectExpr(
                "greatest(node, other) AS node", "least(node, other) AS other"
            ).distinct()
        )
    return labels


def _find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve ``node, root`` pointers by pointer jumping; each iteration doubles the distance covered."""
    while True:
        jumped = _checkpoint(
            _replace_with_roots(
                pointers.withColumn("before", F.col("root")), "root", pointers
            )
        )
        pointers = jumped.drop("before")
        if jumped.filter("root != before").isEmpty():
            return pointers


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "moved"), column, "left")
    return joined.withColumn(column, F.coalesce("moved", column)).select(*df.columns)


def _checkpoint(df: DataFrame) -> DataFrame:
    return single_partition_if_tiny(materialize(df))
