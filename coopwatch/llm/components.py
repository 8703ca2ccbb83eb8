"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.llm.frames import store
from coopwatch.operators.joins import Lookup
from coopwatch.runtime import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> Lookup:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    ``input_edges`` has columns ``a`` and ``b``. Nodes with no edge to another node are omitted.

    Every step is a minimum with map-side combine or a join against one row per node, so a node's neighbours are
    never collected in a single task. The number of iterations is logarithmic in the length of the longest path.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        # Write to a table to reset Spark's size estimate. A checkpoint would inherit the estimate, which every join
        # squares. After a few iterations it has millions of digits, and query planning runs out of time or memory.
        edges = store(edges.distinct(), "edges")
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes, (n_nodes, n_unconverged) = materialize_with_metrics(
            endpoints.groupBy("node").agg(
                F.min("low").alias("component"), F.count("*").alias("degree")
            ),
            F.expr("count(*)"),
            F.expr("count_if(component < node AND degree > 1)"),
        )
        min_neighbours = Lookup(nodes.drop("degree"), ["node"], n_nodes)
        if not n_unconverged:
            return min_neighbours
        edges = _small_star(_large_star(edges, min_neighbours))


def _large_star(edges: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = min_neighbours.join(edges.withColumnRenamed("low", "node"))
    return materialize(joined.selectExpr("high", "component AS low").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = Lookup.of(
        edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    return min_neighbours.join(edges).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
