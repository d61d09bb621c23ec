"""Connected components by alternating star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Minimum label propagation needs as many iterations as the graph's diameter; this needs roughly
the logarithm of that, and never increases the edge count.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_null_safe
from tillbook.sources.tables import replace_table
from tillbook.sources.workspace import create_temp_dir


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Roots have no row of their own.
    """
    endpoints = [F.col(name) for name in edge_list.columns]
    edges = edge_list.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    temp_dir = create_temp_dir(edge_list.sparkSession, "components")
    edges = replace_table(edges, f"{temp_dir}/odd")
    # Each iteration reads only the previous result, so alternate between two checkpoint tables.
    for parity in itertools.cycle(("even", "odd")):
        edges = replace_table(_small_star(_large_star(edges)), f"{temp_dir}/{parity}")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_null_safe(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    low, lowest = F.col("low"), F.col("lowest")
    joined = join_null_safe(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(low == lowest, F.col("high")).otherwise(low)
    return joined.select(high.alias("high"), lowest.alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
