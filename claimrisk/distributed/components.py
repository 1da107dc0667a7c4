"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge list never grows, and long chains converge in a roughly logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from claimrisk.distributed.lookup import Lookup, size_in_bytes
from claimrisk.distributed.scratch import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` connected to another node, with the smallest node in its component as ``component``."""
    oriented_df = materialize(_orient_edges(edges_df, src_col, dst_col))
    while True:
        symmetric_df = oriented_df.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        nodes_df = materialize(
            symmetric_df.groupBy("node").agg(
                least(F.min("neighbour"), col("node")).alias("lowest"),
                count("*").alias("degree"),
            )
        )
        # At convergence every component is a star graph, in which only the root can have degree > 1.
        is_unconverged = (col("lowest") < col("node")) & (col("degree") > 1)
        num_unconverged, size = nodes_df.agg(
            count_if(is_unconverged), size_in_bytes(nodes_df)
        ).first()
        if not num_unconverged:
            return nodes_df.select("node", col("lowest").alias("component"))
        oriented_df = materialize(
            _small_star(
                materialize(_large_star(oriented_df, Lookup(nodes_df, ("node",), size)))
            )
        )


def _orient_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and duplicates, directing each edge from the larger ``node`` to the smaller ``neighbour``."""
    non_loop_df = edges_df.where(col(src_col) != col(dst_col))
    return non_loop_df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("neighbour"),
    ).distinct()


def _large_star(edges_df: DataFrame, min_lookup: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    reversed_df = edges_df.select(
        col("neighbour").alias("node"), col("node").alias("larger")
    )
    return min_lookup.attach(reversed_df).select(
        col("larger").alias("node"), col("lowest").alias("neighbour")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_lookup = Lookup.of(
        edges_df.groupBy("node").agg(F.min("neighbour").alias("lowest")), "node"
    )
    new_src = when(col("neighbour") == col("lowest"), col("node")).otherwise(
        col("neighbour")
    )
    return _orient_edges(
        min_lookup.attach(edges_df).select(new_src.alias("moved"), "lowest"),
        "moved",
        "lowest",
    )
