"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.groups import with_group_aggregates
from hustings.llm.storage import store


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Compute the connected components of edges ``(a, b)`` as ``(node, root)`` rows.

    The root is the smallest node in its component and has no row of its own. Nodes may be of any
    orderable type. The number of steps is logarithmic in the component size. Each step is
    materialised, so the query plan stays bounded and losing an executor costs at most one step.
    """
    edges_df = store(_orient_edges(pairs_df, "a", "b"))
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(store(_large_star(edges_df))))
    return edges_df.toDF("node", "root")


def _orient_edges(pairs_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return distinct edges from the larger node ``a`` to the smaller ``b``, without self-loops."""
    oriented_df = pairs_df.select(
        F.greatest(left_col, right_col).alias("a"),
        F.least(left_col, right_col).alias("b"),
    )
    return oriented_df.where(F.col("a") != F.col("b")).distinct()


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(edges_df, "a", ["b"], least=(F.min, F.least("a", "b")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = _with_min_neighbour(edges_df.union(edges_df.select("b", "a")))
    return _orient_edges(bidirectional_df.where(F.col("b") > F.col("a")), "b", "least")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints_df = _with_min_neighbour(edges_df).select(
        F.explode(F.array("a", "b")).alias("end"), "least"
    )
    return _orient_edges(endpoints_df, "end", "least")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select("a", F.lit(1).alias("points")).union(
        edges_df.select("b", F.lit(0))
    )
    is_internal = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("a").agg(is_internal.alias("inner")).where("inner").count()
        == 0
    )
