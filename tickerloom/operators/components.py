"""Connected components using the large-star/small-star algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.rows import with_group_aggregates
from tickerloom.sources.scratch import materialize


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the minimum node in its component.

    The number of iterations grows logarithmically with the longest path. A node's neighbours are never collected
    in one task, so a node with millions of edges does not cause skew. Each iteration is materialized to shared
    storage, which truncates the lineage and survives executor loss.
    """
    edges = materialize(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger node to the smaller, and drop self-loops and duplicates."""
    edges = raw_edges.select(
        F.greatest(*raw_edges.columns).alias("node"),
        F.least(*raw_edges.columns).alias("other"),
    )
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", least=(F.min, F.least("node", "other"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = _with_min_neighbour(edges.union(edges.select("other", "node")))
    return _canonicalize_edges(
        neighbours.filter(F.col("other") > F.col("node")).select("other", "least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(F.explode(F.array("node", "other")), "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "other")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == 0).alias("down"), F.count("*").alias("total")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("total") > 1)).isEmpty()
