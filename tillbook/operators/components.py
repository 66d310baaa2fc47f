"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the path length, and no step adds edges or collects a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import make_rolling_materializer

# Invariant: every edge points from a `node` to a `parent` with a smaller id.


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = lookup(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_child").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter((col("parents") > 0) & (col("edges") > 1)).isEmpty()


def find_component_roots(id_pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = (col(name) for name in id_pairs.columns)
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    materialize = make_rolling_materializer()
    edges = materialize(id_pairs.filter(src != dst).select(*endpoints).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
    return edges.withColumnRenamed("parent", "root")
