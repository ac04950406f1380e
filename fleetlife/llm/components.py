"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step is a min aggregation followed by a sort-merge join back to the edges. The aggregation is
combined map-side and AQE splits skewed join partitions, so nodes can have any degree.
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

from fleetlife.llm.frames import checkpoint_and_release_shuffle


def connected_components(pairs: DataFrame, max_files: int) -> DataFrame:
    """Map a two-column edge list to (`node`, `root`), where `root` is the component's smallest id.

    Roots have no row of their own. Self-loops and edges with a null endpoint are ignored. Edges
    are checkpointed after each step, to at most `max_files` files.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = edges.filter(col("node") > col("root"))
    while True:
        for step in (_large_star_step, _small_star_step):
            edges = checkpoint_and_release_shuffle(step(edges).coalesce(max_files))
        if _is_star_forest(edges):
            return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if smaller than the node."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = edges.join(min_neighbours.hint("merge"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(min_neighbours.hint("merge"), "node")
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).count() == 0
