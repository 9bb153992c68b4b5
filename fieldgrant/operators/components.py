"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never increases, and long chains shrink geometrically.
"""

from functools import partial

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

from fieldgrant.operators.joins import skew_join
from fieldgrant.workspace import materialize, materialize_and_clean_up


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its connected component, identified by the component's smallest node.

    Args:
        edges: Two non-null columns of one type. Direction, self-loops and duplicates are ignored.

    Returns:
        `node` and `component` for every node except the smallest in each component.
    """
    src, dst = edges.columns
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("link")
    )
    links = materialize(oriented.filter(col("node") != col("link")).distinct())
    while not _is_star_forest(links):
        links = materialize_and_clean_up(
            links.sparkSession, partial(_contract_edges, links)
        )
    return links.withColumnRenamed("link", "component")


def _contract_edges(links: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(links)))


def _find_min_neighbors(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("link").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbor."""
    min_neighbors = _find_min_neighbors(links).withColumnRenamed("node", "link")
    joined_df = skew_join(links, min_neighbors, "link", spread_by="node")
    return joined_df.select("node", coalesce("lowest", "link").alias("link")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to its minimum neighbor."""
    joined_df = skew_join(
        links, _find_min_neighbors(links), "node", "inner", spread_by="link"
    )
    src = when(col("link") == col("lowest"), col("node")).otherwise(col("link"))
    return joined_df.select(src.alias("node"), col("lowest").alias("link")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    nodes = links.select(posexplode(array("link", "node")).alias("is_upper", "end"))
    not_converged = (F.max("is_upper") == 1) & (count("*") > 1)
    return (
        nodes.groupBy("end")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
