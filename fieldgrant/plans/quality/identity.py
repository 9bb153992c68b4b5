"""Cluster deliveries that may belong to the same person by transitive ID and name matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit, struct

from fieldgrant.functions.national_id import identifying_id_or_null
from fieldgrant.functions.text import NULL_MARKERS, fill_null, tidied
from fieldgrant.operators.components import connected_components
from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.sources.deliveries import read_deliveries
from fieldgrant.workspace import materialize, materialize_and_clean_up


def with_clusters(df: DataFrame) -> DataFrame:
    """Add a `cluster` column from a numeric `cedula` and a `name`; it is null if both are null.

    To avoid pairwise row comparisons, each name is mapped to the lowest ID it occurs with (its
    `anchor`). The resulting graph contains only the IDs that share a name with another ID.
    """
    min_id_by_name = df.groupBy("name").agg(F.min("cedula").alias("anchor"))
    anchored_df = materialize(skew_join(df, min_id_by_name, "name"))
    components = connected_components(anchored_df.select("cedula", "anchor").dropna())
    nodes = anchored_df.withColumn("node", coalesce("cedula", "anchor"))
    id_cluster_key = coalesce("component", "node").cast("string")
    name_cluster_key = concat(lit("name "), "name")
    return skew_join(nodes, components, "node").select(
        *df.columns, coalesce(id_cluster_key, name_cluster_key).alias("cluster")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows from all four staging tables that are transitively linked by ID or name.

    Each row is annotated with its cluster's first row, row count and distinct ID count. Multiple
    IDs in a cluster suggest name collisions or typos. The placeholder ID is never used to match.
    """
    identities = read_deliveries(spark, data_dir).select(
        "source",
        "id",
        identifying_id_or_null(tidied("cedula")).cast("bigint").alias("cedula"),
        tidied("nombres_completos", (*NULL_MARKERS, "NULL")).alias("name"),
    )
    clustered_df = materialize_and_clean_up(
        spark, lambda: with_clusters(identities).drop("name")
    )
    id_stats = clustered_df.groupBy("cluster", "cedula").agg(
        *alias_columns(first_row=F.min(struct("source", "id")), size=count("*"))
    )
    cluster_stats = id_stats.groupBy("cluster").agg(
        *alias_columns(
            first_row=F.min("first_row"), size=F.sum("size"), cedulas=count("cedula")
        )
    )
    return skew_join(clustered_df, cluster_stats, "cluster").select(
        "source",
        "id",
        *alias_columns(
            cluster_source=coalesce("first_row.source", "source"),
            cluster_id=coalesce("first_row.id", "id"),
            cluster_rows=fill_null("size", 1),
            cluster_cedulas=fill_null("cedulas", 0),
        ),
    )
