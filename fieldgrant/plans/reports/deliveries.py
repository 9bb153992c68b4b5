"""Reports on data available only in staging tables: delivery sizes, unit prices and services."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    trim,
    upper,
)

from fieldgrant.functions.numbers import (
    safe_percent,
    safe_divide,
    sum_or_zero,
    total_or_zero,
)
from fieldgrant.functions.text import null_if_empty, fill_null, tidied
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.programs import MECHANIZATION, PLANTS, SEEDS
from fieldgrant.sources.store import NOT_SPECIFIED
from fieldgrant.sources.tables import read_table


def delivery_size_value(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the most frequent sizes of processed seed and plant deliveries, with unit costs."""
    deliveries = union_all(
        read_table(spark, data_dir, table)
        .filter(col("processed") & isnotnull("entrega"))
        .select(lit(table).alias("source"), "entrega", "precio_unitario")
        for table in (SEEDS.staging_table, PLANTS.staging_table)
    )
    units = count("*") * col("entrega")
    cost = F.sum("precio_unitario") * col("entrega")
    measures = {
        "deliveries": count("*"),
        "units": units,
        "cost": cost.cast("decimal(38,3)"),
        "mean_cost": safe_divide(cost, count("precio_unitario")),
        "cost_per_unit": safe_divide(cost, units),
    }
    sizes = deliveries.groupBy("source", "entrega").agg(*alias_columns(**measures))
    top_sizes = top_n_per_group(
        sizes, top, [desc("deliveries"), "entrega"], within=["source"]
    )
    return top_sizes.select("source", "position", "entrega", *measures)


def mechanization_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum area and investment of processed mechanization services by crop, treating nulls as 0."""
    services = read_table(spark, data_dir, MECHANIZATION.staging_table).filter(
        "processed"
    )
    crop = fill_null(null_if_empty(upper(trim("cultivo"))), "SIN CULTIVO")
    return services.groupBy(crop.alias("crop")).agg(
        *alias_columns(
            services=count("*"),
            hectares=total_or_zero("hectareas_beneficiadas"),
            mean_hectares=safe_divide(
                sum_or_zero("hectareas_beneficiadas"), count("*")
            ),
            investment=total_or_zero("inversion"),
            mean_investment=safe_divide(sum_or_zero("inversion"), count("*")),
        )
    )


def plant_deliveries_by_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and size of processed cacao plant deliveries by canton."""
    deliveries = read_table(spark, data_dir, PLANTS.staging_table).filter("processed")
    canton = fill_null(tidied("canton"), NOT_SPECIFIED)
    canton_stats = deliveries.groupBy(canton.alias("canton")).agg(
        *alias_columns(
            deliveries=count("*"),
            associations=count_distinct(tidied("asociaciones")),
            plants=sum_or_zero("entrega"),
            min_plants=F.min("entrega"),
            max_plants=F.max("entrega"),
            mean_plants=avg("entrega"),
            hectares=total_or_zero("hectareas"),
        )
    )
    share = safe_percent(
        col("deliveries"), F.sum("deliveries").over(Window.partitionBy())
    )
    return canton_stats.withColumn("pct_of_deliveries", share)
