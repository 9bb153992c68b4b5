"""Profile national IDs in the seed staging table by validation failure and province code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    sort_array,
    substring,
)

from fieldgrant.functions.national_id import strict_verdict
from fieldgrant.functions.numbers import safe_percent
from fieldgrant.functions.text import first_matching_label, trimmed
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.plans.quality.staging import raw_cedula
from fieldgrant.programs import SEEDS
from fieldgrant.sources.tables import read_table

HIGHEST_PROVINCE = "24"


def _distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (ID, name) pairs, so a person with multiple deliveries is counted once."""
    seeds = read_table(spark, data_dir, SEEDS.staging_table)
    return (
        seeds.filter(raw_cedula().isNotNull())
        .select("cedula", "nombres_apellidos")
        .distinct()
    )


def national_id_failure_profile(
    spark: SparkSession, data_dir: str, examples: int = 5
) -> DataFrame:
    """Count people by the first strict validation check their ID fails, with example IDs."""
    per_id = (
        _distinct_persons(spark, data_dir)
        .groupBy(trimmed("cedula").alias("cedula"))
        .count()
    )
    validated_ids = per_id.withColumn("reason", strict_verdict(col("cedula")))
    top_ids = top_n_per_group(validated_ids, examples, ["cedula"], within=["reason"])
    samples = top_ids.groupBy("reason").agg(
        sort_array(collect_list("cedula")).alias("examples")
    )
    totals = validated_ids.groupBy("reason").agg(F.sum("count").alias("pairs"))
    share = safe_percent(col("pairs"), F.sum("pairs").over(Window.partitionBy()))
    return totals.withColumn("pct", share).join(samples, "reason")


def national_id_province_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by the two-character prefix of their ID and flag invalid province codes."""
    persons = _distinct_persons(spark, data_dir).filter(length("cedula") >= 2)
    prefix = col("prefix")
    checks = {
        "non_numeric": ~prefix.rlike("[0-9]{2}"),
        "out_of_range": prefix > HIGHEST_PROVINCE,
    }
    return (
        persons.groupBy(substring("cedula", 1, 2).alias("prefix"))
        .agg(count("*").alias("pairs"))
        .withColumn("status", first_matching_label(checks, "ok"))
    )
