"""Input batches for the upserts: staged rows in the common schema, with cleaned text columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from fieldgrant.plans.transform.cleaning import clean_text_columns
from fieldgrant.plans.transform.entities import person_natural_key, has_name
from fieldgrant.programs import SEEDS, Program
from fieldgrant.sources.deliveries import is_pending, read_deliveries

PERSON_FIELDS = ("cedula", "nombres_completos", "telefono", "genero")
LOCATION_LEVELS = ("canton", "parroquia", "recinto")


def clean_batch(deliveries: DataFrame) -> DataFrame:
    """Clean the text columns that identify an entity."""
    return clean_text_columns(
        deliveries, *PERSON_FIELDS, *LOCATION_LEVELS, "asociacion"
    )


def has_person_name() -> Column:
    """Check whether a cleaned delivery has a name. Only seed exports use "NULL" as a placeholder."""
    name_column = "nombres_completos"
    return when(col("program") == SEEDS.tag, has_name(name_column)).otherwise(
        isnotnull(name_column)
    )


def with_person_key(batch: DataFrame) -> DataFrame:
    """Add the `person` key column to a cleaned batch if absent. It is null for rows without a name."""
    if "person" in batch.columns:
        return batch
    return batch.withColumn(
        "person", when(has_person_name(), person_natural_key("nombres_completos"))
    )


def read_pending_batch(
    spark: SparkSession, data_dir: str, *programs: Program
) -> DataFrame:
    """Read and clean the pending deliveries for the given programs."""
    return clean_batch(read_deliveries(spark, data_dir, programs).filter(is_pending()))
