"""Enrich deliveries with attributes from the crop catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from fieldgrant.functions.text import as_code
from fieldgrant.operators.joins import skew_join
from fieldgrant.programs import FERTILIZER, SEEDS
from fieldgrant.sources.deliveries import read_deliveries
from fieldgrant.sources.lookups import read_crop_catalogue

UNCLASSIFIED = "NO_CLASIFICADO"

MAIN_ATTRIBUTES = (
    "nombre_cientifico",
    "familia_botanica",
    "tipo_ciclo",
    "clasificacion_economica",
    "uso_principal",
)


def with_crop_attributes(
    df: DataFrame, catalogue: DataFrame, attributes: Sequence[str] = MAIN_ATTRIBUTES
) -> DataFrame:
    """Add the attributes of each row's `codigo_cultivo`, among them `clasificacion_economica`.

    A crop that the catalogue lacks is classified NO_CLASIFICADO; a row without a crop gets nulls.
    """
    lookup_df = catalogue.select("codigo_cultivo", "in_catalog", *attributes)
    is_uncatalogued = isnotnull("codigo_cultivo") & isnull("in_catalog")
    economic_class = when(is_uncatalogued, UNCLASSIFIED).otherwise(
        col("clasificacion_economica")
    )
    enriched_df = skew_join(df, lookup_df, "codigo_cultivo")
    return enriched_df.withColumn("clasificacion_economica", economic_class).drop(
        "in_catalog"
    )


def crop_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged seed and fertilizer deliveries with botanical and economic crop attributes."""
    deliveries = read_deliveries(spark, data_dir, [SEEDS, FERTILIZER])
    delivery_crops = deliveries.select(
        "source", "id", as_code("cultivo").alias("codigo_cultivo")
    )
    enriched_df = with_crop_attributes(
        delivery_crops, read_crop_catalogue(spark, data_dir)
    )
    return enriched_df.select(*delivery_crops.columns, *MAIN_ATTRIBUTES)
