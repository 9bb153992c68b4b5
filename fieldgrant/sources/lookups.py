"""The lookup tables in the shape that joins need: exactly one row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, get_json_object, lit, when

from fieldgrant.operators.dedupe import deduplicate_by_key
from fieldgrant.sources.tables import read_table

# The fields of a catalogue entry's JSON object.
CROP_ATTRIBUTES = {
    "nombre_cultivo": "string",
    "nombre_cientifico": "string",
    "familia_botanica": "string",
    "genero": "string",
    "tipo_ciclo": "string",
    "duracion_ciclo_dias": "int",
    "estacionalidad": "string",
    "clasificacion_economica": "string",
    "uso_principal": "string",
    "tipo_clima": "string",
    "requerimiento_agua": "string",
    "tipo_suelo_preferido": "string",
    "epoca_siembra_principal": "string",
    "epoca_cosecha_principal": "string",
}
CROP_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CROP_ATTRIBUTES.items())


def read_crop_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `codigo_cultivo`, `in_catalog` and the crop attributes (null for malformed JSON)."""
    # from_json alone would return partial results for malformed JSON. Wrap the text in an array with
    # a trailing sentinel, which is the second element only if the text is one well-formed value.
    sentinel = get_json_object(concat(lit("["), "atributos", lit(',"end"]')), "$[1]")
    valid_json = when(sentinel == "end", col("atributos"))
    attributes = from_json(valid_json, CROP_SCHEMA, {"allowSingleQuotes": "false"})
    parsed = read_table(spark, data_dir, "catalogo_cultivos").select(
        col("codigo").alias("codigo_cultivo"), attributes.alias("attributes")
    )
    return parsed.select(
        "codigo_cultivo", lit(True).alias("in_catalog"), "attributes.*"
    )


def read_cantons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `provincia`, `zona` and `region` per `canton_code`, the canton's upper-case name.

    Some names exist in two provinces, so deduplicate by keeping the entry with the lowest `orden`.
    """
    cantons = read_table(spark, data_dir, "canton_provincia")
    deduplicated = deduplicate_by_key(cantons, "canton", order="orden")
    return deduplicated.select(
        col("canton").alias("canton_code"), "provincia", "zona", "region"
    )
