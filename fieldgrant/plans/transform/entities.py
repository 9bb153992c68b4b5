"""Extract distinct persons, locations, organizations and crops from deliveries.

Deduplication keeps each entity's first row and reuses its id as the entity id, which gives unique,
stable ids without generating a sequence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    when,
)

from fieldgrant.functions import coordinates
from fieldgrant.functions.text import classify_by_keywords, fill_null
from fieldgrant.operators.dedupe import first_non_null, deduplicate_by_key
from fieldgrant.operators.ordering import with_row_number
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.plans.transform.cleaning import (
    repaired_seed_coordinates,
    clean_text_columns,
)
from fieldgrant.plans.transform.enrichment import with_crop_attributes
from fieldgrant.programs import FERTILIZER, SEEDS
from fieldgrant.sources.lookups import CROP_ATTRIBUTES
from fieldgrant.sources.tables import read_table

PERSON_TEXT_COLUMNS = ("cedula", "nombres_apellidos", "telefono", "genero")

# Organization type -> keywords to match in the organization name.
ORGANIZATION_KINDS = {
    "ASOCIACION": ("ASOC",),
    "COOPERATIVA": ("COOP",),
    "JUNTA": ("JUNTA",),
    "CENTRO": ("CENTRO",),
    "GRUPO": ("GRUPO",),
}


def has_name(name_col: str = "nombres_apellidos") -> Column:
    """Check that a cleaned name is present. Some exports use the string "NULL" for missing names."""
    return col(name_col) != "NULL"


def person_natural_key(name_col: str) -> Column:
    """Build a person's natural key from `cedula`, falling back to the name."""
    return coalesce(concat("cedula", lit(" (id)")), concat(name_col, lit(" (name)")))


def place_key(locality_col: str) -> Column:
    """Build a "|"-delimited key from canton, parish and locality, or null if canton is null."""
    levels = array("canton", "parroquia", locality_col)
    return when(isnotnull("canton"), array_join(levels, "|", ""))


def organization_kind(name_col: str) -> Column:
    """Infer the organization type from keywords in an uppercase name."""
    return classify_by_keywords(col(name_col), ORGANIZATION_KINDS, "OTRO")


def extract_organizations(df: DataFrame, name_col: str) -> DataFrame:
    """Return the distinct organizations in `name_col` with their types."""
    distinct_df = df.groupBy(col(name_col).alias("nombre")).agg(
        F.min("id").alias("organizacion_id")
    )
    return distinct_df.dropna().withColumn(
        "tipo_organizacion", organization_kind("nombre")
    )


def crops(df: DataFrame, code_col: str, catalogue: DataFrame) -> DataFrame:
    """Return the distinct crops in `code_col` with all their catalogue attributes."""
    distinct_df = df.groupBy(col(code_col).alias("codigo_cultivo")).agg(
        F.min("id").alias("id")
    )
    enriched_df = with_crop_attributes(
        distinct_df.dropna(), catalogue, list(CROP_ATTRIBUTES)
    )
    return enriched_df.withColumnRenamed("id", "cultivo_id")


def seed_persons(df: DataFrame) -> DataFrame:
    """Return the first row per `person_key`, with its id as `first_id` and a `deliveries` count."""
    person_records = df.select(
        "person_key", "id", *PERSON_TEXT_COLUMNS, "edad", "hectarias_totales"
    )
    persons = deduplicate_by_key(person_records, "person_key", deliveries=count("*"))
    has_land = fill_null(col("hectarias_totales") > 0, False)
    return persons.withColumnRenamed("id", "first_id").withColumn(
        "is_seed_recipient", has_land
    )


def seed_places(df: DataFrame) -> DataFrame:
    """Return the first row per non-null `place_key`, with repaired coordinates."""
    location_columns = ("canton", "parroquia", "localidad")
    location_records = df.select(
        "place_key", "id", *location_columns, "coordenada_x", "coordenada_y"
    )
    return deduplicate_by_key(
        location_records.filter(isnotnull("place_key")), "place_key"
    ).select(
        "place_key",
        col("id").alias("ubicacion_id"),
        *location_columns,
        *alias_columns(**repaired_seed_coordinates()),
    )


def extract_fertilizer_locations(df: DataFrame) -> DataFrame:
    """Return distinct locations that have a canton, with the first valid coordinate per axis."""
    axis_columns = {"x": "coord_x", "y": "coord_y"}
    repaired_df = (
        df.filter(isnotnull("canton"))
        .withColumns(
            {
                axis: coordinates.clean_coordinate_text(column)
                for axis, column in axis_columns.items()
            }
        )
        .withColumns(
            {axis: coordinates.halved_if_doubled(col(axis)) for axis in axis_columns}
        )
        .withColumns(
            {axis: coordinates.parse_bounded_coordinate(axis) for axis in axis_columns}
        )
    )
    return repaired_df.groupBy("canton", "parroquia", "recinto").agg(
        *alias_columns(
            x=first_non_null("x"), y=first_non_null("y"), deliveries=count("*")
        ),
        F.min("id").alias("ubicacion_id"),
    )


def person_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract persons from staged seed rows, deduplicated by national id or, if missing, by name.

    Attributes come from each person's first row. `persona_id` is assigned in order of appearance.
    """
    seeds = clean_text_columns(
        read_table(spark, data_dir, SEEDS.staging_table), *PERSON_TEXT_COLUMNS
    )
    person_key = coalesce("cedula", "nombres_apellidos")
    keyed_df = seeds.filter(has_name()).withColumn("person_key", person_key)
    persons = with_row_number(seed_persons(keyed_df), "first_id", "persona_id")
    return persons.select(
        "person_key",
        "persona_id",
        "first_id",
        *PERSON_TEXT_COLUMNS,
        "edad",
        "is_seed_recipient",
        "deliveries",
    )


def place_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract locations from staged fertilizer rows, with coordinates and delivery counts."""
    staged_df = read_table(spark, data_dir, FERTILIZER.staging_table)
    locations = extract_fertilizer_locations(
        clean_text_columns(staged_df, "canton", "parroquia", "recinto")
    )
    return locations.drop("ubicacion_id")
