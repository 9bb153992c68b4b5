"""Match deliveries to existing persons and addresses, with fallbacks for incomplete keys."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnotnull, lit, struct

from fieldgrant.functions.text import first_matching_label, fill_null
from fieldgrant.operators.joins import Keys, skew_join_all, prefilter_with_bloom
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.plans.transform.cleaning import clean_text_columns
from fieldgrant.plans.upsert.batches import LOCATION_LEVELS, clean_batch
from fieldgrant.programs import FERTILIZER
from fieldgrant.sources.deliveries import read_deliveries
from fieldgrant.sources.tables import read_table

# Wildcard for an address level missing from the delivery. Safe because cleaned text is never empty.
ANY_LEVEL = ""


def _person_indexes(
    recipients: DataFrame, rows: DataFrame, name_candidates: DataFrame
) -> list[tuple[DataFrame, Keys]]:
    """Build lookups by national id and by name, keeping the lowest id to avoid join fan-out."""
    lookup_specs = (
        (recipients, "cedula", "by_cedula"),
        (name_candidates, "nombres_completos", "by_name"),
    )
    return [
        (
            prefilter_with_bloom(candidates, rows, join_key)
            .groupBy(join_key)
            .agg(F.min("id").alias(id_alias)),
            join_key,
        )
        for candidates, join_key, id_alias in lookup_specs
    ]


def match_persons(
    rows: DataFrame, recipients: DataFrame, name_candidates: DataFrame
) -> DataFrame:
    """Add `beneficiario_id` by matching recipients on `cedula`, falling back to the cleaned name.

    Names are only matched against `name_candidates`, which may be all recipients.
    """
    cleaned_candidates = clean_text_columns(name_candidates, "nombres_completos")
    joined = skew_join_all(rows, _person_indexes(recipients, rows, cleaned_candidates))
    return joined.select(
        *rows.columns, coalesce("by_cedula", "by_name").alias("beneficiario_id")
    )


def _address_key(parish: Column, hamlet: Column) -> list[Column]:
    return alias_columns(key_hamlet=hamlet, key_parish=parish, key_canton=col("canton"))


def _address_index(addresses: DataFrame) -> tuple[DataFrame, Keys]:
    """Build a lookup of the lowest address id per key, with parish and hamlet each optional.

    An "equal or missing" join condition would compare all pairs within a canton. Exploding each
    address into its four key variants allows an equi-join instead.
    """
    wildcard = lit(ANY_LEVEL)
    key_variants = product((col("parroquia"), wildcard), (col("recinto"), wildcard))
    exploded = addresses.select(
        "id",
        inline(array(*(struct(_address_key(*variant)) for variant in key_variants))),
    )
    join_keys = exploded.columns[1:]
    return (
        exploded.dropna().groupBy(join_keys).agg(F.min("id").alias("direccion_id")),
        join_keys,
    )


def clean_addresses(addresses: DataFrame) -> DataFrame:
    """Rename stored address columns to match the batch schema, and clean the location names."""
    column_mapping = {
        "recinto_comuna_sector": "recinto",
        "coordenada_x": "coord_x",
        "coordenada_y": "coord_y",
    }
    return clean_text_columns(
        addresses.withColumnsRenamed(column_mapping), *LOCATION_LEVELS
    )


def benefit_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every staged fertilizer row to an existing recipient and address.

    Case and padding are ignored on both sides. `matched_by` is cedula, name or none.
    """
    rows = clean_batch(read_deliveries(spark, data_dir, [FERTILIZER]))
    raw_recipients = read_table(spark, data_dir, "beneficiario")
    recipients = clean_text_columns(raw_recipients, "cedula", "nombres_completos")
    indexes = [
        *_person_indexes(recipients, rows, recipients),
        _address_index(clean_addresses(read_table(spark, data_dir, "direccion"))),
    ]
    address_keys = _address_key(
        fill_null("parroquia", ANY_LEVEL), fill_null("recinto", ANY_LEVEL)
    )
    match_conditions = {"cedula": isnotnull("by_cedula"), "name": isnotnull("by_name")}
    return skew_join_all(
        rows.select("id", "cedula", "nombres_completos", *address_keys), indexes
    ).select(
        "id",
        coalesce("by_cedula", "by_name").alias("beneficiario_id"),
        first_matching_label(match_conditions, "none").alias("matched_by"),
        "direccion_id",
    )
