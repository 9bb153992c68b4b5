"""Normalize and validate staged deliveries for matching and loading into the operational tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from fieldgrant.functions.coordinates import cast_coordinate
from fieldgrant.functions.dates import birth_year, first_of_january, is_valid_year
from fieldgrant.functions.text import (
    as_code,
    first_matching_label,
    trim_to_null,
    fill_null,
)
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.programs import PROGRAMS, UNSPECIFIED

# Delivery status values.
OK = "ok"
ERROR = "error"
NO_CEDULA = "no_cedula"


def address_struct(hamlet_col: str, x_col: str, y_col: str) -> Column:
    """Build an address struct, so that null fields compare equal when grouping and joining."""
    return struct(
        *alias_columns(
            canton=trim_to_null("canton"),
            parroquia=trim_to_null("parroquia"),
            recinto_comuna_sector=trim_to_null(hamlet_col),
            coordenada_x=cast_coordinate(col(x_col)),
            coordenada_y=cast_coordinate(col(y_col)),
        )
    )


def full_name() -> Column:
    """Return the recipient's full name, falling back to given names and surnames if it is blank."""
    fallback_name = concat(trim_to_null("nombres"), lit(" "), trim_to_null("apellidos"))
    return coalesce(trim_to_null("nombres_completos"), fallback_name)


def _normalize_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumns(
        {
            "cedula": trim_to_null("cedula"),
            "nombres_completos": fill_null(full_name(), UNSPECIFIED),
            "telefono": trim_to_null("telefono"),
            "genero": trim_to_null("genero"),
            "fecha_nacimiento": first_of_january(birth_year(col("edad"), col("anio"))),
            "address": address_struct("recinto", "coord_x", "coord_y"),
            "asociacion": trim_to_null("asociacion"),
            "tipo_cultivo": as_code("cultivo"),
        }
    )


def prepare_deliveries_lenient(deliveries: DataFrame) -> DataFrame:
    """Normalize deliveries and add `status` and `error_message`, filling in missing values.

    A missing national ID is replaced with a temporary one, and a missing crop with the program's
    default. A row fails validation only if its age implies an invalid birth year.
    """
    year_of_birth = birth_year(col("edad"), col("anio"))
    is_invalid = ~is_valid_year(year_of_birth)
    default_crops = {
        program.default_crop: col("program") == program.tag
        for program in PROGRAMS
        if program.default_crop != UNSPECIFIED
    }
    return _normalize_deliveries(deliveries).withColumns(
        {
            "cedula": coalesce(
                "cedula", concat(lit("TEMP_"), col("id").cast("string"))
            ),
            "tipo_cultivo": coalesce(
                "tipo_cultivo", first_matching_label(default_crops, UNSPECIFIED)
            ),
            "status": when(is_invalid, ERROR).otherwise(OK),
            "error_message": when(
                is_invalid, format_string("impossible birth year %d", year_of_birth)
            ),
        }
    )


def prepare_deliveries_strict(deliveries: DataFrame) -> DataFrame:
    """Normalize deliveries and add `status` and `error_message`, with no default ID or crop.

    A row without a national ID fails validation.
    """
    is_missing_id = isnull("cedula")
    return _normalize_deliveries(deliveries).withColumns(
        {
            "status": when(is_missing_id, NO_CEDULA).otherwise(OK),
            "error_message": when(is_missing_id, "required cedula is missing"),
        }
    )
