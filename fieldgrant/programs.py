"""The four subsidy programs and the mappings from common columns to their staging columns."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import upper

# Default reference date for ages and date windows. Jobs can override it.
REPORTING_DATE = date(2025, 8, 31)

# Placeholder for a missing name or crop in the operational tables.
UNSPECIFIED = "NO_ESPECIFICADO"

RICE = "ARROZ"
MAIZE = "MAIZ"


@dataclass(frozen=True, eq=False)
class Program:
    """A subsidy program."""

    tag: str
    """The program's identifier in `feed_records.feed` and `beneficio.tipo_beneficio`."""
    staging_table: str
    detail_table: str
    own_names: Mapping[str, str]
    """Maps common column names to staging column names where the two differ."""
    detail_columns: tuple[str, ...]
    """Program-specific staging columns, stored alongside each grant."""
    default_crop: str = UNSPECIFIED


SEEDS = Program(
    tag="SEMILLAS",
    staging_table="stg_semilla",
    detail_table="beneficio_semillas",
    own_names={
        "nombres_completos": "nombres_apellidos",
        "asociacion": "organizacion",
        "recinto": "localidad",
        "coord_x": "coordenada_x",
        "coord_y": "coordenada_y",
        "hectareas": "hectarias_beneficiadas",
        "monto": "precio_unitario",
        "acta": "numero_acta",
    },
    detail_columns=(
        "numero_acta",
        "variedad",
        "entrega",
        "responsable_agencia",
        "cedula_responsable",
        "documento",
        "proceso",
        "sucursal",
        "fecha_retiro",
        "precio_unitario",
        "inversion",
        "quintil",
        "score_quintil",
    ),
)

FERTILIZER = Program(
    tag="FERTILIZANTES",
    staging_table="stg_fertilizante",
    detail_table="beneficio_fertilizantes",
    own_names={
        "nombres_completos": "nombres_apellidos",
        "asociacion": "asociaciones",
        "monto": "precio_kit",
    },
    detail_columns=(
        "fertilizante_nitrogenado",
        "npk_elementos_menores",
        "organico_foliar",
        "precio_kit",
        "asociaciones",
        "coord_x",
        "coord_y",
    ),
)

# The fertilizer program's legacy export, whose schema differs from the sheet's.
OLDER_FERTILIZER = Program(
    tag=FERTILIZER.tag,
    staging_table="stg_fertilizante_csv",
    detail_table="beneficio_fertilizantes_csv",
    own_names={
        **SEEDS.own_names,
        "cultivo": "tipo_cultivo",
        "monto": "costo_total",
        "lugar_entrega": "sucursal",
    },
    detail_columns=(
        "numero_acta",
        "cantidad_sacos",
        "precio_unitario",
        "costo_total",
        "responsable_agencia",
        "cedula_jefe_sucursal",
        "sucursal",
        "rubro",
    ),
)

PLANTS = Program(
    tag="PLANTAS",
    staging_table="stg_plantas",
    detail_table="beneficio_plantas",
    own_names={
        "asociacion": "asociaciones",
        "recinto": "recinto_comuna_sector",
        "cultivo": "cultivo_1",
        "monto": "precio_unitario",
        "acta": "actas",
    },
    detail_columns=(
        "actas",
        "contratista",
        "cedula_contratista",
        "entrega",
        "precio_unitario",
        "rubro",
    ),
    default_crop="CACAO",
)

MECHANIZATION = Program(
    tag="MECANIZACION",
    staging_table="stg_mecanizacion",
    detail_table="beneficio_mecanizacion",
    own_names={
        "nombres_completos": "nombres_apellidos",
        "asociacion": "agrupacion",
        "hectareas": "hectareas_beneficiadas",
        "monto": "inversion",
        "observacion": "comentario",
    },
    detail_columns=("estado", "cu_ha", "inversion", "agrupacion", "coord_x", "coord_y"),
)

# In order of precedence: if a person appears in several programs, the first program's row is used.
PROGRAMS = (SEEDS, FERTILIZER, PLANTS, MECHANIZATION)


def program_tag() -> Column:
    """Return a stored grant's program tag in upper case. Legacy loads wrote it in lower case."""
    return upper("tipo_beneficio")
