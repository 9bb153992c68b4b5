"""Input table schemas. Each table is a `<table>.parquet` file or folder in a single data folder.

Schemas are declared explicitly so that jobs skip schema inference and fail if a column changes.
"""

from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per raw record of an incoming CSV file, with that file's header line.
    "feed_records": """
        record_id bigint, feed string, file_name string, received_at timestamp_ntz,
        header string, line string""",
    # Staging: one row per delivery, typed but not cleaned.
    "stg_semilla": """
        id bigint, numero_acta string, organizacion string, nombres_apellidos string,
        cedula string, telefono string, genero string, edad int, canton string, parroquia string,
        localidad string, coordenada_x string, coordenada_y string,
        hectarias_beneficiadas decimal(10,2), entrega int, variedad string, cultivo string,
        fecha_entrega date, lugar_entrega string, responsable_agencia string,
        cedula_responsable string, precio_unitario decimal(10,2), observacion string, anio int,
        documento string, proceso string, hectarias_totales decimal(10,2),
        inversion decimal(12,2), cedula_jefe_sucursal string, sucursal string, fecha_retiro date,
        actualizacion string, rubro string, quintil int, score_quintil decimal(10,4),
        processed boolean, error_message string""",
    "stg_fertilizante": """
        id bigint, fecha_entrega date, asociaciones string, nombres_apellidos string,
        cedula string, telefono string, genero string, edad int, canton string, parroquia string,
        recinto string, coord_x string, coord_y string, hectareas decimal(10,2),
        fertilizante_nitrogenado int, npk_elementos_menores int, organico_foliar int,
        cultivo string, precio_kit decimal(10,2), lugar_entrega string, observacion string,
        anio int, processed boolean, error_message string""",
    "stg_plantas": """
        id bigint, actas string, asociaciones string, apellidos string, nombres string,
        nombres_completos string, cedula string, telefono string, genero string, edad int,
        canton string, parroquia string, recinto_comuna_sector string, coord_x decimal(15,2),
        coord_y decimal(15,2), hectareas decimal(10,2), entrega int, cultivo_1 string,
        fecha_entrega timestamp_ntz, lugar_entrega string, contratista string,
        cedula_contratista string, observacion string, precio_unitario decimal(10,3), anio int,
        rubro string, processed boolean, error_message string""",
    "stg_mecanizacion": """
        id bigint, nombres_apellidos string, cedula string, telefono string, genero string,
        edad int, canton string, agrupacion string, recinto string, coord_x string,
        coord_y string, hectareas_beneficiadas decimal(10,2), cultivo string, estado string,
        comentario string, cu_ha decimal(10,2), inversion decimal(12,2), anio int,
        processed boolean, error_message string""",
    # The operational store: grants, recipients, their addresses and their memberships.
    "beneficio": """
        id bigint, beneficiario_id bigint, tipo_beneficio string, tipo_cultivo string,
        fecha_entrega date, monto decimal(12,2), hectareas_beneficiadas decimal(10,2),
        acta string, lugar_entrega string, observaciones string, anio_beneficio int,
        created_at timestamp_ntz""",
    "beneficiario": """
        id bigint, cedula string, nombres_completos string, telefono string, genero string,
        fecha_nacimiento date, direccion_id bigint, hectarias_totales decimal(10,2)""",
    "direccion": """
        id bigint, canton string, parroquia string, recinto_comuna_sector string,
        coordenada_x string, coordenada_y string""",
    "beneficiario_asociacion": "beneficiario_id bigint, asociacion string",
    # Lookup tables: geography, the crop catalogue and each crop's budget per hectare.
    "canton_provincia": "orden bigint, canton string, provincia string, zona string, region string",
    "catalogo_cultivos": "codigo string, atributos string",
    "matriz_costos": """
        cultivo string, rendimiento int, precio_venta decimal(10,2),
        total_declarado decimal(10,2), tolerancia decimal(10,2),
        rubros array<struct<
            concepto string, cantidad decimal(10,2), unidad string,
            precio_unitario decimal(10,2), categoria string, tipo_costo string,
            subsidiable boolean>>""",
}

# Foreign keys referencing each table's id. Legacy loads left some orphaned references.
REFERENCES = {
    "beneficiario": {
        "beneficio": "beneficiario_id",
        "beneficiario_asociacion": "beneficiario_id",
    },
    "direccion": {"beneficiario": "direccion_id"},
}

# Columns that loads use for point lookups in large warehouse tables, with the main key first.
LOOKUP_KEYS = {
    "beneficiario": ("cedula", "id", "direccion_id"),
    "beneficiario_asociacion": ("beneficiario_id",),
    "beneficiario_nombres": ("id", "name_hash"),
    "beneficiario_programa": ("beneficiario_id",),
    "asociacion": ("nombre",),
    "direccion": ("id",),
    "direccion_claves": ("address_hash",),
    "dim_persona": ("persona_id",),
    "dim_ubicacion": ("ubicacion_id",),
    "persona_estado": ("beneficiario_id",),
}


def schema_of(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table])


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"
