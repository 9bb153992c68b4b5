"""Header-to-column mappings and parsing rules for the six input feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnull,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from fieldgrant.functions.dates import (
    DAY_FIRST,
    MONTH_FIRST,
    DateFormat,
    parse_date,
    parse_timestamp,
)
from fieldgrant.functions.numbers import parse_decimal, parse_int
from fieldgrant.functions.text import first_matching_label
from fieldgrant.programs import (
    FERTILIZER,
    MECHANIZATION,
    OLDER_FERTILIZER,
    PLANTS,
    SEEDS,
)
from fieldgrant.sources.records import (
    is_blank_record,
    is_non_empty,
    positions_of,
    trim_cells,
    select_cells,
    with_cells,
)
from fieldgrant.sources.schemas import SCHEMAS

# Record outcomes, in order of precedence.
MALFORMED = "malformed"
BLANK = "blank"
REJECTED = "rejected"
STAGED = "staged"
OUTCOMES = (MALFORMED, BLANK, REJECTED, STAGED)

# Campaign year for sheets without a year column.
DEFAULT_YEAR = 2024


def verbatim(cells: Column) -> Column:
    """Set cells that exactly match a null marker to null, leaving the rest unchanged."""
    return transform(cells, lambda cell: when(is_non_empty(cell), cell))


def with_padding(cells: Column) -> Column:
    """Set cells that match a null marker after trimming to null, leaving the rest untrimmed."""
    return zip_with(
        cells,
        trim_cells(cells),
        lambda cell, trimmed: when(is_non_empty(trimmed), cell),
    )


def without_padding(cells: Column) -> Column:
    """Trim the cells and replace null markers with null."""
    return verbatim(trim_cells(cells))


def without_formulas(cells: Column) -> Column:
    """Apply `without_padding`, and set cells exported as formulas instead of values to null."""
    return transform(
        without_padding(cells), lambda cell: when(~cell.startswith("="), cell)
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for parsing one type of input file into staging rows."""

    name: str
    table: str
    schema: str
    headers: Mapping[str, str]
    """Maps each staging column to its source header."""
    read_cells: Callable[[Column], Column]
    """Normalizes an array of raw cells into an array of nullable strings."""
    date_forms: tuple[DateFormat, ...] = MONTH_FIRST
    decimal_comma: tuple[str, ...] = ()
    """Columns in which a comma is parsed as the decimal separator."""
    must_parse: tuple[str, ...] = ()
    """Columns whose non-null values must parse, or the record is rejected."""
    required: tuple[str, ...] = ()
    """Columns that must be non-null after parsing, or the record is rejected."""
    defaults: Mapping[str, object] = field(default_factory=dict)
    """Defaults for columns missing from the header. Not applied to empty or unparseable cells."""
    derived: Mapping[str, str] = field(default_factory=dict)
    """SQL expressions for columns derived from the typed columns."""
    keeps_blank_records: bool = False

    @property
    def quarantine_table(self) -> str:
        """The table that holds the feed's malformed and rejected records."""
        return f"quarantine_{self.name.lower()}"

    @property
    def slots(self) -> dict[str, int]:
        """Each column's index in the array of cells selected from a record."""
        return {column: index for index, column in enumerate(self.headers)}

    @property
    def columns(self) -> list[str]:
        """The staging columns that the feed populates."""
        return [*self.headers, *self.derived]


SEED_SHEET = Feed(
    name=SEEDS.tag,
    table=SEEDS.staging_table,
    schema=SCHEMAS[SEEDS.staging_table],
    headers={
        "numero_acta": "ACTAS",
        "organizacion": "ASOCIACIONES",
        "nombres_apellidos": "NOMBRES COMPLETOS",
        "cedula": "CEDULA",
        "telefono": "TELEFONO",
        "genero": "GENERO",
        "edad": "EDAD",
        "canton": "CANTON",
        "parroquia": "PARROQUIA",
        "localidad": "RECINTO, COMUNA O SECTOR",
        "coordenada_x": "X",
        "coordenada_y": "Y",
        "hectarias_beneficiadas": "HECTAREAS",
        "entrega": "ENTREGA",
        "variedad": "VARIEDAD",
        "cultivo": "CULTIVO 1",
        "fecha_entrega": "FECHA DE ENTREGA",
        "lugar_entrega": "LUGAR DE ENTREGA",
        "responsable_agencia": "RESPONSABLE DE AGENCIA",
        "cedula_responsable": "CEDULA2",
        "precio_unitario": "PRECIO UNITARIO",
        "observacion": "OBSERVACION",
        "anio": "AÑO",
    },
    read_cells=with_padding,
    must_parse=("fecha_entrega",),
)

FERTILIZER_SHEET = Feed(
    name=FERTILIZER.tag,
    table=FERTILIZER.staging_table,
    schema=SCHEMAS[FERTILIZER.staging_table],
    headers={
        "fecha_entrega": "FECHA DE ENTREGA",
        "asociaciones": "ASOCIACIONES",
        "nombres_apellidos": "APELLIDOS Y NOMBRES",
        "cedula": "CEDULA",
        "telefono": "TELEFONO",
        "genero": "GENERO",
        "edad": "EDAD",
        "canton": "CANTON",
        "parroquia": "PARROQUIA",
        "recinto": "RECINTO, COMUNA O SECTOR",
        "coord_x": "X",
        "coord_y": "Y",
        "hectareas": "HECTAREAS",
        "fertilizante_nitrogenado": "FERTILIZANTE NITROGENADO",
        "npk_elementos_menores": "(N-P-K) + ELEMENTOS MENORES",
        "organico_foliar": "ORGANICO FOLIAR",
        "cultivo": "CULTIVO",
        "precio_kit": "Precio_Kit",
        "lugar_entrega": "LUGAR DE ENTREGA",
        "observacion": "OBSERVACION",
        "anio": "AÑO",
    },
    read_cells=without_padding,
    date_forms=DAY_FIRST,
    required=("nombres_apellidos", "anio"),
    defaults={"anio": DEFAULT_YEAR},
)

PLANT_SHEET = Feed(
    name=PLANTS.tag,
    table=PLANTS.staging_table,
    schema=SCHEMAS[PLANTS.staging_table],
    headers={
        "actas": "ACTAS",
        "asociaciones": "ASOCIACIONES",
        "apellidos": "APELLIDOS",
        "nombres": "NOMBRES",
        "nombres_completos": "NOMBRES COMPLETOS",
        "cedula": "CEDULA",
        "telefono": "TELEFONO",
        "genero": "GENERO",
        "edad": "EDAD",
        "canton": "CANTON",
        "parroquia": "PARROQUIA",
        "recinto_comuna_sector": "RECINTO, COMUNA O SECTOR",
        "coord_x": "X",
        "coord_y": "Y",
        "hectareas": "HECTAREAS",
        "entrega": "ENTREGA",
        "cultivo_1": "CULTIVO 1",
        "fecha_entrega": "FECHA DE ENTREGA",
        "lugar_entrega": "LUGAR DE ENTREGA",
        "contratista": "CONTRATISTA",
        "cedula_contratista": "CEDULA2",
        "observacion": "OBSERVACION",
        "precio_unitario": "PRECIO UNITARIO",
        "anio": "AÑO",
        "rubro": "RUBRO",
    },
    read_cells=without_formulas,
    decimal_comma=("precio_unitario",),
)

MECHANIZATION_SHEET = Feed(
    name=MECHANIZATION.tag,
    table=MECHANIZATION.staging_table,
    schema=SCHEMAS[MECHANIZATION.staging_table],
    headers={
        "nombres_apellidos": "APELLIDOS Y NOMBRES",
        "cedula": "CÉDULA DE IDENTIDAD",
        "telefono": "NÚMERO DE TELÉFONO",
        "genero": "Género",
        "edad": "EDAD",
        "canton": "CANTON",
        "agrupacion": "AGRUPACIÓN",
        "recinto": "RECINTO, COMUNA O SECTOR",
        "coord_x": "X",
        "coord_y": "Y",
        "hectareas_beneficiadas": "HECTÁREAS BENEFICIADAS",
        "cultivo": "CULTIVO",
        "estado": "ESTADO",
        "comentario": "COMENTARIO",
        "cu_ha": "CU-HA",
        "inversion": "INVERSION",
        "anio": "AÑO",
    },
    read_cells=without_formulas,
    required=("nombres_apellidos", "anio"),
    defaults={"anio": DEFAULT_YEAR},
)

SHEETS = (SEED_SHEET, FERTILIZER_SHEET, PLANT_SHEET, MECHANIZATION_SHEET)

# The legacy seed export uses the staging table's column names as its headers.
_SEED_EXPORT_COLUMNS = """
    numero_acta documento proceso organizacion nombres_apellidos cedula telefono genero edad
    coordenada_x coordenada_y canton parroquia localidad hectarias_totales hectarias_beneficiadas
    cultivo precio_unitario inversion responsable_agencia cedula_jefe_sucursal sucursal
    fecha_retiro anio observacion actualizacion rubro quintil score_quintil""".split()

SEED_EXPORT = Feed(
    name="SEMILLAS_CSV",
    table=SEEDS.staging_table,
    schema=SCHEMAS[SEEDS.staging_table],
    headers={column: column for column in _SEED_EXPORT_COLUMNS},
    read_cells=verbatim,
    must_parse=(
        "edad",
        "hectarias_totales",
        "hectarias_beneficiadas",
        "precio_unitario",
        "inversion",
        "fecha_retiro",
        "anio",
        "quintil",
        "score_quintil",
    ),
    keeps_blank_records=True,
)

# The legacy fertilizer export has a different schema from the sheet, and its own staging table.
FERTILIZER_EXPORT = Feed(
    name="FERTILIZANTES_CSV",
    table=OLDER_FERTILIZER.staging_table,
    schema="""
        id bigint, numero_acta string, organizacion string, nombres_apellidos string,
        cedula string, telefono string, genero string, edad int, coordenada_x string,
        coordenada_y string, canton string, parroquia string, localidad string,
        hectarias_totales decimal(10,2), hectarias_beneficiadas decimal(10,2),
        tipo_cultivo string, cantidad_sacos int, precio_unitario decimal(10,2),
        costo_total decimal(10,2), responsable_agencia string, cedula_jefe_sucursal string,
        sucursal string, fecha_entrega date, anio int, observacion string, rubro string,
        processed boolean, error_message string""",
    headers={
        "numero_acta": "acta",
        "organizacion": "organizacion",
        "nombres_apellidos": "nombres_apellidos",
        "cedula": "cedula",
        "telefono": "telefono",
        "genero": "genero",
        "edad": "edad",
        "coordenada_x": "coordenada_x",
        "coordenada_y": "coordenada_y",
        "canton": "canton",
        "parroquia": "parroquia",
        "localidad": "localidad",
        "hectarias_totales": "hactarias",
        "hectarias_beneficiadas": "hactarias",
        "tipo_cultivo": "tipo_cultivo",
        "cantidad_sacos": "numero_kits_entregados",
        "precio_unitario": "precio_kit",
        "costo_total": "precio_kit",
        "responsable_agencia": "responsable",
        "cedula_jefe_sucursal": "cedula_responsable",
        "sucursal": "lugar_entrega",
        "fecha_entrega": "fecha_entrega",
        "observacion": "observacion",
        "rubro": "rubro",
    },
    read_cells=verbatim,
    must_parse=(
        "edad",
        "hectarias_totales",
        "cantidad_sacos",
        "precio_unitario",
        "fecha_entrega",
    ),
    derived={"anio": "year(fecha_entrega)"},
    keeps_blank_records=True,
)

FEEDS = (*SHEETS, SEED_EXPORT, FERTILIZER_EXPORT)


def parse_feed(
    records_df: DataFrame, feed: Feed, headers_df: DataFrame | None = None
) -> DataFrame:
    """Parse and validate each feed record independently. See `with_cells` for `headers_df`.

    Returns:
        One row per record: `id`, the feed's typed columns, `feed`, `file_name`, `received_at`,
        `outcome`, and for a malformed or rejected record its `reject_reason` and `line`. The
        reason is "malformed" or the name of the first column that failed.
    """
    feed_df = records_df.filter(col("feed") == feed.name)
    cells_df = with_cells(
        feed_df, positions_of(list(feed.headers.values())), headers_df
    )
    normalized_df = cells_df.withColumn("texts", feed.read_cells(select_cells()))
    validated_df = _with_typed_columns(normalized_df, feed).withColumn(
        "finding", _rejection_reason(feed)
    )

    reason = col("finding")
    is_quarantined = reason != BLANK
    outcome = when(reason.isin(MALFORMED, BLANK), reason).when(is_quarantined, REJECTED)
    return validated_df.select(
        col("record_id").alias("id"),
        *feed.headers,
        *(expr(sql_expr).alias(column) for column, sql_expr in feed.derived.items()),
        "feed",
        "file_name",
        "received_at",
        outcome.otherwise(STAGED).alias("outcome"),
        when(is_quarantined, reason).alias("reject_reason"),
        when(is_quarantined, col("line")).alias("line"),
    )


def _with_typed_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Extract the feed's columns from the `texts` array and parse them to their schema types."""
    select_exprs = (
        f"get(texts, {index}) AS {column}" for column, index in feed.slots.items()
    )
    typed_columns = {
        column.name: _parse_column(feed, column.name, column.dataType)
        for column in StructType.fromDDL(feed.schema)
        if column.name in feed.headers and column.dataType != StringType()
    }
    for column, default in feed.defaults.items():
        is_missing = get("layout", feed.slots[column]) < 0
        typed_columns[column] = when(is_missing, default).otherwise(
            typed_columns.get(column, col(column))
        )
    return df.selectExpr("*", *select_exprs).withColumns(typed_columns)


def _rejection_reason(feed: Feed) -> Column:
    """Return why a record is not staged (malformed, blank or the failing column), or null."""
    conditions = {MALFORMED: ~col("well_formed")}
    if not feed.keeps_blank_records:
        conditions[BLANK] = is_blank_record(col("line"))
    for column in feed.must_parse:
        conditions[column] = (
            isnull(column) & get("texts", feed.slots[column]).isNotNull()
        )
    for column in feed.required:
        conditions[column] = isnull(column)
    return first_matching_label(conditions)


def _parse_column(feed: Feed, column: str, data_type: DataType) -> Column:
    text = translate(column, ",", ".") if column in feed.decimal_comma else col(column)
    match data_type:
        case IntegerType():
            return parse_int(text)
        case DecimalType():
            return parse_decimal(text, data_type.simpleString())
        case DateType():
            return parse_date(text, feed.date_forms)
        case TimestampNTZType():
            return parse_timestamp(text, feed.date_forms)
    raise TypeError(
        f"{feed.name}: no rule reads {column} as {data_type.simpleString()}"
    )
