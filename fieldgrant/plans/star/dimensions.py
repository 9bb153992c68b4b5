"""The five dimensions of the star schema. A member's key never changes once it is written.

Dates, persons and locations already have a stable numeric id, which serves as their key. Only
organizations and crops, which are identified by name, need surrogate keys.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_format,
    day,
    dayofweek,
    explode,
    format_string,
    get,
    greatest,
    isnotnull,
    lit,
    make_date,
    month,
    monthname,
    quarter,
    sequence,
    upper,
    weekofyear,
    when,
)

from fieldgrant.functions.numbers import null_if_out_of_range, parse_double
from fieldgrant.functions.text import as_code, classify_by_keywords, fill_null, trimmed
from fieldgrant.operators.dedupe import deduplicate_by_key
from fieldgrant.operators.joins import absent_from, matching, scalar
from fieldgrant.operators.keys import assign_ids
from fieldgrant.operators.merge import MergePolicy
from fieldgrant.operators.reshape import constant_rows, alias_columns, union_all
from fieldgrant.plans.star import vocabulary
from fieldgrant.plans.transform.enrichment import UNCLASSIFIED
from fieldgrant.programs import FERTILIZER, REPORTING_DATE, SEEDS
from fieldgrant.sources import store
from fieldgrant.sources.deliveries import read_deliveries
from fieldgrant.sources.keyed import KeyedTable, MergeResult
from fieldgrant.sources.lookups import (
    CROP_ATTRIBUTES,
    read_cantons,
    read_crop_catalogue,
)
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse, WriteResult

NO_ORGANIZATION_KEY = -1

# Pending updates: persons whose seed flag was set since the dimension was last rewritten.
SEED_FLAG_UPDATES = "dim_persona_raised_flags"
SEED_FLAG = "es_beneficiario_semillas"

# Recipient columns passed through to the person dimension unchanged.
PERSON_EXTRA_COLUMNS = (
    "nombres_completos",
    "telefono",
    "hectarias_totales",
    "direccion_id",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a natural key and an optional surrogate key."""

    table: str
    natural_key: str
    generated_key: str | None = None
    refreshed: tuple[str, ...] | None = None
    """The attributes that a refresh overwrites. Defaults to all attributes."""

    def refresh(self, draft: Draft, members: DataFrame) -> WriteResult | MergeResult:
        """Upsert members, overwriting the attributes of existing ones (SCD type 1).

        Only partitions that contain a changed member are rewritten.
        """
        if not draft.has(self.table):
            return draft.replace(self.table, self._keyed(members, None))
        attributes = self.refreshed or set(members.columns) - {self.generated_key}
        policies = dict.fromkeys(attributes, MergePolicy.OVERWRITE)
        assign_keys = partial(self._keyed, stored=draft.read(self.table))
        return KeyedTable(self.table, self.natural_key).merge(
            draft, members, policies, assign_keys
        )

    def extend(self, draft: Draft, members: DataFrame) -> WriteResult | MergeResult:
        """Append new members without updating existing ones or rewriting the table."""
        if not draft.has(self.table):
            return self.refresh(draft, members)
        stored = draft.read(self.table)
        new_members = absent_from(members, stored, self.natural_key)
        return draft.append(self.table, self._keyed(new_members, stored))

    def _keyed(self, members: DataFrame, stored: DataFrame | None) -> DataFrame:
        if self.generated_key is None:
            return members
        max_key = greatest(F.max(self.generated_key), lit(0))
        key_offset = 0 if stored is None else scalar(stored, max_key)
        return assign_ids(members, self.generated_key, self.natural_key, key_offset)


DATE_DIM = Dimension("dim_tiempo", "fecha")
LOCATION_DIM = Dimension(
    "dim_ubicacion", "ubicacion_id", refreshed=("provincia", "zona", "region")
)
ORGANIZATION_DIM = Dimension(
    "dim_organizacion", "nombre", "organizacion_key", ("tipo", "categoria")
)
PERSON_DIM = Dimension("dim_persona", "persona_id")
CROP_DIM = Dimension("dim_cultivo", "codigo_cultivo", "cultivo_key")


def date_key(date_col: str) -> Column:
    """Convert a date to a yyyymmdd integer, so facts can derive their date key without a join."""
    return (
        F.year(date_col).cast("bigint") * 10_000 + month(date_col) * 100 + day(date_col)
    )


def grant_histories(grants: DataFrame) -> DataFrame:
    """Aggregate grants per recipient into the date range and `got_seeds` flag for dimensions."""
    return grants.groupBy("beneficiario_id").agg(
        *alias_columns(
            first_day=F.min("fecha_entrega"),
            last_day=F.max("fecha_entrega"),
            got_seeds=bool_or(col("program") == SEEDS.tag),
        )
    )


def build_date_dimension(histories: DataFrame) -> DataFrame:
    """Build one row per date, with day and month names in English and Spanish.

    Covers full calendar years from the earliest `first_day` to the latest `last_day`.
    """
    year_range = histories.agg(
        sequence(F.year(F.min("first_day")), F.year(F.max("last_day")))
    )
    years = year_range.select(explode(year_range[0]).alias("year"))
    year_start = make_date("year", lit(1), lit(1))
    year_end = make_date("year", lit(12), lit(31))
    days = years.select(explode(sequence(year_start, year_end)).alias("fecha"))
    weekday = F.weekday("fecha")
    return days.select(
        "fecha",
        *alias_columns(
            tiempo_key=date_key("fecha"),
            dia=day("fecha"),
            dia_semana=dayofweek("fecha") - 1,
            nombre_dia=date_format("fecha", "EEEE"),
            semana=weekofyear("fecha"),
            mes=month("fecha"),
            nombre_mes=date_format("fecha", "MMMM"),
            mes_abrev=monthname("fecha"),
            trimestre=quarter("fecha"),
            nombre_trimestre=format_string("Q%d", quarter("fecha")),
            anio=F.year("fecha"),
            anio_mes=date_format("fecha", "yyyy-MM"),
            es_fin_semana=weekday >= 5,
            dia_semana_iso=weekday + 1,
            nombre_dia_es=get(lit(vocabulary.SPANISH_WEEKDAYS), weekday),
            nombre_mes_es=get(lit(vocabulary.SPANISH_MONTHS), month("fecha") - 1),
        ),
    )


def extend_calendar(draft: Draft, histories: DataFrame) -> WriteResult | MergeResult:
    """Extend the date dimension to cover the years in `histories`, leaving no gaps."""
    date_ranges = histories.select("first_day", "last_day")
    if draft.has(DATE_DIM.table):
        date_ranges = date_ranges.union(
            draft.read(DATE_DIM.table).select("fecha", "fecha")
        )
    return DATE_DIM.extend(draft, build_date_dimension(date_ranges))


def build_location_dimension(addresses: DataFrame, cantons: DataFrame) -> DataFrame:
    """Build one row per address with province, zone, region and any valid latitude/longitude."""
    return store.with_geography(addresses, cantons, "id").select(
        *alias_columns(ubicacion_id=col("id"), ubicacion_key=col("id")),
        "provincia",
        "canton",
        coalesce("parroquia", "canton").alias("parroquia"),
        col("recinto_comuna_sector").alias("comunidad"),
        "zona",
        "region",
        null_if_out_of_range(parse_double("coordenada_y"), -90, 90).alias("latitud"),
        null_if_out_of_range(parse_double("coordenada_x"), -180, 180).alias("longitud"),
    )


def build_organization_dimension(memberships: DataFrame) -> DataFrame:
    """Build one row per association, classified by name, plus a default "no organization" row."""
    default_member = constant_rows(
        memberships.sparkSession, "nombre", [store.NO_ORGANIZATION]
    )
    names = (
        memberships.select(col("asociacion").alias("nombre"))
        .union(default_member)
        .distinct()
    )
    is_default = col("nombre") == store.NO_ORGANIZATION
    upper_name = upper("nombre")
    unless_default = when(is_default, "NO_APLICA").otherwise
    return names.select(
        "nombre",
        *alias_columns(
            organizacion_key=when(is_default, NO_ORGANIZATION_KEY).cast("bigint"),
            tipo=unless_default(
                classify_by_keywords(upper_name, vocabulary.ORGANIZATION_TYPES, "OTROS")
            ),
            categoria=unless_default(
                classify_by_keywords(
                    upper_name, vocabulary.ORGANIZATION_SECTORS, "GENERAL"
                )
            ),
            estado=lit("ACTIVA"),
        ),
    )


def age_in_year(year: int) -> Column:
    """Return the age that a recipient reaches in the given year."""
    return year - F.year("fecha_nacimiento")


def person_attributes(as_of: date) -> dict[str, Column]:
    """Return a recipient's analytic attributes: gender, age, age band and farm size band."""
    age = age_in_year(as_of.year)
    return {
        "genero": fill_null("genero", store.NOT_SPECIFIED),
        "edad": age,
        "grupo_etario": vocabulary.age_band(age),
        "rango_hectarias": vocabulary.farm_band(col("hectarias_totales")),
    }


def build_person_dimension(
    recipients: DataFrame, memberships: DataFrame, histories: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per recipient with their attributes, seed flag and organization."""
    with_history = recipients.join(histories, "beneficiario_id", "left")
    return with_history.join(
        store.main_organizations(memberships), "beneficiario_id", "left"
    ).select(
        *alias_columns(
            persona_id=col("beneficiario_id"),
            persona_key=col("beneficiario_id"),
            cedula=col("cedula"),
            **person_attributes(as_of),
            es_beneficiario_semillas=fill_null("got_seeds", False),
            organizacion_nombre=col("organization"),
        ),
        *PERSON_EXTRA_COLUMNS,
    )


def read_current_persons(snapshot: Snapshot) -> DataFrame:
    """Read the person dimension with pending seed flag updates applied.

    The flags are up to date even while a stream is running.
    """
    persons = snapshot.read(PERSON_DIM.table)
    if not snapshot.folders(SEED_FLAG_UPDATES):
        return persons
    updates = snapshot.read(SEED_FLAG_UPDATES).withColumn("is_raised", lit(True))
    joined = persons.join(updates, "persona_id", "left")
    flag = col(SEED_FLAG) | isnotnull("is_raised")
    return joined.withColumn(SEED_FLAG, flag).drop("is_raised")


def stage_seed_flag_updates(draft: Draft, histories: DataFrame) -> None:
    """Stage flag updates for existing persons who received their first seed grant.

    The updates are appended to a separate table to avoid rewriting the dimension.
    """
    seed_recipients = histories.filter("got_seeds").selectExpr(
        "beneficiario_id AS persona_id"
    )
    unflagged = read_current_persons(draft).filter(~col(SEED_FLAG)).select("persona_id")
    draft.append(SEED_FLAG_UPDATES, matching(unflagged, seed_recipients, "persona_id"))


def apply_seed_flag_updates(draft: Draft) -> None:
    """Merge any pending seed flag updates into the person dimension, then clear them."""
    if draft.folders(SEED_FLAG_UPDATES):
        PERSON_DIM.refresh(
            draft, draft.read(SEED_FLAG_UPDATES).withColumn(SEED_FLAG, lit(True))
        )
    draft.forget(SEED_FLAG_UPDATES)


def build_crop_dimension(catalogue: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build one row per crop in the catalogue or the deliveries.

    Crops missing from the catalogue use the spelling from their first delivery.
    """
    spellings = deliveries.groupBy("precedence", "cultivo").agg(F.min("id").alias("id"))
    delivered_crops = spellings.select(
        "precedence",
        "id",
        *alias_columns(
            codigo_cultivo=as_code("cultivo"),
            in_catalog=lit(False),
            nombre_cultivo=trimmed("cultivo"),
            clasificacion_economica=lit(UNCLASSIFIED),
        ),
    )
    candidates = union_all(
        [catalogue.withColumn("precedence", lit(-1)), delivered_crops]
    )
    deduplicated = deduplicate_by_key(
        candidates, "codigo_cultivo", order=["precedence", "id"]
    )
    return deduplicated.filter(isnotnull("codigo_cultivo")).drop("precedence", "id")


def date_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend `dim_tiempo` to every day of every year that grants span, and return it.

    Weekdays are numbered from Sunday = 0 and names are in English. The stored table also has ISO
    weekdays and Spanish names.
    """
    date_bounds = ("fecha_entrega AS first_day", "fecha_entrega AS last_day")
    with Warehouse(spark, warehouse_dir).step() as draft:
        DATE_DIM.extend(
            draft,
            build_date_dimension(
                store.read_grants(spark, data_dir).selectExpr(*date_bounds)
            ),
        )
    return draft.read(DATE_DIM.table).drop(
        "dia_semana_iso", "nombre_dia_es", "nombre_mes_es"
    )


def place_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh `dim_ubicacion` from the addresses and the canton lookup, and return it."""
    members = build_location_dimension(
        read_table(spark, data_dir, "direccion"), read_cantons(spark, data_dir)
    )
    with Warehouse(spark, warehouse_dir).step() as draft:
        LOCATION_DIM.refresh(draft, members)
    return draft.read(LOCATION_DIM.table)


def organization_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh `dim_organizacion` from memberships, and return it. Key -1 means no organization."""
    memberships = read_table(spark, data_dir, "beneficiario_asociacion")
    with Warehouse(spark, warehouse_dir).step() as draft:
        ORGANIZATION_DIM.refresh(draft, build_organization_dimension(memberships))
    return draft.read(ORGANIZATION_DIM.table)


def person_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh `dim_persona` from the recipients, and return its analytic attributes."""
    histories = grant_histories(store.read_grants(spark, data_dir))
    recipients = store.read_recipients(spark, data_dir)
    memberships = read_table(spark, data_dir, "beneficiario_asociacion")
    with Warehouse(spark, warehouse_dir).step() as draft:
        PERSON_DIM.refresh(
            draft, build_person_dimension(recipients, memberships, histories, as_of)
        )
    return draft.read(PERSON_DIM.table).drop(*PERSON_EXTRA_COLUMNS)


def crop_dimension_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh `dim_cultivo` from the catalogue and the staged seed and fertilizer rows.

    Crops missing from the catalogue are added as unclassified members. Returns the dimension.
    """
    deliveries = read_deliveries(spark, data_dir, [SEEDS, FERTILIZER])
    with Warehouse(spark, warehouse_dir).step() as draft:
        CROP_DIM.refresh(
            draft,
            build_crop_dimension(read_crop_catalogue(spark, data_dir), deliveries),
        )
    return draft.read(CROP_DIM.table).select(
        "codigo_cultivo", "cultivo_key", "in_catalog", *CROP_ATTRIBUTES
    )
