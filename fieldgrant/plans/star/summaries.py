"""Summary reports for the star schema: overall KPIs and totals by crop category, year and band."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
    upper,
    when,
)

from fieldgrant.functions.numbers import (
    safe_divide,
    rounded_percent,
    sum_or_zero,
    total,
    total_or_zero,
)
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.joins import scalar
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.plans.star import facts, loader, vocabulary
from fieldgrant.plans.star.dimensions import age_in_year
from fieldgrant.programs import REPORTING_DATE, SEEDS
from fieldgrant.sources import store
from fieldgrant.sources.lookups import read_cantons
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse


def crop_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grants, recipients, amount and area by keyword-matched crop category."""
    grants = store.read_grants(spark, data_dir).withColumn(
        "crop", upper("tipo_cultivo")
    )
    return grants.groupBy(vocabulary.crop_category(col("crop")).alias("category")).agg(
        *alias_columns(
            grants=count("*"),
            recipients=count_distinct("beneficiario_id"),
            amount=total("monto"),
            hectares=total("hectareas_beneficiadas"),
        )
    )


def star_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of KPIs and completeness percentages for the person data."""
    addresses = read_table(spark, data_dir, "direccion")
    memberships = read_table(spark, data_dir, "beneficiario_asociacion")
    cantons_in_use = addresses.select(upper("canton").alias("canton_code")).distinct()
    provinces = cantons_in_use.join(read_cantons(spark, data_dir), "canton_code")

    person_count = count("is_person")
    is_seed_recipient = col("is_person") & col("got_seeds")
    seed_recipient_count = count_if(is_seed_recipient)

    def percent_if(condition: Column, denominator: Column) -> Column:
        return rounded_percent(count_if(condition), denominator).cast("decimal(5,2)")

    kpis = _person_metrics(spark, data_dir).agg(
        *alias_columns(
            persons=person_count,
            grants=sum_or_zero("grants"),
            seed_recipients=seed_recipient_count,
            repeat_recipients=count_if(col("grants") > 1),
            farm_hectares=total_or_zero("farm_hectares"),
            amount=total_or_zero("amount"),
            mean_positive_amount=fill_null(
                safe_divide(F.sum("paid"), F.sum("paid_grants")), 0.0
            ),
            pct_seed=percent_if(is_seed_recipient, person_count),
            pct_phone=percent_if(col("has_phone"), person_count),
            pct_gender=percent_if(col("has_gender"), person_count),
            pct_age=percent_if(col("has_age"), person_count),
            pct_with_area=percent_if(
                is_seed_recipient & isnotnull("farm_hectares"), seed_recipient_count
            ),
            pct_with_organization=percent_if(
                is_seed_recipient & col("is_member"), seed_recipient_count
            ),
        )
    )
    return kpis.select(
        "persons",
        scalar(addresses, count("*")).alias("places"),
        "grants",
        scalar(memberships, count_distinct("asociacion")).alias("organizations"),
        *(
            "seed_recipients",
            "repeat_recipients",
            "farm_hectares",
            "amount",
            "mean_positive_amount",
        ),
        scalar(provinces, count_distinct("provincia")).alias("provinces"),
        *(name for name in kpis.columns if name.startswith("pct_")),
    )


def _person_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grant, recipient and membership data by recipient id in a single shuffle."""
    grants = store.read_grants(spark, data_dir).select(
        "beneficiario_id", "monto", (col("program") == SEEDS.tag).alias("got_seeds")
    )
    attributes = {
        "is_person": lit(True),
        "has_phone": isnotnull("telefono"),
        "has_gender": col("genero") != store.NOT_SPECIFIED,
        "has_age": isnotnull("fecha_nacimiento"),
        "farm_hectares": col("hectarias_totales"),
    }
    persons = store.read_recipients(spark, data_dir).select(
        "beneficiario_id", *alias_columns(**attributes)
    )
    memberships = read_table(spark, data_dir, "beneficiario_asociacion").select(
        "beneficiario_id", lit(True).alias("is_member")
    )
    positive_amount = when(col("monto") > 0, col("monto"))
    return (
        union_all([grants, persons, memberships])
        .groupBy("beneficiario_id")
        .agg(
            *alias_columns(grants=count("got_seeds"), amount=F.sum("monto")),
            *alias_columns(
                paid=F.sum(positive_amount), paid_grants=count(positive_amount)
            ),
            *(
                F.max(name).alias(name)
                for name in ("got_seeds", "is_member", *attributes)
            ),
        )
    )


def star_crop_year_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate seed and fertilizer facts by program and crop, and by program and calendar year.

    `breakdown` is "crop" or "year", and the other grouping column is null. Existing facts are not
    refreshed; only programs that have never been loaded into the star schema are loaded first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    routes = (loader.SEED_ROUTE, loader.FERTILIZER_ROUTE)
    if unloaded_routes := [
        route for route in routes if not loader.last_run(warehouse, route)
    ]:
        loader.load_star(warehouse, data_dir, unloaded_routes, refresh_dimensions=False)
    enriched_facts = facts.read_facts_with_attributes(
        warehouse, None, "dim_cultivo.nombre_cultivo AS crop_name"
    )
    facts_df = enriched_facts.withColumnsRenamed(
        {"tipo_beneficio": "program", "anio": "year"}
    )
    grouped = facts_df.groupingSets(
        [["program", "crop_name"], ["program", "year"]], "program", "crop_name", "year"
    )
    return grouped.agg(
        *alias_columns(
            breakdown=when(grouping("year") == 1, "crop").otherwise("year"),
            grants=count("*"),
            amount=total("valor_monetario"),
            mean_amount=safe_divide(F.sum("valor_monetario"), count("valor_monetario")),
            min_amount=F.min("valor_monetario"),
            max_amount=F.max("valor_monetario"),
        )
    )


def recipient_band_distribution(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate persons, recipients, grants and amount by broad age band and farm size band."""
    grants = store.read_grants(spark, data_dir)
    grant_totals = grants.groupBy("beneficiario_id").agg(
        *alias_columns(grants=count("*"), amount=F.sum("monto"))
    )
    persons = store.read_recipients(spark, data_dir).join(
        grant_totals, "beneficiario_id", "left"
    )
    band_columns = alias_columns(
        age_band=vocabulary.broad_age_band(age_in_year(as_of.year)),
        farm_band=fill_null(
            vocabulary.broad_farm_band(col("hectarias_totales")), store.NOT_SPECIFIED
        ),
    )
    return persons.groupBy(*band_columns).agg(
        *alias_columns(
            persons=count("*"),
            recipients=count("grants"),
            grants=sum_or_zero("grants"),
            amount=total_or_zero("amount"),
        )
    )
