"""Reports per program: totals, crops, distributions and trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    stddev_samp,
    trunc,
    when,
    year,
)

from fieldgrant.functions.numbers import (
    safe_divide,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    sum_or_zero,
    total,
)
from fieldgrant.operators.joins import skew_join, scalar
from fieldgrant.operators.ordering import exact_percentiles
from fieldgrant.operators.reshape import explode_named_rows, alias_columns
from fieldgrant.plans.reports.measures import (
    grant_measures,
    is_input_program,
    reported_crop,
)
from fieldgrant.programs import FERTILIZER, SEEDS
from fieldgrant.sources.lookups import read_crop_catalogue
from fieldgrant.sources.store import read_grants, read_recipients
from fieldgrant.sources.tables import read_table

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)


def program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grants, recipients and amounts per program, and append a TOTAL row.

    The TOTAL row sums the program rows, so a recipient in two programs is counted twice.
    """
    program_stats = (
        read_grants(spark, data_dir).groupBy("program").agg(*grant_measures())
    )
    program_rows = program_stats.select(
        "program", lit(False).alias("is_total"), "grants", "recipients", "amount"
    )
    grand_total = program_rows.agg(
        *alias_columns(
            program=lit("TOTAL"),
            is_total=lit(True),
            grants=sum_or_zero("grants"),
            recipients=sum_or_zero("recipients"),
            amount=total("amount"),
        )
    )
    return program_rows.unionByName(grand_total).withColumns(
        {
            "per_grant": rounded_ratio(col("amount"), col("grants")),
            "per_recipient": rounded_ratio(col("amount"), col("recipients")),
        }
    )


def crop_share_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each program's amount, area and recipients by crop, with each crop's share."""
    extra_measures = alias_columns(
        min_amount=F.min("monto"),
        max_amount=F.max("monto"),
        hectares=total("hectareas_beneficiadas"),
    )
    grouped = read_grants(spark, data_dir).groupBy("program", reported_crop())
    totals = grouped.agg(*grant_measures(), *extra_measures)
    crop_names = read_crop_catalogue(spark, data_dir).selectExpr(
        "codigo_cultivo AS crop", "nombre_cultivo AS crop_name"
    )
    program_amount = F.sum("amount").over(Window.partitionBy("program"))
    return totals.join(crop_names, "crop", "left").select(
        "program",
        "crop",
        "crop_name",
        *totals.columns[2:],
        rounded_percent(col("amount"), program_amount).alias("pct_of_program"),
    )


def program_amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grant amount statistics per program, with exact percentiles from p10 to p99."""
    grants = read_grants(spark, data_dir)
    summary_stats = grants.groupBy("program").agg(
        *alias_columns(
            grants=count("*"),
            recipients=count_distinct("beneficiario_id"),
            amount=total("monto"),
            min_amount=F.min("monto"),
            max_amount=F.max("monto"),
            mean_amount=rounded_mean("monto"),
            stddev_amount=stddev_samp("monto"),
        )
    )
    percentiles = exact_percentiles(grants, "monto", PERCENTILES, within=["program"])
    return summary_stats.join(percentiles, "program", "left")


def program_area_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute benefited area statistics and the amount spent per hectare for each program."""
    area = col("hectareas_beneficiadas")
    measures = alias_columns(
        grants=count("*"),
        grants_with_area=count(area),
        hectares=total(area),
        mean_hectares=safe_divide(F.sum(area), count(area)),
        min_hectares=F.min(area),
        max_hectares=F.max(area),
        amount_per_hectare=safe_divide(F.sum("monto"), F.sum(area)),
    )
    return read_grants(spark, data_dir).groupBy("program").agg(*measures)


def seed_fertilizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seed and fertilizer programs, with a BOTH row that counts each recipient once.

    Each row includes amounts, delivery dates and distinct address and organization counts.
    """
    scopes = {
        SEEDS.tag: col("program") == SEEDS.tag,
        FERTILIZER.tag: col("program") == FERTILIZER.tag,
        "BOTH": lit(True),
    }
    grants = read_grants(spark, data_dir).filter(is_input_program()).withColumns(scopes)

    def aggregate_scope_flags(df: DataFrame, key: str) -> DataFrame:
        scope_flags = (bool_or(scope).alias(scope) for scope in scopes)
        return df.filter(isnotnull(key)).groupBy(key).agg(*scope_flags)

    def build_measures(scope: str) -> dict[str, Column]:
        amount, date = (
            when(col(scope), col(name)) for name in ("monto", "fecha_entrega")
        )
        return {
            "grants": count_if(scope),
            "amount": total(amount),
            "mean_amount": rounded_mean(amount),
            "pct_of_amount": rounded_percent(F.sum(amount), F.sum("monto")),
            "first_date": F.min(date),
            "last_date": F.max(date),
        }

    recipients = aggregate_scope_flags(grants, "beneficiario_id")
    memberships = read_table(spark, data_dir, "beneficiario_asociacion")
    addresses = read_recipients(spark, data_dir).join(recipients, "beneficiario_id")
    orgs = skew_join(
        memberships, recipients, "beneficiario_id", "inner", spread_by="asociacion"
    )
    entity_dfs = {
        "recipients": recipients,
        "addresses": aggregate_scope_flags(addresses, "direccion_id"),
        "organizations": aggregate_scope_flags(orgs, "asociacion"),
    }
    counts_by_scope = map_from_arrays(lit(list(scopes)), array(*map(count_if, scopes)))
    stats = grants.select(
        explode_named_rows("scope", {scope: build_measures(scope) for scope in scopes})
    )
    return stats.withColumns(
        {
            name: scalar(df, counts_by_scope)[col("scope")]
            for name, df in entity_dfs.items()
        }
    ).select(
        "scope",
        "grants",
        "recipients",
        *stats.columns[2:],
        "addresses",
        "organizations",
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seed and fertilizer grants by delivery month. Undated grants have a null month."""
    grants = read_grants(spark, data_dir).filter(is_input_program())
    grouped = grants.groupBy("program", trunc("fecha_entrega", "month").alias("month"))
    return grouped.agg(*grant_measures()).withColumn(
        "month", date_format("month", "yyyy-MM")
    )


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's seed and fertilizer spending with the program's previous active year."""
    grants = read_grants(spark, data_dir).filter(
        is_input_program() & isnotnull("fecha_entrega")
    )
    totals = grants.groupBy("program", year("fecha_entrega").alias("year")).agg(
        *grant_measures()
    )
    prev_amount = col("previous_amount")
    return (
        totals.drop("mean_amount")
        .withColumn(
            "previous_amount",
            lag("amount").over(Window.partitionBy("program").orderBy("year")),
        )
        .withColumn(
            "growth_pct", rounded_percent(col("amount") - prev_amount, prev_amount)
        )
    )
