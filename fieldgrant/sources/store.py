"""Views of the operational tables, shared by the star schema loads and the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, upper

from fieldgrant.functions.text import fill_null
from fieldgrant.operators.joins import skew_join
from fieldgrant.programs import SEEDS, program_tag
from fieldgrant.sources.tables import read_table

# Placeholders for missing attributes and organizations in dimensions and reports.
NOT_SPECIFIED = "NO ESPECIFICADO"
NO_ORGANIZATION = "SIN ORGANIZACIÓN"


def read_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the grants and add a `program` column."""
    return read_table(spark, data_dir, "beneficio").withColumn("program", program_tag())


def read_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recipients, renaming `id` to the join key used by grants and memberships."""
    return read_table(spark, data_dir, "beneficiario").withColumnRenamed(
        "id", "beneficiario_id"
    )


def read_main_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all memberships and return their `main_organizations`."""
    return main_organizations(read_table(spark, data_dir, "beneficiario_asociacion"))


def main_organizations(memberships: DataFrame) -> DataFrame:
    """Return the alphabetically first association per `beneficiario_id` as `organization`.

    Attributing each grant to one organization avoids double counting across memberships.
    """
    return memberships.groupBy("beneficiario_id").agg(
        F.min("asociacion").alias("organization")
    )


def with_seed_flag(recipients: DataFrame, grants: DataFrame) -> DataFrame:
    """Add `got_seeds`: whether the recipient has at least one seed grant."""
    seed_grants = grants.filter(col("program") == SEEDS.tag)
    flags = (
        seed_grants.select("beneficiario_id")
        .distinct()
        .withColumn("got_seeds", lit(True))
    )
    flagged = recipients.join(flags, "beneficiario_id", "left")
    return flagged.withColumn("got_seeds", isnotnull("got_seeds"))


def with_canton(
    recipients: DataFrame, addresses: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the raw `canton` of each recipient's address. An inner join drops those with no address."""
    cantons = addresses.select(col("id").alias("direccion_id"), "canton")
    return skew_join(
        recipients, cantons, "direccion_id", how, spread_by="beneficiario_id"
    )


def with_geography(df: DataFrame, cantons: DataFrame, spread_by: str) -> DataFrame:
    """Add `provincia`, `zona` and `region` for each `canton`. Unmatched cantons default to rural."""
    keyed = df.withColumn("canton_code", upper("canton"))
    defaults = {"provincia": NOT_SPECIFIED, "zona": "RURAL", "region": NOT_SPECIFIED}
    joined = skew_join(keyed, cantons, "canton_code", spread_by=spread_by).drop(
        "canton_code"
    )
    return joined.withColumns(
        {name: fill_null(name, value) for name, value in defaults.items()}
    )
