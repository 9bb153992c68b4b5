"""One-off migrations and audits of the operational tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from fieldgrant.functions.coordinates import migrated_coordinate
from fieldgrant.functions.numbers import safe_percent, sum_or_zero, total_or_zero
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.plans.operational.loader import OPERATIONAL_TABLES
from fieldgrant.plans.operational.registers import ADDRESS_KEYS
from fieldgrant.programs import PROGRAMS, SEEDS, program_tag
from fieldgrant.sources.store import read_grants
from fieldgrant.sources.tables import available_tables, read_table
from fieldgrant.sources.warehouse import Warehouse
from fieldgrant.workspace import materialize

log = logging.getLogger(__name__)

COORDINATES = ("coordenada_x", "coordenada_y")


def stored_coordinate_migration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate the address table's coordinates from string to decimal and return the table.

    The overwrite is atomic: readers see the old table until the commit. An already migrated
    table is left unchanged.
    """
    with Warehouse(spark, warehouse_dir).update() as txn:
        txn.adopt(data_dir, "direccion")
        addresses = txn.read("direccion")
        string_columns = [
            name for name in COORDINATES if dict(addresses.dtypes)[name] == "string"
        ]
        if string_columns:
            converted = {name: migrated_coordinate(name) for name in string_columns}
            txn.replace("direccion", addresses.withColumns(converted))
            txn.forget(ADDRESS_KEYS)
    return txn.read("direccion")


def program_tag_relabel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the grant table with normalized program tags and return counts for each old tag.

    Lower-case program tags are upper-cased. Unrecognized tags are crop names written by a legacy
    seed load and are mapped to SEMILLAS.
    """
    is_known_tag = program_tag().isin(*(program.tag for program in PROGRAMS))
    new_tag = when(is_known_tag, program_tag()).otherwise(SEEDS.tag)
    with Warehouse(spark, warehouse_dir).update() as txn:
        txn.adopt(data_dir, "beneficio")
        grants = txn.read("beneficio")
        relabelled = txn.replace(
            "beneficio", grants.withColumn("tipo_beneficio", new_tag)
        ).rows

    counts_before = grants.groupBy(col("tipo_beneficio").alias("old_tag")).agg(
        *alias_columns(
            new_tag=new_tag,
            grants_before=count("*"),
            grants_updated=when(new_tag != col("tipo_beneficio"), count("*")).otherwise(
                0
            ),
        )
    )
    counts_after = relabelled.groupBy(col("tipo_beneficio").alias("new_tag")).agg(
        count("*").alias("grants_after")
    )
    return counts_before.join(counts_after, "new_tag").select(
        *counts_before.columns, "grants_after"
    )


def _run_check(
    name: str, df: DataFrame, is_violation: Column, weight: Column
) -> DataFrame:
    violations = sum_or_zero(when(is_violation, weight))
    return df.agg(
        *alias_columns(
            check_name=lit(name),
            rows_checked=sum_or_zero(weight),
            violations=violations,
            passed=violations == 0,
        )
    )


def _check_orphans(
    name: str, child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Check for orphaned child rows, pre-aggregating by foreign key to avoid join skew."""
    key_counts = child_df.groupBy(foreign_key).count()
    joined = key_counts.join(
        parent_df.select("id"), col(foreign_key) == col("id"), "left"
    )
    return _run_check(name, joined, isnull("id"), col("count"))


def system_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the operational tables for orphaned rows, missing crops and missing coordinates.

    Returns one row per check. Violations are logged as warnings and do not fail the job.

    Raises:
        FileNotFoundError: Required tables are missing. The message lists all of them.
    """
    if missing := sorted(
        set(OPERATIONAL_TABLES) - set(available_tables(spark, data_dir))
    ):
        raise FileNotFoundError(
            f"{data_dir} lacks the required tables: {', '.join(missing)}"
        )

    grants, recipients, addresses, memberships = (
        read_table(spark, data_dir, table) for table in OPERATIONAL_TABLES
    )
    has_null_coordinate = isnull("coordenada_x") | isnull("coordenada_y")
    checks = [
        _check_orphans(
            "grants_without_recipient", grants, "beneficiario_id", recipients
        ),
        _run_check("grants_without_crop", grants, isnull("tipo_cultivo"), lit(1)),
        _check_orphans(
            "recipients_without_address", recipients, "direccion_id", addresses
        ),
        _run_check(
            "addresses_without_coordinates", addresses, has_null_coordinate, lit(1)
        ),
        _check_orphans(
            "memberships_without_recipient", memberships, "beneficiario_id", recipients
        ),
    ]
    report = materialize(union_all(checks))
    for check in report.filter(~col("passed")).collect():
        log.warning(
            "%s: %d of %d rows", check.check_name, check.violations, check.rows_checked
        )
    return report


def repeated_grant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate grants per program and total the amount and hectares they add.

    Reports count every stored grant, including duplicates. Grants are considered duplicates if
    they differ only in id, load time and the case of their tag.
    """
    grants = read_grants(spark, data_dir).drop("id", "created_at", "tipo_beneficio")
    delivery_counts = grants.groupBy(*grants.columns).count()
    duplicate_count = col("count") - 1
    return delivery_counts.groupBy("program").agg(
        *alias_columns(
            grants=F.sum("count"),
            repeated_deliveries=count_if(duplicate_count > 0),
            surplus_grants=F.sum(duplicate_count),
            surplus_amount=total_or_zero(duplicate_count * col("monto")),
            surplus_hectares=total_or_zero(
                duplicate_count * col("hectareas_beneficiadas")
            ),
            surplus_pct=safe_percent(F.sum(duplicate_count), F.sum("count")),
        )
    )
