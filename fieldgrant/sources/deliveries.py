"""A common schema for the four staging tables, so that one job can process them all."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldgrant.operators.reshape import union_all
from fieldgrant.programs import PROGRAMS, Program
from fieldgrant.sources.ledger import fingerprint_sql
from fieldgrant.sources.tables import read_table

COMMON_COLUMNS = {
    "id": "bigint",
    "processed": "boolean",
    "error_message": "string",
    "cedula": "string",
    "nombres_completos": "string",
    "nombres": "string",
    "apellidos": "string",
    "telefono": "string",
    "genero": "string",
    "edad": "int",
    "asociacion": "string",
    "canton": "string",
    "parroquia": "string",
    "recinto": "string",
    "coord_x": "string",
    "coord_y": "string",
    "cultivo": "string",
    "hectareas": "decimal(10,2)",
    "monto": "decimal(12,2)",
    "entrega": "int",
    "fecha_entrega": "date",
    "anio": "int",
    "acta": "string",
    "lugar_entrega": "string",
    "observacion": "string",
    "estado": "string",
}


def to_common_schema(staging_df: DataFrame, program: Program) -> DataFrame:
    """Map staging rows to the common schema without cleaning them. Missing columns are null.

    Adds `source` (the staging table), `program` (the program tag), `precedence` (the program's
    index in `PROGRAMS`), and a struct of program-specific columns named after the detail table.
    `fingerprint` is computed from the original staging row.
    """
    available_columns = set(staging_df.columns)
    column_mapping = {
        name: program.own_names.get(name, name) for name in COMMON_COLUMNS
    }
    return staging_df.selectExpr(
        f"'{program.staging_table}' AS source",
        f"'{program.tag}' AS program",
        f"{[p.tag for p in PROGRAMS].index(program.tag)} AS precedence",
        *(
            f"CAST({source_col if source_col in available_columns else 'NULL'} AS {COMMON_COLUMNS[name]}) AS {name}"
            for name, source_col in column_mapping.items()
        ),
        f"struct({', '.join(program.detail_columns)}) AS {program.detail_table}",
        # Keep this last: each subsequent alias would double the optimizer's inferred constraints.
        f"{fingerprint_sql(staging_df)} AS fingerprint",
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, programs: Sequence[Program] = PROGRAMS
) -> DataFrame:
    """Read and union the staged deliveries of the given programs."""
    return union_all(
        to_common_schema(read_table(spark, data_dir, program.staging_table), program)
        for program in programs
    )


def is_pending() -> Column:
    """Match staging rows that are not yet loaded. A null flag is neither pending nor processed."""
    return ~col("processed")
