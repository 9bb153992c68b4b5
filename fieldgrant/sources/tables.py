"""Read a job's input tables from a folder of `<table>.parquet` files or from a warehouse.

This allows stages to be chained: one job's output warehouse can be the next job's data folder.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldgrant.sources.filesystem import FileSystem
from fieldgrant.sources.ledger import LEDGER, with_load_status
from fieldgrant.sources.schemas import SCHEMAS, schema_of, table_path
from fieldgrant.sources.warehouse import Warehouse, conform_to_schema, is_warehouse


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, marking loaded staging rows as processed."""
    if not is_warehouse(spark, data_dir):
        return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    warehouse = Warehouse(spark, data_dir)
    df = conform_to_schema(warehouse.read(table), schema_of(table))
    if "processed" in df.columns and warehouse.has(LEDGER):
        return with_load_status(df, table, warehouse.read(LEDGER))
    return df


def available_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the input tables present in the data folder."""
    if is_warehouse(spark, data_dir):
        return list(filter(Warehouse(spark, data_dir).has, SCHEMAS))
    fs = FileSystem(spark, str(data_dir))
    return [table for table in SCHEMAS if fs.exists(table_path(data_dir, table))]


def link_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Register the data folder's input tables that the warehouse lacks, without copying data."""
    with warehouse.update() as txn:
        txn.adopt(data_dir, *available_tables(warehouse.spark, data_dir))
