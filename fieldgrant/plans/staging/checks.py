"""Profiling of raw feeds and source-to-staging reconciliation checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline_outer,
    isnotnull,
    lit,
    transform,
    when,
)

from fieldgrant.functions.numbers import (
    NUMBER_PATTERN,
    parse_decimal,
    parse_double,
    safe_divide,
)
from fieldgrant.functions.sketches import distinct_sketch, estimate_distinct_count
from fieldgrant.functions.text import first_matching_label
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.plans.staging.load import stage_feed, staged_feeds
from fieldgrant.sources.feeds import SEED_SHEET, Feed
from fieldgrant.sources.records import (
    is_non_empty,
    positions_of,
    trim_cells,
    with_cells,
)
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse

TOLERANCE = 0.01


def reconcile(
    records: DataFrame, staged: DataFrame, feed: Feed, column: str
) -> DataFrame:
    """Reconcile a decimal staging column with its source cells, in aggregate and row by row."""
    feed_records = records.filter(col("feed") == feed.name)
    parsed = with_cells(feed_records, positions_of([feed.headers[column]]))
    cell = when(col("well_formed"), get("cells", get("layout", 0)))
    cells = parsed.select(col("record_id").alias("id"), cell.alias("cell"))
    source_df = cells.select(
        "id",
        parse_double("cell").alias("source"),
        parse_decimal("cell", dict(staged.dtypes)[column]).alias("storable"),
    )
    joined = source_df.join(
        staged.select("id", col(column).alias("target")), "id", "full"
    )

    source = col("source")
    target = col("target").cast("double")
    # Sum the part that fits the column type as a decimal, so float error cannot fail the check.
    source_decimal = when(source.isNotNull(), coalesce("storable", lit(0)))
    source_sum = F.sum(source_decimal).cast("double") + F.sum(
        source - source_decimal.cast("double")
    )
    metrics = joined.agg(
        *alias_columns(
            source_count=count(source),
            target_count=count(target),
            source_sum=source_sum,
            target_sum=F.sum("target").cast("double"),
            source_mean=safe_divide(source_sum, count(source)),
            target_mean=safe_divide(F.sum("target"), count(target)),
            source_min=F.min(source),
            target_min=F.min(target),
            source_max=F.max(source),
            target_max=F.max(target),
            lost=count_if(source.isNotNull() & target.isNull()),
            changed=count_if(source != target),
        )
    )
    values_match = (col("lost") == 0) & (col("changed") == 0)
    return metrics.withColumn(
        "ok", values_match & _within_tolerance("sum") & _within_tolerance("mean")
    )


def _within_tolerance(metric: str) -> Column:
    source = col(f"source_{metric}")
    target = col(f"target_{metric}")
    return coalesce(F.abs(source - target) < TOLERANCE, source.eqNullSafe(target))


def hectare_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the seed sheet's hectares with the staging table.

    Returns one row with the count, sum, mean, min and max of source and target, the number of
    `lost` and `changed` values, and an `ok` flag. If the warehouse has no seed staging table, the
    sheet is staged first. If the table holds anything other than the sheet, it is left unchanged
    and the sheet is staged in a temporary warehouse.
    """
    records = read_table(spark, data_dir, "feed_records")
    warehouse = Warehouse(spark, warehouse_dir)
    if staged_feeds(warehouse, SEED_SHEET.table) != [SEED_SHEET]:
        if warehouse.has(SEED_SHEET.table):
            warehouse = Warehouse(spark)
        with warehouse.update() as draft:
            stage_feed(draft, records, SEED_SHEET)
    staged = warehouse.read(SEED_SHEET.table)
    return reconcile(records, staged, SEED_SHEET, "hectarias_beneficiadas")


def approx_feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column with its non-empty, numeric and approximate distinct counts.

    Counts are exact and cover the well-formed records. Distinct values are estimated, so the
    shuffle carries one small sketch per column and task instead of every cell.
    """

    def nullify_duplicates(names: Column) -> Column:
        return transform(
            names, lambda name, i: when(array_position(names, name) > i, name)
        )

    parsed = with_cells(read_table(spark, data_dir, "feed_records"), nullify_duplicates)
    named_cells = when(col("well_formed"), arrays_zip("layout", trim_cells("cells")))
    cells = (
        parsed.select("feed", inline_outer(named_cells).alias("column_name", "cell"))
        .filter(isnotnull("column_name"))
        .withColumn("cell", when(is_non_empty(col("cell")), col("cell")))
    )
    non_empty_count = count("cell")
    numeric_count = count_if(col("cell").rlike(rf"\A{NUMBER_PATTERN}\z"))
    return cells.groupBy("feed", "column_name").agg(
        *alias_columns(
            cells=count("*"),
            filled=non_empty_count,
            numerals=numeric_count,
            inferred_type=first_matching_label(
                {
                    "empty": non_empty_count == 0,
                    "number": numeric_count == non_empty_count,
                },
                "text",
            ),
            approx_distinct=estimate_distinct_count(distinct_sketch("cell")),
        )
    )
