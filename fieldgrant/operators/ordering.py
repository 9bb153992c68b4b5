"""Rankings, gapless numbering and exact percentiles that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    row_number,
    shiftright,
    when,
)

from fieldgrant.workspace import materialize

# Rows are ranked in blocks of 2**10 consecutive positions, and block totals in blocks of 2**18.
# This limits each window partition to about a quarter of a million rows.
ROW_BLOCK_BITS = 10
TOTAL_BLOCK_BITS = 18


def top_n_per_group(
    df: DataFrame,
    n: int,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based rank in `position`.

    Spark optimizes this pattern so that each task keeps only its local top rows before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order))
    if not within:
        return df.orderBy(*order).limit(n).withColumn(position, rank)
    return df.withColumn(position, rank).filter(col(position) <= n)


def with_running_total(
    df: DataFrame, position: str, weight: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute a running total without moving a whole group into one task.

    Adds `preceding`, the sum of `weight` over the group's rows with a lower `position`, and
    `overall`, the group total. Positions are bucketed into blocks by their high bits, each block is
    summed, and the block totals are processed recursively until they fit in a single block.

    Args:
        df: Input with at most one row per group and position.
        position: A non-null bigint column to order by.
        weight: A non-null integer column to sum.
        within: Non-null grouping columns.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.min(position), F.max(position))
    )
    min_pos, max_pos = (bound or 0 for bound in observation.get.values())

    def accumulate(
        level_df: DataFrame, pos_col: str, span_bits: int, block_bits: int
    ) -> DataFrame:
        if span_bits <= block_bits:
            group_total = F.sum(weight).over(Window.partitionBy(*within))
            return level_df.withColumns(
                {
                    "preceding": _sum_before(weight, pos_col, within),
                    "overall": group_total,
                }
            )
        block_col = f"_block_{span_bits}"
        block_keys = [*within, block_col]
        blocks_df = level_df.withColumn(block_col, shiftright(pos_col, block_bits))
        totals = blocks_df.groupBy(*block_keys).agg(F.sum(weight).alias(weight))
        offsets = accumulate(
            totals, block_col, span_bits - block_bits, TOTAL_BLOCK_BITS
        ).drop(weight)
        preceding = col("preceding") + _sum_before(weight, pos_col, block_keys)
        return (
            blocks_df.join(offsets, block_keys)
            .withColumn("preceding", preceding)
            .drop(block_col)
        )

    return accumulate(
        materialized_df, position, (max_pos - min_pos).bit_length(), ROW_BLOCK_BITS
    )


def _sum_before(weight: str, position: str, within: Sequence[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*within)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(cumulative_window) - col(weight)


def with_row_number(df: DataFrame, position: str, output_col: str) -> DataFrame:
    """Add `output_col`, a gapless 1-based row number ordered by the unique bigint `position`."""
    totals = with_running_total(df.withColumn("_one", lit(1)), position, "_one")
    return totals.withColumn(output_col, col("preceding") + 1).drop(
        "preceding", "overall", "_one"
    )


def exact_percentiles(
    df: DataFrame, value_col: str, percents: Sequence[int], within: Sequence[str]
) -> DataFrame:
    """Compute continuous percentiles of a decimal column, as columns p10, p50 and so on.

    Returns one row per group with non-null values. Spark's built-in `percentile` collects each
    group's distinct values in one task. This counts them and ranks them in blocks instead.
    """
    scale = df.schema[value_col].dataType.scale
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*within, value_col)
        .agg(count("*").alias("_count"))
        .withColumn("_unscaled", (col(value_col) * 10**scale).cast("bigint"))
    )
    ranked_df = with_running_total(value_counts, "_unscaled", "_count", within)

    def percentile(percent: int) -> Column:
        rank_x100 = (col("overall") - 1) * percent
        lower = F.max(when(col("preceding") * 100 <= rank_x100, col(value_col)))
        upper = F.max(when(col("preceding") * 100 <= rank_x100 + 100, col(value_col)))
        interpolated = lower + (upper - lower) * (rank_x100 % 100).cast("int") / 100
        return interpolated.cast("double").alias(f"p{percent}")

    return (
        ranked_df.groupBy(*within, "overall")
        .agg(*map(percentile, percents))
        .drop("overall")
    )
