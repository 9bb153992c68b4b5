"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

# 2**14 registers give a standard error of 0.8%, so a 5% deviation is six standard errors.
REGISTER_BITS = 14


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into an HLL sketch of at most 16 KB."""
    return hll_sketch_agg(values, REGISTER_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the number of distinct values from an HLL sketch."""
    return hll_sketch_estimate(sketch)
