"""Fixed-size sketches for single-pass approximate aggregations with documented accuracy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2**14 registers give a relative standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2000


def distinct_sketch(col_name: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values in a column of any type."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), DISTINCT_SKETCH_BITS
    )


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge a group's stored sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))
