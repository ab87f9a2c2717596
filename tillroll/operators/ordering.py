"""Ranks, running totals and exact quantiles over groups of any size.

A plain window processes a whole group, or the whole table, in a single task. Here the rows are
range-partitioned by sort order instead. Each partition (slice) runs its own window, seeded with the
aggregate of the preceding partitions, so the result is exact regardless of partition boundaries.

These functions eagerly materialise the partitioned rows to the shared scratch directory.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    least,
    lit,
    spark_partition_id,
    when,
)

from tillroll.functions.arithmetic import as_column, coalesce_to_zero
from tillroll.sources.scratch import materialise

Measure = tuple[Callable[[str], Column], Column | str | int]

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_LIMIT_BEFORE_SHUFFLE = 1000

_SLICE = "_slice"
_IS_CARRY = "_is_carry"


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each ``name=(agg_func, value)``.

    ``_before`` aggregates the preceding rows of the group and is null on its first row; ``_total``
    covers the whole group. ``agg_func`` must give the same result over partial aggregates as over the
    raw rows, as ``sum``, ``min`` and ``max`` do. ``order`` must be unique within a group.
    """
    input_cols = {name: f"_{name}_term" for name in measures}
    partitioned = materialise(
        rows.repartitionByRange(*by, *order).withColumn(_SLICE, spark_partition_id())
    )
    partitioned = partitioned.withColumns(
        {input_cols[name]: as_column(value) for name, (_, value) in measures.items()}
    )
    agg_exprs = {
        name: agg_func(input_cols[name]) for name, (agg_func, _) in measures.items()
    }

    # One carry row per group and partition holds the aggregate of the preceding partitions and sorts first.
    group_window = Window.partitionBy(*by)
    preceding_partitions = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        partitioned.groupBy(*by, _SLICE)
        .agg(
            *[agg_expr.alias(input_cols[name]) for name, agg_expr in agg_exprs.items()]
        )
        .select(
            *by,
            _SLICE,
            lit(True).alias(_IS_CARRY),
            *[
                agg_expr.over(preceding_partitions).alias(input_cols[name])
                for name, agg_expr in agg_exprs.items()
            ],
            *[
                agg_expr.over(group_window).alias(f"{name}_total")
                for name, agg_expr in agg_exprs.items()
            ],
        )
    )
    preceding_rows = (
        Window.partitionBy(*by, _SLICE)
        .orderBy(desc_nulls_last(_IS_CARRY), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .select(
            *rows.columns,
            _IS_CARRY,
            *[
                agg_expr.over(preceding_rows).alias(f"{name}_before")
                for name, agg_expr in agg_exprs.items()
            ],
            *[
                first(f"{name}_total").over(preceding_rows).alias(f"{name}_total")
                for name in measures
            ],
        )
        .filter(col(_IS_CARRY).isNull())
        .drop(_IS_CARRY)
    )


def with_running_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    **values: Column | str | int,
) -> DataFrame:
    """Apply ``with_running_aggregates`` with sums, starting ``<name>_before`` at 0. A value of 1 counts rows."""
    running_sums = with_running_aggregates(
        rows, order, by, **{name: (F.sum, value) for name, value in values.items()}
    )
    return running_sums.withColumns(
        coalesce_to_zero(*[f"{name}_before" for name in values])
    )


def with_rank(
    rows: DataFrame,
    rank_col: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank_col``."""
    running_counts = with_running_sums(rows, order, by, _rows=1)
    return running_counts.select(
        *rows.columns, (col("_rows_before") + 1).alias(rank_col)
    )


def top_per_group(
    rows: DataFrame,
    rank_col: str,
    order: Sequence[Column | str],
    by: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies small limits within each task before the shuffle, so no task receives all of a large group.
    """
    if top_n > MAX_LIMIT_BEFORE_SHUFFLE:
        return (
            with_rank(rows, rank_col, order, by)
            .filter(col(rank_col) <= top_n)
            .withColumn(rank_col, col(rank_col).cast("int"))
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= top_n)


def exact_quantiles(
    histogram: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated quantiles in decimal arithmetic, one named column per probability.

    ``histogram`` has one row per group and distinct decimal ``value``, with its ``occurrences``.
    """
    running_counts = with_running_sums(
        histogram.select(*by, "value", "occurrences"), ["value"], by, seen="occurrences"
    )
    start = col("seen_before")
    end = col("seen_before") + col("occurrences")

    def interpolate_quantile(probability: float) -> Column:
        # The weight is 1 if the value's index range contains the position, falling linearly to 0 one index away.
        position = (col("seen_total") - 1) * lit(Decimal(str(probability)))
        weight = least(lit(1), position - start + 1, end - position)
        return F.sum(when(weight > 0, col("value") * weight.cast("decimal(5,4)")))

    return running_counts.groupBy(*by).agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
