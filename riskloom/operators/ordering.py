"""Running totals and row numbers over groups that are too large for one task.

A window over a whole group sorts it in a single task. These operators first range-partition the rows
into *slices*. Windows then run within each slice, with an offset for the preceding slices taken from
a small table of per-slice totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import literal_array, quoted
from riskloom.sources.storage import materialize

SLICE = "_slice"


def slice_by_range(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition the rows into roughly equal slices and add a slice ID that follows the sort order.

    Partition boundaries come from a bounded-size sample that is redrawn each time the result is
    evaluated. A plan that uses the slices twice must therefore materialize them first.
    """
    return df.repartitionByRange(*groups, *order_by).withColumn(
        SLICE, F.spark_partition_id()
    )


def slice_by_cuts(df: DataFrame, column: str, cuts: Sequence[float]) -> DataFrame:
    """Add a slice ID: the number of cut points at or below the row's value. ``cuts`` must be ascending."""
    with_cuts_df = df.selectExpr(
        "*", f"CAST({literal_array(cuts)} AS array<double>) AS _cuts"
    )
    return slice_by_cuts_column(with_cuts_df, column, "_cuts", len(cuts)).drop("_cuts")


def slice_by_cuts_column(
    df: DataFrame, column: str, cuts_column: str, max_cuts: int
) -> DataFrame:
    """Like :func:`slice_by_cuts`, but read each row's cut points from an array column."""
    # Binary search, unrolled into one projection per bit of the slice ID.
    sliced_df = df.withColumn(SLICE, F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        candidate = f"{SLICE} + {2**bit}"
        slice_expr = f"IF(get({cuts_column}, {candidate} - 1) <= {quoted(column)}, {candidate}, {SLICE})"
        sliced_df = sliced_df.withColumn(SLICE, F.expr(slice_expr))
    return sliced_df


def running_totals(
    sliced_df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add inclusive running sums within each group, ordered by ascending slice and then ``order_by``.

    The group columns must not be null.
    """
    keys = [*groups, SLICE]
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = (
        (
            F.sum(value).over(running_window) + F.coalesce(f"_before_{name}", F.lit(0))
        ).alias(name)
        for name, value in totals.items()
    )
    return sliced_df.join(offsets_df, keys).select(*sliced_df.columns, *running_sums)


def number_rows(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add 1-based row numbers per group, sorted by ``order_by``, distributing the work across all tasks."""
    sliced_df = materialize(slice_by_range(df, groups, order_by))
    return running_totals(sliced_df, groups, order_by, {output_column: F.lit(1)}).drop(
        SLICE
    )
