"""Aggregate one-to-many history tables by parent key and join the results to the parent table.

Every aggregate has a fixed-size partial state, so even a skewed key with a third of all rows is
reduced map-side. Joins run after aggregation, when each side has one row per key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.columns import (
    get_columns_by_type,
    build_numeric_expressions,
    unpivot_non_null,
    get_string_features,
)
from riskloom.functions.sql import literal, to_aliased_columns, quoted, with_expressions
from riskloom.lending import APPLICANT_KEY

# Standard aggregates for numeric and string columns, keyed by output column suffix.
NUMERIC_STATISTICS = {
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
    "sum": "coalesce(sum({}), 0D)",
    "var": "var_samp({})",
}
CATEGORICAL_STATISTICS = {"count": "count({})", "nunique": "count(DISTINCT {})"}

# The same statistics from partial aggregates: moments per numeric column, and ``_rows`` per string value.
_MOMENTS = (
    "struct(count({0}) AS n, sum({0}) AS total, min({0}) AS low, max({0}) AS high,"
    " var_pop({0}) * count({0}) AS spread, sum({0}) * avg({0}) AS square)"
)
_MERGED_STATISTICS = {
    "mean": "try_divide(sum({0}.total), sum({0}.n))",
    "min": "min({0}.low)",
    "max": "max({0}.high)",
    "sum": "coalesce(sum({0}.total), 0D)",
    "var": """try_divide(
        sum({0}.spread) + greatest(sum({0}.square) - try_divide(pow(sum({0}.total), 2), sum({0}.n)), 0),
        sum({0}.n) - 1)""",
    "count": "sum(IF({0} IS NULL, 0, _rows))",
    "nunique": "count(DISTINCT {0})",
}

POSITIONS_PER_BLOCK = 4096


def standard_aggregates(
    history_df: DataFrame,
    prefix: str = "",
    numbers: Sequence[str] = tuple(NUMERIC_STATISTICS),
    categories: Sequence[str] = tuple(CATEGORICAL_STATISTICS),
) -> dict[str, str]:
    """Build aggregate expressions named ``<prefix><column>_<statistic>`` for every history feature."""
    numeric_aggs = {
        f"{prefix}{name}_{statistic}": NUMERIC_STATISTICS[statistic].format(expr)
        for name, expr in build_numeric_expressions(history_df).items()
        for statistic in numbers
    }
    return numeric_aggs | {
        f"{prefix}{name}_{statistic}": CATEGORICAL_STATISTICS[statistic].format(
            quoted(name)
        )
        for name in get_string_features(history_df)
        for statistic in categories
    }


def roll_up(
    history_df: DataFrame,
    key: str = APPLICANT_KEY,
    prefix: str = "",
    **statistics: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per key, applying :func:`standard_aggregates` to every feature."""
    return history_df.groupBy(key).agg(
        *to_aliased_columns(standard_aggregates(history_df, prefix, **statistics))
    )


def roll_up_via_bridge(
    history_df: DataFrame,
    bridge_df: DataFrame,
    prefix: str,
    numbers: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Like :func:`roll_up`, but use ``bridge_df`` to map each history key to its parent keys.

    History rows are pre-aggregated before the join to avoid many-to-many row explosion.
    """
    history_key, parent_key = bridge_df.columns
    numeric_exprs = build_numeric_expressions(history_df)
    string_columns = get_string_features(history_df)
    moment_exprs = {"_rows": "count(*)"} | {
        name: _MOMENTS.format(expr) for name, expr in numeric_exprs.items()
    }
    partials_df = history_df.groupBy(history_key, *map(quoted, string_columns)).agg(
        *to_aliased_columns(moment_exprs)
    )
    merge_exprs = {
        f"{prefix}{name}_{statistic}": _MERGED_STATISTICS[statistic].format(
            quoted(name)
        )
        for columns, statistics in (
            (numeric_exprs, numbers),
            (string_columns, categories),
        )
        for name in columns
        for statistic in statistics
    }
    return (
        bridge_df.distinct()
        .join(partials_df, history_key)
        .groupBy(parent_key)
        .agg(*to_aliased_columns(merge_exprs))
    )


def category_profile(
    history_df: DataFrame,
    distinct: Mapping[str, str],
    modes: Mapping[str, str],
    key: str = APPLICANT_KEY,
) -> DataFrame:
    """Compute distinct counts and modes (smallest value on ties) per key.

    ``distinct`` and ``modes`` map output names to string columns. Values are counted per key first,
    so no task holds all of a key's values in memory as ``mode`` or ``collect_set`` would.
    """
    columns = list(dict.fromkeys([*distinct.values(), *modes.values()]))
    slot_filters = {column: f"slot = {slot}" for slot, column in enumerate(columns)}
    agg_exprs = {
        name: f"count_if({slot_filters[column]})" for name, column in distinct.items()
    }
    for name, column in modes.items():
        agg_exprs[name] = (
            f"min(IF({slot_filters[column]}, struct(-count, value), NULL)).value"
        )
    counts_df = (
        unpivot_non_null(history_df, map(quoted, columns), key)
        .groupBy(key, "slot", "value")
        .count()
    )
    return counts_df.groupBy(key).agg(*to_aliased_columns(agg_exprs))


def join_rollup(
    parent_df: DataFrame,
    rollup_df: DataFrame,
    no_history: str | None = None,
    key: str = APPLICANT_KEY,
) -> DataFrame:
    """Left-join a rollup, filling its numeric nulls with 0 and its string nulls with ``no_history``."""
    numeric_columns = [
        name for name in get_columns_by_type(rollup_df, NumericType) if name != key
    ]
    defaults = dict.fromkeys(numeric_columns, "0") | dict.fromkeys(
        get_string_features(rollup_df), literal(no_history)
    )
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {default})"
        for name, default in defaults.items()
    }
    return with_expressions(
        parent_df.join(rollup_df, key, "left"), fill_exprs
    ).selectExpr(
        *map(
            quoted,
            [*parent_df.columns, *(name for name in rollup_df.columns if name != key)],
        )
    )


def look_up(
    df: DataFrame, rollup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a rollup to a DataFrame whose join key may be heavily skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    but an aggregate would reuse its existing partitioning. Rebalancing the rollup adds that shuffle.
    """
    return df.join(rollup_df.hint("rebalance"), key, how)


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    block_size: int = POSITIONS_PER_BLOCK,
    in_run: str = "true",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return one ``(keys, run_end, run_length)`` row per run of consecutive, distinct integer positions.

    Runs are first found within blocks of positions. Only runs at a block boundary are then merged
    across blocks, so no task sorts all the rows of a skewed key.

    Rows that do not satisfy ``in_run`` are grouped into runs of length 0. The ``totals`` columns are
    summed in the same pass, so callers that also need those sums avoid recomputing the input.
    """
    single_row_runs_df = df.selectExpr(
        *keys,
        f"bigint({position}) AS run_end",
        f"IF({in_run}, 1L, 0L) AS run_length",
        *totals,
    )
    block_id = f"floor(run_end / {block_size})"
    at_boundary = f"pmod(run_end + 1, {block_size}) = 0 OR pmod(run_end + 1 - run_length, {block_size}) = 0"
    block_runs_df = _merge_adjacent_runs(single_row_runs_df, keys, block_id, totals)
    return _merge_adjacent_runs(
        block_runs_df, keys, f"IF({at_boundary}, NULL, {block_id})", totals
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, keys: Sequence[str], scope_expr: str, totals: Sequence[str]
) -> DataFrame:
    """Merge adjacent runs per key and scope by grouping on their shared cumulative gap (gaps and islands)."""
    running_window = (
        Window.partitionBy(*keys, "_scope")
        .orderBy("run_end")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    island_id = F.when(
        F.col("run_length") > 0,
        F.col("run_end") - F.sum("run_length").over(running_window),
    )
    return (
        runs_df.withColumn("_scope", F.expr(scope_expr))
        .withColumn("_skipped", island_id)
        .groupBy(*keys, "_scope", "_skipped")
        .agg(
            *to_aliased_columns(
                {"run_end": "max(run_end)"}
                | {name: f"sum({name})" for name in ("run_length", *totals)}
            )
        )
        .drop("_scope", "_skipped")
    )
