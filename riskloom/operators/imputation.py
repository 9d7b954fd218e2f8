"""Impute missing values with fill values fitted on one DataFrame and applicable to any other."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.columns import build_numeric_expressions
from riskloom.functions.sql import array, literal, quoted, with_expressions
from riskloom.operators.encoding import summarize_levels
from riskloom.operators.segments import category_counts
from riskloom.operators.statistics import (
    exact_quantiles,
    series_statistics,
    sketch_quantiles,
)

# Placeholder categories for all-null columns and for the 'missing' strategy, respectively.
UNKNOWN_CATEGORY = "Unknown"
MISSING_CATEGORY = "Missing"


def fit_number_fills(
    frame: DataFrame, columns: Sequence[str], strategy: str = "median"
) -> dict[str, float | None]:
    """Compute a fill value per column using 'median', 'approximate_median', 'mean' or 'zero'.

    The approximate median takes a single scan and has a rank error of at most 0.01%. The median and
    mean strategies return None for columns with no finite values.
    """
    exprs = build_numeric_expressions(frame, columns)
    if strategy == "zero":
        return dict.fromkeys(exprs, 0.0)
    if strategy == "median":
        return {
            name: median
            for name, (median,) in exact_quantiles(frame, exprs, [0.5]).items()
        }
    if strategy == "approximate_median":
        return {
            name: s.quantiles[0]
            for name, s in sketch_quantiles(frame, exprs, [0.5]).items()
        }
    if strategy == "mean":
        return {
            name: s.mean
            for name, s in series_statistics(frame, exprs, mean="avg({})").items()
        }
    raise ValueError(f"unknown strategy for numbers: {strategy!r}")


def fit_category_fills(
    frame: DataFrame, columns: Sequence[str], strategy: str = "mode"
) -> dict[str, str]:
    """Compute a fill value per column: its 'mode' (smallest value on ties) or the 'missing' placeholder."""
    if strategy == "missing":
        return dict.fromkeys(columns, MISSING_CATEGORY)
    if strategy != "mode":
        raise ValueError(f"unknown strategy for categories: {strategy!r}")
    levels = summarize_levels(category_counts(frame, columns))
    return {
        name: levels[name].mode if name in levels else UNKNOWN_CATEGORY
        for name in columns
    }


def fill_numeric(
    frame: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the columns to double and replace null, NaN and infinite values with their fill values."""
    exprs = build_numeric_expressions(frame, list(fill_values))
    fill_exprs = {
        name: f"coalesce({exprs[name]}, {literal(value)})"
        for name, value in fill_values.items()
    }
    return with_expressions(frame, fill_exprs)


def fill_categorical(frame: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Replace nulls in categorical columns with their fill values."""
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {literal(value)})"
        for name, value in fill_values.items()
    }
    return with_expressions(frame, fill_exprs)


def assemble_vectors(
    frame: DataFrame,
    fill_values: Mapping[str, float | None],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Impute the columns and assemble them into a ``features`` array, in ``fill_values`` order.

    Columns without a fill value are excluded, so the array has no missing values.
    """
    valid_fills = {
        name: value for name, value in fill_values.items() if value is not None
    }
    features_expr = (
        f"CAST({array(map(quoted, valid_fills))} AS array<double>) AS features"
    )
    return fill_numeric(frame, valid_fills).selectExpr(
        *passthrough_columns, features_expr
    )
