"""Tables for distribution charts: trimmed values, histograms, box plots and deciles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.columns import unpivot_non_null, slot_to_name
from riskloom.functions.sql import (
    array,
    flag,
    literal,
    literal_array,
    to_aliased_columns,
)
from riskloom.lending import CLASSES, LABEL
from riskloom.operators.statistics import (
    K,
    exact_quantiles,
    order_statistics,
    series_statistics,
)
from riskloom.sources.tables import create_local_dataframe

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def nullify_outliers(df: DataFrame, series: Mapping[K, str]) -> dict[K, str]:
    """Return expressions that replace values outside each series' Tukey fences with null."""
    quartiles = exact_quantiles(df, series, (0.25, 0.75))
    return {
        key: _apply_tukey_fences(expr, *quartiles[key]) for key, expr in series.items()
    }


def trim_outliers(df: DataFrame, series: Mapping[str, str], key: str) -> DataFrame:
    """Return one ``(feature, key, feature_value)`` row per value within its Tukey fences."""
    return unpivot_non_null(df, nullify_outliers(df, series).values(), key).selectExpr(
        f"{slot_to_name(series)} AS feature", key, "value AS feature_value"
    )


def trimmed_histogram(
    df: DataFrame, series: Mapping[str, str], bins: int = 50
) -> DataFrame:
    """Compute equal-width histograms, excluding values outside the Tukey fences."""
    trimmed = {(name,): expr for name, expr in nullify_outliers(df, series).items()}
    return _compute_histogram(df, trimmed, "feature string", bins)


def histogram_by_label(
    df: DataFrame, series: Mapping[str, str], bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms per class, binning each class over its own range."""
    return _compute_histogram(
        df, _split_by_label(series), f"feature string, {LABEL} int", bins
    )


def box_statistics(df: DataFrame, series: Mapping[str, str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per feature and class."""
    exprs = _split_by_label(series)
    quartiles = exact_quantiles(df, exprs)
    boxes = {key: values for key, values in quartiles.items() if None not in values}
    subsets = {(key, "all"): exprs[key] for key in boxes}
    subsets |= {
        (key, "inside"): _apply_tukey_fences(exprs[key], q1, q3)
        for key, (q1, _, q3) in boxes.items()
    }
    stats = series_statistics(df, subsets, n="count({})", low="min({})", high="max({})")
    rows = []
    for key, box in boxes.items():
        n_values = stats[key, "all"].n
        inlier_stats = stats[key, "inside"]
        rows.append(
            (
                *key,
                n_values,
                *box,
                inlier_stats.low,
                inlier_stats.high,
                n_values - inlier_stats.n,
            )
        )
    return create_local_dataframe(
        df.sparkSession,
        rows,
        f"feature string, {LABEL} int, n_values bigint, q1 double, q2 double, q3 double,"
        " whisker_low double, whisker_high double, n_outliers bigint",
    )


def default_rate_by_decile(df: DataFrame, series: Mapping[str, str]) -> DataFrame:
    """Compute the value range and default rate per decile of each series. Ties share a decile.

    Rows are assigned to deciles using nine exact boundary values, which avoids a sort.
    """

    def get_boundary_ranks(count: int) -> list[int]:
        return [(decile * count - 1) // 10 for decile in range(1, 10)]

    boundaries = array(
        literal_array(
            stats.at.get(rank, 0.0) for rank in get_boundary_ranks(stats.count)
        )
        for stats in order_statistics(df, series, get_boundary_ranks).values()
    )
    decile_index = " + ".join(
        flag(f"value > {boundaries}[slot][{index}]") for index in range(9)
    )
    agg_exprs = {
        "n_applicants": "count(*)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "default_pct": f"100 * avg({LABEL})",
    }
    return (
        unpivot_non_null(df, series.values(), LABEL)
        .groupBy("slot", *to_aliased_columns({"decile": f"1 + {decile_index}"}))
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(f"{slot_to_name(series)} AS feature", "decile", *agg_exprs)
    )


def _split_by_label(series: Mapping[str, str]) -> dict[tuple[str, int], str]:
    return {
        (name, label): f"IF({LABEL} = {label}, {expr}, NULL)"
        for name, expr in series.items()
        for label in CLASSES
    }


def _apply_tukey_fences(expr: str, q1: float | None, q3: float | None) -> str:
    if q1 is None:
        return expr
    margin = IQR_MULTIPLIER * (q3 - q1)
    return f"IF({expr} BETWEEN {literal(q1 - margin)} AND {literal(q3 + margin)}, {expr}, NULL)"


def _compute_histogram(
    df: DataFrame, series: Mapping[tuple, str], key_schema: str, bins: int
) -> DataFrame:
    """Count each series in ``bins`` equal-width bins over its own range, including empty bins.

    The last bin includes the maximum. A constant series uses a range of its value +/- 0.5.
    """
    min_max = series_statistics(df, series, low="min({})", high="max({})")
    ranges = {
        key: (low, high) if low < high else (low - 0.5, high + 0.5)
        for key, (low, high) in min_max.items()
        if low is not None
    }
    counts = {}
    if ranges:
        lower_bounds = literal_array(low for low, _ in ranges.values())
        widths = literal_array(high - low for low, high in ranges.values())
        bin_index = f"floor(try_divide({bins} * (value - {lower_bounds}[slot]), {widths}[slot]))"
        binned = unpivot_non_null(df, (series[key] for key in ranges)).groupBy(
            "slot",
            *to_aliased_columns({"bin_no": f"1 + least({bin_index}, {bins - 1})"}),
        )
        counts = {(slot, bin_no): n for slot, bin_no, n in binned.count().collect()}
    return create_local_dataframe(
        df.sparkSession,
        (
            (*key, bin_no, *ranges[key], counts.get((slot, bin_no), 0))
            for slot, key in enumerate(ranges)
            for bin_no in range(1, bins + 1)
        ),
        f"{key_schema}, bin_no int, range_low double, range_high double, n_values bigint",
    )
