"""Per-column statistics whose result size depends on the schema, not on the row count.

The functions take *series*: a mapping from any key to a SQL expression. Null values are skipped, so
a series restricted to one group is written ``IF(group, value, NULL)``.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame, Row

from riskloom.functions.columns import unpivot_non_null
from riskloom.functions.sql import array, literal, literal_array, to_aliased_columns

K = TypeVar("K", bound=Hashable)

QUARTILES = (0.25, 0.5, 0.75)

# Each initial bin is about 2% wider than the previous one. Adding the offset makes the log magnitude
# of any nonzero double positive, so the sign of the bin index can encode the sign of the value.
BINS_PER_LOG_UNIT = 50
LOG_OFFSET = 800
BINS_PER_RANGE = 65_536

_BIN_EXTENT = {"low": "min(value)", "high": "max(value)", "size": "count(*)"}
_BIN_MOMENTS = {"mean": "avg(value)", "variance": "var_pop(value)"}


def series_statistics(
    df: DataFrame, series: Mapping[K, str], **templates: str
) -> dict[K, Row]:
    """Apply each aggregate template, such as ``low="min({})"``, to every series in one scan."""
    if not series:
        return {}

    def build_stats_struct(index: int, value_expr: str) -> str:
        fields = (
            f"{template.replace('{}', value_expr)} AS {name}"
            for name, template in templates.items()
        )
        return f"struct({', '.join(fields)}) AS series_{index}"

    (row,) = df.selectExpr(
        *(build_stats_struct(*item) for item in enumerate(series.values()))
    ).collect()
    return dict(zip(series, row))


def stacked_statistics(
    df: DataFrame, series: Mapping[K, str], **templates: str
) -> dict[K, Row]:
    """Like :func:`series_statistics`, but for many series of the same type in a materialized table.

    The generated code for hundreds of aggregates is too large to run efficiently, so the values are
    unpivoted and grouped instead. Series with no non-null values are omitted.
    """
    if not series:
        return {}
    keys, make_row = list(series), Row(*templates)
    agg_exprs = {
        name: template.replace("{}", "value") for name, template in templates.items()
    }
    stats_df = (
        unpivot_non_null(df, series.values())
        .groupBy("slot")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return {keys[slot]: make_row(*values) for slot, *values in stats_df.collect()}


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce partitions so the number of sketches to merge scales with parallelism, not data size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(
        max(2 * spark.sparkContext.defaultParallelism, shuffle_partitions)
    )


class Sketch(NamedTuple):
    """Single-scan summary of a series. For an empty series, every statistic except the count is None."""

    n_values: int
    low: float | None
    high: float | None
    quantiles: list[float | None]


def sketch_quantiles(
    df: DataFrame,
    series: Mapping[K, str],
    probabilities: Sequence[float],
    accuracy: int = 10_000,
) -> dict[K, Sketch]:
    """Compute each series' exact count, min and max, and quantiles with relative rank error ``1 / accuracy``."""
    keys = list(series)
    sketches = dict.fromkeys(keys, Sketch(0, None, None, [None] * len(probabilities)))
    if series:
        quantiles_expr = (
            f"percentile_approx(value, {literal_array(probabilities)}, {accuracy})"
        )
        agg_exprs = dict(
            zip(
                Sketch._fields, ["count(*)", "min(value)", "max(value)", quantiles_expr]
            )
        )
        values_df = coalesce_for_sketching(unpivot_non_null(df, series.values()))
        for slot, *sketch in (
            values_df.groupBy("slot").agg(*to_aliased_columns(agg_exprs)).collect()
        ):
            sketches[keys[slot]] = Sketch(*sketch)
    return sketches


@dataclass
class OrderStatistics:
    """A series' count, values at selected zero-based ranks, and optional mean and standard deviation."""

    count: int = 0
    mean: float | None = None
    std: float | None = None
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Return the linearly interpolated value at position ``probability * (count - 1)``."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        low = self.at[math.floor(position)]
        high = self.at[math.ceil(position)]
        weight = position % 1
        return low if low == high else low * (1 - weight) + high * weight


class _Range(NamedTuple):
    """A range ``[low, high]`` of a series, containing ``size`` values starting at ``first_rank``."""

    key: Hashable
    low: float
    high: float
    first_rank: int
    size: int


class _Histogram(NamedTuple):
    """Non-empty bins in ascending order, each with its min, max, count and optional moments."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    mean: np.ndarray | None = None
    variance: np.ndarray | None = None

    def moments(self) -> tuple[int, float, float | None]:
        """Return the total count and, if the bins have moments, the mean and sample standard deviation."""
        count = int(self.size.sum())
        is_single_value = self.low == self.high
        if self.mean is None:
            return count, None, None
        bin_means = np.where(is_single_value, self.low, self.mean)
        mean = float(bin_means @ (self.size / count))
        rms_deviations = np.hypot(
            bin_means - mean, np.sqrt(np.where(is_single_value, 0, self.variance))
        )
        root_sum_squares = math.hypot(*(np.sqrt(self.size) * rms_deviations))
        return (
            count,
            mean,
            root_sum_squares / math.sqrt(count - 1) if count > 1 else None,
        )

    def bin_at(self, key: Hashable, rank: int) -> _Range:
        """Return the bin containing the given rank."""
        start_ranks = np.cumsum(self.size) - self.size
        index = np.searchsorted(start_ranks, rank, side="right") - 1
        return _Range(
            key,
            *(
                column[index].item()
                for column in (self.low, self.high, start_ranks, self.size)
            ),
        )


def order_statistics(
    df: DataFrame,
    series: Mapping[K, str],
    get_ranks: Callable[[int], Iterable[int]],
    tolerance: float = 0.0,
    with_moments: bool = False,
) -> dict[K, OrderStatistics]:
    """Find the exact values at the ranks ``get_ranks(count)`` of every series, without sorting.

    The built-in exact ``percentile`` collects all distinct values of a column in one task. Instead,
    the first scan counts values in logarithmic bins, and each later scan subdivides only the bins that
    contain a requested rank. Only bin counts are shuffled. Small tables take two scans and a trillion
    rows about four. A column is no longer read once its ranks are resolved.

    The series must be all double or all bigint. With a ``tolerance``, a returned value's rank may
    exceed the requested rank by up to ``tolerance * count``. This saves scans and, unlike a sketch,
    is deterministic regardless of row order and partitioning. If ``with_moments`` is set, the first
    scan also computes the mean and sample standard deviation.
    """
    results = {key: OrderStatistics() for key in series}
    pending = []
    for key, histogram in _logarithmic_histograms(df, series, with_moments).items():
        results[key] = OrderStatistics(*histogram.moments())
        pending += [
            (histogram.bin_at(key, rank), rank)
            for rank in set(get_ranks(results[key].count))
        ]

    while pending:
        unresolved: dict[_Range, list[int]] = {}
        for value_range, rank in pending:
            stats = results[value_range.key]
            if value_range.low == value_range.high or rank == value_range.first_rank:
                stats.at[rank] = value_range.low
            elif (
                value_range.first_rank + value_range.size - 1 - rank
                <= tolerance * stats.count
            ):
                stats.at[rank] = value_range.high
            else:
                unresolved.setdefault(value_range, []).append(rank)
        pending = _refine_ranges(df, series, unresolved) if unresolved else []
    return results


def quantile_order_statistics(
    df: DataFrame,
    series: Mapping[K, str],
    probabilities: Sequence[float],
    with_moments: bool = False,
) -> dict[K, OrderStatistics]:
    """Compute each series' count and the order statistics needed to interpolate the given quantiles."""

    def get_adjacent_ranks(count: int) -> list[int]:
        positions = [probability * (count - 1) for probability in probabilities]
        return [*map(math.floor, positions), *map(math.ceil, positions)]

    return order_statistics(df, series, get_adjacent_ranks, with_moments=with_moments)


def exact_quantiles(
    df: DataFrame, series: Mapping[K, str], probabilities: Sequence[float] = QUARTILES
) -> dict[K, list[float | None]]:
    """Compute exact, linearly interpolated quantiles per series. Quantiles of an empty series are None."""
    stats_by_key = quantile_order_statistics(df, series, probabilities)
    return {
        key: [stats.quantile(p) for p in probabilities]
        for key, stats in stats_by_key.items()
    }


def _logarithmic_histograms(
    df: DataFrame, series: Mapping[K, str], with_moments: bool
) -> dict[K, _Histogram]:
    """Build a histogram of each non-empty series, using log-scale bins so its range need not be known."""
    if not series:
        return {}
    log_position = (
        f"signum(value) * (ln(abs(double(value))) + {LOG_OFFSET}) * {BINS_PER_LOG_UNIT}"
    )
    agg_exprs = _BIN_EXTENT | _BIN_MOMENTS if with_moments else _BIN_EXTENT
    bin_stats = (
        unpivot_non_null(df, series.values())
        .groupBy(
            "slot",
            *to_aliased_columns({"bin": f"IF(value = 0, 0, floor({log_position}))"}),
        )
        .agg(*to_aliased_columns(agg_exprs))
        .drop("bin")
        .toArrow()
        .sort_by([("slot", "ascending"), ("low", "ascending")])
    )
    slots, *columns = (column.to_numpy() for column in bin_stats.columns)
    offsets = np.searchsorted(slots, np.arange(len(series) + 1))
    return {
        key: _Histogram(*(column[start:end] for column in columns))
        for key, start, end in zip(series, offsets, offsets[1:])
        if start < end
    }


def _refine_ranges(
    df: DataFrame, series: Mapping[K, str], wanted: Mapping[_Range, list[int]]
) -> list[tuple[_Range, int]]:
    """Subdivide each range into equal-width bins and return a ``(bin, rank)`` pair per requested rank.

    A range with few values yields few non-empty bins, so it uses bins fine enough to separate all values.
    """
    ranges = list(wanted)
    in_range_exprs = (
        f"IF({series[key]} BETWEEN {literal(low)} AND {literal(high)}, {series[key]}, NULL)"
        for key, low, high, *_ in ranges
    )

    def build_slot_lookup(values: Iterable[float]) -> str:
        return f"{literal_array(values)}[slot]"

    low = build_slot_lookup(value_range.low for value_range in ranges)
    width = build_slot_lookup(
        value_range.high - value_range.low for value_range in ranges
    )
    n_bins = build_slot_lookup(
        BINS_PER_RANGE if value_range.size > BINS_PER_RANGE else 2**52
        for value_range in ranges
    )
    first_rank = build_slot_lookup(value_range.first_rank for value_range in ranges)
    ranks = f"{array(map(literal_array, wanted.values()))}[slot]"
    matched_bins = (
        unpivot_non_null(df, in_range_exprs)
        .groupBy(
            "slot",
            *to_aliased_columns(
                {"bin": f"floor((value - {low}) / {width} * {n_bins})"}
            ),
        )
        .agg(*to_aliased_columns(_BIN_EXTENT))
        .selectExpr(
            "*",
            f"{first_rank} + sum(size) OVER (PARTITION BY slot ORDER BY bin) - size AS start",
        )
        .selectExpr("slot", "low", "high", "start", "size", f"explode({ranks}) AS rank")
        .where("rank >= start AND rank < start + size")
        .collect()
    )
    if len(matched_bins) != sum(map(len, wanted.values())):
        raise RuntimeError("the table changed between two scans")
    return [
        (_Range(ranges[slot].key, *extent), rank)
        for slot, *extent, rank in matched_bins
    ]
