"""Tests for exact order statistics, sketches and distributed ordering against in-memory sorting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.columns import build_numeric_expressions
from riskloom.operators import statistics
from riskloom.operators.ordering import (
    SLICE,
    number_rows,
    running_totals,
    slice_by_cuts,
)
from riskloom.operators.statistics import (
    exact_quantiles,
    order_statistics,
    sketch_quantiles,
)
from tests.support import INF, NAN

PROBABILITIES = (0, 0.01, 0.25, 0.5, 0.75, 1)


@pytest.fixture(scope="module")
def samples():
    rng, size = np.random.default_rng(1), 3001
    return {
        "normal": rng.normal(size=size),
        "hot": np.where(rng.random(size) < 0.4, 7.25, rng.normal(7.25, 0.01, size)),
        "narrow": 1e9 + rng.random(size) * 1e-5,
        "vast": rng.choice([-1, 1], size) * 10 ** rng.uniform(-320, 300, size),
        "zeros": rng.choice([-0.0, 0.0, 1.0], size),
    }


@pytest.fixture(scope="module")
def frame(table, samples):
    schema = ", ".join(f"{name} double" for name in samples)
    missing_value_rows = [(value,) * len(samples) for value in (None, NAN, INF, -INF)]
    return table(schema, [*zip(*samples.values()), *missing_value_rows])


@pytest.mark.parametrize("bins", [statistics.BINS_PER_RANGE, 8])
def test_quantiles_are_exact_regardless_of_scan_count(
    frame, samples, monkeypatch, bins
):
    monkeypatch.setattr(statistics, "BINS_PER_RANGE", bins)
    actual = exact_quantiles(frame, build_numeric_expressions(frame), PROBABILITIES)
    assert actual == {
        name: list(np.quantile(v, PROBABILITIES)) for name, v in samples.items()
    }


def test_quartiles_are_interpolated(table):
    df = table("x double, none double", [(x, None) for x in (1, 2, 3, 10, None)])
    actual = exact_quantiles(df, build_numeric_expressions(df))
    assert actual == {"x": [1.75, 2.5, 4.75], "none": [None] * 3}


def test_order_statistics_are_exact_for_bigints_beyond_double_precision(table):
    values = [-(2**63) + n for n in range(50)] + [2**63 - 50 + n for n in range(50)]
    actual = order_statistics(
        table("n bigint", values), {"n": "n"}, lambda count: [20, count - 20]
    )
    assert actual["n"].at == {20: values[20], 80: values[80]}


def test_sketch_quantiles_are_within_rank_error(spark):
    size = 200_000
    permuted_df = spark.range(0, size, 1, 8).selectExpr(
        f"double(id * 7919 % {size}) AS rank"
    )
    sketch = sketch_quantiles(permuted_df, {"x": "rank"}, PROBABILITIES)["x"]
    assert sketch[:3] == (size, 0, size - 1)
    assert sketch.quantiles == pytest.approx(
        [p * size for p in PROBABILITIES], abs=size / 5000
    )


@pytest.mark.parametrize("n_cuts", [0, 1, 2, 7, 8, 100])
def test_slice_index_counts_boundaries_at_or_below_value(table, n_cuts):
    boundaries = np.arange(n_cuts, dtype=float)
    values = np.arange(-1, n_cuts + 1, 0.5)
    actual = dict(
        slice_by_cuts(table("x double", values), "x", list(boundaries)).collect()
    )
    assert actual == dict(
        zip(values, np.searchsorted(boundaries, values, side="right"))
    )


def test_running_totals_continue_across_slices(table):
    df = table("g string, x double", [(g, x) for g in "ab" for x in range(20)])
    sliced_df = slice_by_cuts(df, "x", [3.0, 3.5, 11.0])
    totals_df = running_totals(
        sliced_df, ["g"], [F.col("x")], {"total": F.col("x")}
    ).drop(SLICE)
    assert sorted(totals_df.collect()) == [
        (g, x, x * (x + 1) / 2) for g in "ab" for x in range(20)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks):
    df = spark.range(3000).selectExpr("IF(id % 10 = 0, 'small', 'hot') AS g", "id")
    numbered_rows = number_rows(df, ["g"], [F.desc("id")], "place").collect()
    for group, size in (("small", 300), ("hot", 2700)):
        sorted_rows = sorted(
            (row for row in numbered_rows if row.g == group), key=lambda row: -row.id
        )
        assert [row.place for row in sorted_rows] == list(range(1, size + 1))


def test_order_statistics_include_moments_when_requested(frame, samples):
    columns = ["normal", "hot", "zeros"]
    stats = order_statistics(
        frame,
        build_numeric_expressions(frame, columns),
        lambda count: [],
        with_moments=True,
    )
    for name, actual in stats.items():
        values = samples[name]
        expected = (len(values), values.mean(), values.std(ddof=1))
        assert (actual.count, actual.mean, actual.std) == pytest.approx(
            expected, rel=1e-10
        )
