"""Tests for profiling, distributions, correlations and key checks against hand-computed results."""

import json
from datetime import date

import numpy as np
import pytest

from riskloom.functions.columns import build_numeric_expressions
from riskloom.operators.correlation import (
    correlations_with_label,
    dense_correlations,
    pairwise_correlations,
)
from riskloom.operators.distributions import (
    box_statistics,
    default_rate_by_decile,
    histogram_by_label,
    trim_outliers,
    trimmed_histogram,
)
from riskloom.operators.keys import count_keys, estimate_keys, foreign_key_coverage
from riskloom.operators.narrowing import choose_storage_types, narrow
from riskloom.operators.profiling import (
    Gaps,
    classify_columns,
    profile_columns,
    describe,
    preview,
)
from riskloom.operators.segments import label_balance, label_crosstab, value_counts
from riskloom.queries import profiles
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)


def test_only_null_nan_and_infinity_are_missing(table):
    df = table("x double, s string", [(NAN, ""), (INF, "N/A"), (None, None), (0, "a")])
    missing_stats = Gaps.measure(df)
    assert collect_sorted_rows(missing_stats.overview()) == [(4, 2, 0, 1, 1, 4, 50.0)]
    assert collect_sorted_rows(missing_stats.worst_columns(top=1)) == [
        ("x", 1, 3, 75.0)
    ]


def test_profiling_handles_empty_table(table):
    empty_df = table("sk_id_curr bigint, target int, x double, s string", [])
    expressions = build_numeric_expressions(empty_df)
    assert collect_sorted_rows(Gaps.measure(empty_df).overview()) == [
        (0, 4, 2, 1, 1, 0, None)
    ]
    assert collect_sorted_rows(describe(empty_df)) == [("x", 0, *[None] * 7)]
    assert collect_sorted_rows(count_keys({"t": empty_df})) == [
        ("t", "sk_id_curr", 0, 0, 0, None, 0)
    ]
    assert (
        collect_sorted_rows(estimate_keys({"t": empty_df}), "n_rows", "approx_distinct")
        == [(0, 0)] * 2
    )
    coverage_df = foreign_key_coverage(
        {"application_train": table("sk_id_curr bigint", [1]), "t": empty_df}
    )
    assert collect_sorted_rows(coverage_df) == [("t", "sk_id_curr", 0, 0, 0, 1, 1)]
    for result_df in (
        label_balance(empty_df),
        label_crosstab(empty_df, ["s"]),
        trimmed_histogram(empty_df, expressions),
        box_statistics(empty_df, expressions),
        default_rate_by_decile(empty_df, expressions),
    ):
        assert result_df.isEmpty()


def test_classifies_columns_by_type_and_cardinality(table):
    df = table(
        "few int, many int, x double, day date",
        [(n % 19, n, (-0.0, 0.0)[n % 2], date(2025, 1, 1)) for n in range(20)],
    )
    assert collect_sorted_rows(classify_columns(df)) == [
        ("day", 1, "categorical", "categorical"),
        ("few", 19, "numeric", "categorical"),
        ("many", 20, "numeric", "numeric"),
        ("x", 1, "numeric", "numeric"),
    ]


def test_preview_returns_first_rows_in_sort_order(table):
    df = table("id int, s string", [(3, "c"), (1, "b"), (2, None), (1, "a")])
    actual = {
        row_number: json.loads(row_json)
        for row_number, row_json in preview(df).collect()
    }
    assert actual == {1: {"id": 1, "s": "a"}, 2: {"id": 1, "s": "b"}, 3: {"id": 2}}


def test_storage_type_bounds_are_inclusive(table):
    df = table(
        "a int, b int, c bigint, d int, e double, f double, g double, h double",
        [
            (-128, 0, 2**31, None, 0.5, 1e39, INF, NAN),
            (127, 128, None, None, NAN, 0, 1, None),
        ],
    )
    downcast_df = narrow(df, choose_storage_types(df))
    expected = [
        "tinyint",
        "smallint",
        "bigint",
        "bigint",
        "float",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in downcast_df.dtypes] == expected
    assert_same_rows(downcast_df, df)


def test_trim_outliers_keeps_values_within_iqr_fences(table):
    df = table("id int, x double", enumerate([1, 2, 3, 10, None]))
    trimmed_df = trim_outliers(df, {"x": "x"}, "id")
    assert collect_sorted_rows(trimmed_df) == [
        ("x", 0, 1.0),
        ("x", 1, 2.0),
        ("x", 2, 3.0),
    ]


def test_histogram_includes_upper_bound_and_widens_constant_range(table):
    df = table("target int, x double", [(0, 0), (0, 1), (0, 2), (1, 7)])
    assert collect_sorted_rows(histogram_by_label(df, {"x": "x"}, bins=2)) == [
        ("x", 0, 1, 0.0, 2.0, 1),
        ("x", 0, 2, 0.0, 2.0, 2),
        ("x", 1, 1, 6.5, 7.5, 0),
        ("x", 1, 2, 6.5, 7.5, 1),
    ]


def test_tied_values_share_a_decile(table):
    df = table("target int, x double", [(0, 1), (1, 1), (1, 1), (0, 1), (1, 2)])
    actual = default_rate_by_decile(df, {"x": "x"})
    assert collect_sorted_rows(actual, "decile", "n_applicants", "default_pct") == [
        (1, 4, 50.0),
        (9, 1, 100.0),
    ]


def test_value_counts_denominator_includes_values_outside_top_n(table):
    df = table("s string", ["b", "a", "", "", None])
    assert collect_sorted_rows(value_counts(df, ["s"], top=2)) == [
        ("s", "", 1, 2, 0.5),
        ("s", "a", 2, 1, 0.25),
    ]


def test_correlation_is_null_when_column_is_constant_on_complete_pairs(table):
    df = table("a double, b double", [(0.1, 1), (0.1, 2), (0.1, 4), (5, None)])
    assert collect_sorted_rows(pairwise_correlations(df, ["a", "b"])) == [
        ("a", "a", 4, 1.0),
        ("a", "b", 3, None),
        ("b", "a", 3, None),
        ("b", "b", 3, 1.0),
    ]


def test_constant_columns_have_no_correlation_and_zero_std_across_partitions(spark):
    constants = [f"0.1D * {factor} AS c{factor}" for factor in range(1, 20)]
    df = spark.range(0, 23, 1, 7).selectExpr("int(id % 3 = 0) AS target", *constants)
    assert correlations_with_label(df) == {}
    assert {row.std_value for row in describe(df).collect()} == {0}


def test_dense_correlations_do_not_depend_on_scale_or_offset(table):
    values = np.random.default_rng(2).normal(size=(3, 200)).cumsum(axis=0)
    rows = zip(values[0] * 1e-9, values[1] + 1e9, values[2], [0.1] * 200)
    centres = {"tiny": 0.0, "far": 1e9, "plain": 0.0, "constant": 0.1}
    actual = dense_correlations(
        table(" double, ".join(centres) + " double", rows), centres
    )
    assert actual[:3, :3] == pytest.approx(np.corrcoef(values), abs=1e-7)
    assert np.isnan(actual[3]).all()


def test_key_estimates_count_shared_keys_once(spark):
    first_df, second_df = (
        spark.range(n, n + 300_000).toDF("sk_id_curr") for n in (0, 200_000)
    )
    estimates = {
        row.table_name: row
        for row in estimate_keys({"a": first_df, "b": second_df}).collect()
    }
    assert estimates["all"].n_rows == 600_000
    assert estimates["all"].approx_distinct == pytest.approx(500_000, rel=0.02)
    assert estimates["a"].approx_distinct == pytest.approx(300_000, rel=0.02)


def test_approx_quartiles_are_within_rank_error(spark, awkward_folder):
    with connect_duckdb(awkward_folder) as connection:
        for row in profiles.approx_quartiles(spark, awkward_folder).collect():
            column = row.column_name
            query = f"SELECT {column} FROM {row.table_name} WHERE isfinite({column})"
            values = connection.sql(query).fetchnumpy()[column]
            assert row.n_values == len(values)
            if not len(values):
                assert set(row[3:]) == {None}
                continue
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            for probability, estimate in zip(
                (0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)
            ):
                assert (values < estimate).sum() <= (probability + 0.001) * len(
                    values
                ) + 1
                assert (values <= estimate).sum() >= (probability - 0.001) * len(
                    values
                ) - 1


def test_profiles_wide_table_without_per_column_aggregates(table, monkeypatch):
    df = table(
        "n bigint, x double, s string, gap int",
        [(2**63 - 1, NAN, "é", None), (1, 2.5, None, None)],
    )
    wide_df = df.selectExpr("*", *(f"{n} AS c{n}" for n in range(30)))
    column_counts = []
    original_collect = type(wide_df).collect

    def collect_spy(self):
        column_counts.append(len(self.columns))
        return original_collect(self)

    with monkeypatch.context() as patch:
        patch.setattr(type(wide_df), "collect", collect_spy)
        profile_df = profile_columns(wide_df)
        storage_types = choose_storage_types(wide_df)
    assert max(column_counts) == 5
    assert sorted(collect_sorted_rows(profile_df), key=lambda row: row[1])[1:4] == [
        ("x", 2, "double", 2, 1, 2.5, 2.5, 2.5, None),
        ("s", 3, "string", 2, 1, None, None, None, 1),
        ("gap", 4, "int", 2, 2, None, None, None, None),
    ]
    types = [storage_types[name].narrow_type for name in ("n", "x", "gap", "c29")]
    assert types == ["bigint", "float", "bigint", "tinyint"]
    assert {row.n_rows for row in profile_columns(df.limit(0)).collect()} == {0}
