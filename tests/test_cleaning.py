"""Test imputation, outlier handling, encoding and feature selection against hand-computed results."""

import numpy as np
import pytest

from riskloom.operators import encoding
from riskloom.operators.cleaning import Cleaning
from riskloom.operators.encoding import CategoryCodes, OneHotLayout
from riskloom.operators.imputation import (
    fill_numeric,
    fit_category_fills,
    fit_number_fills,
)
from riskloom.operators.outliers import ZScoreBounds
from riskloom.operators.selection import (
    align_columns,
    check_column_quality,
    find_redundant_columns,
)
from riskloom.queries import cleaning
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("strategy", "fill", "without_values"),
    [
        ("median", 2.5, None),
        ("approximate_median", 2, None),
        ("mean", 4, None),
        ("zero", 0, 0),
    ],
)
def test_numeric_imputation_strategies(table, strategy, fill, without_values):
    train_df = table("x int, none double", [(x, NAN) for x in (1, 2, 3, 10, None)])
    fill_values = fit_number_fills(train_df, train_df.columns, strategy)
    imputed_df = fill_numeric(table("x int, none double", [(None, INF)]), fill_values)
    assert collect_sorted_rows(imputed_df) == [(fill, without_values)]


def test_mode_imputation_breaks_ties_by_smallest_category(table):
    train_df = table(
        "s string, none string", [(s, None) for s in ("b", "a", None, None)]
    )
    assert fit_category_fills(train_df, train_df.columns) == {
        "s": "a",
        "none": "Unknown",
    }


def test_unknown_imputation_strategy_raises(table):
    for fit in (fit_number_fills, fit_category_fills):
        with pytest.raises(ValueError, match="unknown strategy"):
            fit(table("x int", []), ["x"], "guess")


def test_outliers_are_counted_clipped_and_removed(table):
    df = table(
        "id int, x double, same double",
        [(*row, 0.1) for row in enumerate([-10, 0, 10, NAN])],
    )
    bounds = ZScoreBounds.fit(df, threshold=0.5)

    def collect_clipped_values(side):
        return [row.x for row in bounds.clip(df, side).orderBy("id").collect()]

    assert collect_sorted_rows(bounds.count(df), "column_name", "n_low", "n_high") == [
        ("same", 0, 0),
        ("x", 1, 1),
    ]
    assert collect_clipped_values("nearer") == [-5, 0, 5, None]
    assert collect_clipped_values("upper") == [5, 0, 5, None]
    assert collect_sorted_rows(bounds.remove(df), "id") == [(1,), (3,)]


def test_boundary_value_is_not_an_outlier(table):
    df = table("x double", [-10, 0, 10])
    assert ZScoreBounds.fit(df, threshold=1).remove(df).count() == 3


@pytest.mark.parametrize(
    ("n_levels", "broadcast_bytes", "join"),
    [(5, 10**6, None), (300, 10**6, "BroadcastHashJoin"), (300, 100, "SortMergeJoin")],
)
def test_label_encoding_is_consistent_across_vocabulary_sizes(
    spark, table, tmp_path, many_tasks, monkeypatch, n_levels, broadcast_bytes, join
):
    monkeypatch.setattr(encoding, "FREQUENT_SHARE", 0.1)
    levels = sorted(["", "A", "a ", "～", "\U0001f600", *map(str, range(n_levels - 5))])
    train_df = table("s string", levels + ["A"] * 200 + [None] * 200)
    CategoryCodes.fit(train_df, ["s"], broadcast_bytes).save(spark, str(tmp_path))

    expected = {level: code for code, level in enumerate(levels)} | {
        None: -1,
        "new": n_levels,
    }
    df = table("original string, s string", zip(expected, expected))
    encoded_df = CategoryCodes.load(spark, str(tmp_path)).transform(df)
    assert (
        join in get_physical_plan(encoded_df)
        if join
        else "Join" not in get_physical_plan(encoded_df)
    )
    assert_same_rows(encoded_df, expected.items())
    decoded_df = CategoryCodes.load(spark, str(tmp_path)).decode(encoded_df)
    assert collect_sorted_rows(decoded_df.where("NOT original <=> s")) == [
        ("new", None)
    ]


def test_one_hot_drops_first_level_and_is_case_sensitive(table):
    layout = OneHotLayout.fit(table("s string", ["b", None, "A", "B", "c.d"]), ["s"])
    assert [flag.flag_name for flag in layout.flags] == ["s_B", "s_b", "s_c.d"]
    encoded_df = layout.transform(
        table("id int, s string", enumerate(["A", "B", "b", "new", None]))
    )
    assert len({name.lower() for name in encoded_df.columns}) == 4
    assert collect_sorted_rows(encoded_df) == [
        (0, 0, 0, 0),
        (1, 1, 0, 0),
        (2, 0, 1, 0),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]


def test_one_hot_rejects_cardinality_above_max_levels(table):
    with pytest.raises(ValueError, match="too many columns"):
        OneHotLayout.fit(table("s string", "abcd"), ["s"], max_levels=3)


def test_column_with_null_fraction_at_threshold_is_usable(table):
    df = table("limit int, same int", [(1, 7), (2, 7)] + [(None, None)] * 8)
    quality = check_column_quality(df)
    assert quality["limit"].is_usable(0.8) and not quality["limit"].is_usable(0.79)
    assert quality["same"].is_constant


def test_column_correlated_with_dropped_column_is_also_dropped(table):
    correlations = [[1, 0.95, 0.85], [0.95, 1, 0.95], [0.85, 0.95, 1]]
    values = np.random.default_rng(3).multivariate_normal([0, 0, 0], correlations, 2000)
    df = table("a double, b double, c double", map(tuple, values * [1, -1, 1]))
    redundancy = find_redundant_columns(df, dict.fromkeys("abc", 0.0))
    assert [redundancy[name].first_match for name in "abc"] == [None, "a", "b"]


def test_alignment_matches_training_schema_and_reports_missing_columns(table):
    train_df = table("sk_id_curr bigint, target int, a int, b int", [])
    test_df = table("b int, extra int, a int, sk_id_curr bigint", [])
    assert align_columns(test_df, train_df).columns == ["sk_id_curr", "a", "b"]
    with pytest.raises(ValueError, match=": a"):
        align_columns(test_df.drop("a"), train_df)


def test_reloaded_cleaning_model_applies_training_statistics_to_new_rows(
    spark, table, tmp_path
):
    schema = (
        "sk_id_curr bigint, x double, twice double, same int, none string, s string"
    )
    train_df = table(
        schema,
        [
            (n, x, 2 * x, 7, None, s)
            for n, (x, s) in enumerate(zip([1, 2, 3, 10], "baab"))
        ],
    )
    Cleaning.fit(train_df).save(spark, str(tmp_path))
    model = Cleaning.load(spark, str(tmp_path))
    assert (model.sparse_or_constant, model.correlated) == (["same", "none"], ["twice"])
    new_df = table(
        "sk_id_curr bigint, s string, x double", [(1, None, NAN), (2, "new", 99)]
    )
    assert collect_sorted_rows(model.transform(new_df, "sk_id_curr")) == [
        (1, 2.5, 0.0),
        (2, 99.0, 2.0),
    ]


def test_approx_median_imputes_large_history_tables(spark, awkward_folder):
    with connect_duckdb(awkward_folder) as connection:
        for row in cleaning.approx_median_impute(spark, awkward_folder).collect():
            values = connection.table(row.table_name).df()[row.column_name].to_numpy()
            finite_values = values[np.isfinite(values)]
            assert (row.n_values, row.n_filled) == (
                len(finite_values),
                len(values) - len(finite_values),
            )
            assert (finite_values < row.fill_value).sum() <= 0.501 * len(
                finite_values
            ) + 1
            assert (finite_values <= row.fill_value).sum() >= 0.499 * len(
                finite_values
            ) - 1
            total = finite_values.sum() + row.n_filled * row.fill_value
            assert row.mean_after == pytest.approx(total / len(values))
