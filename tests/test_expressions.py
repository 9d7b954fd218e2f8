"""Test the SQL expression helpers and row-level credit formulas."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.columns import (
    COLUMNS_PER_BATCH,
    finite_only,
    unpivot_non_null,
    require_columns,
    union_all,
)
from riskloom.functions.credit import (
    age_group,
    decision,
    apply_prior_correction,
    predicts_default,
)
from riskloom.functions.sql import (
    literal,
    quoted,
    smoothed_ratio,
    sum_of,
    utc_date,
    with_expressions,
)
from tests.support import INF, NAN, collect_sorted_rows

CONSTANTS = st.one_of(
    st.text(st.characters(codec="utf-8")),
    st.sampled_from(["'", "\\", "\\u0041", "${env:HOME}", "--", "/*", "a''b", "%_\\%"]),
    st.floats(allow_nan=False),
    st.integers(-(2**63), 2**63 - 1),
)


def evaluate(df, expression):
    return [value for (value,) in df.selectExpr(expression).collect()]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.lists(CONSTANTS, min_size=1, max_size=20))
def test_literals_round_trip_through_sql(table, values):
    assert list(table("n int", [1]).selectExpr(*map(literal, values)).first()) == values


def test_column_names_support_special_characters(table):
    name = "a b.c`d"
    df = table("x double", [1.0, NAN]).toDF(name)
    doubled_df = with_expressions(finite_only(df), {name: f"2 * {quoted(name)}"})
    assert doubled_df.columns == [name]
    assert collect_sorted_rows(doubled_df) == [(2.0,), (None,)]


def test_smoothed_ratio_adds_one_to_denominator_and_is_never_infinite(table):
    amounts_df = table(
        "a double, b double", [(100, 99), (100, -1), (100, None), (1e308, -0.999)]
    )
    assert evaluate(amounts_df, smoothed_ratio("a", "b")) == [1.0, None, None, None]


def test_sum_of_handles_thousands_of_terms(table):
    assert evaluate(table("n int", [2]), sum_of(["n"] * 3000)) == [6000]


def test_age_group_upper_bounds_are_inclusive(table):
    ages_df = table("age double", [0, 25, 26, 65, 66, 100, 101, None])
    expected = [None, "18-25", "26-35", "56-65", "65+", "65+", None, None]
    assert evaluate(ages_df, age_group("age")) == expected


def test_scores_at_policy_thresholds_require_manual_review(table):
    scores_df = table("p double", [0.049, 0.05, 0.15, 0.151, NAN, -INF, None])
    expected = [
        "Auto-Approve",
        "Manual Review",
        "Manual Review",
        "Reject",
        *["Unscored"] * 3,
    ]
    assert evaluate(scores_df, decision("p")) == expected


def test_score_at_threshold_predicts_repayment(table):
    scores_df = table("p double", [0.5, 0.5000001, NAN])
    assert evaluate(scores_df, predicts_default("p")) == [False, True, None]


def test_prior_correction_maps_even_odds_to_base_rate(table):
    scores_df = table("p double", [0, 0.5, 1])
    assert evaluate(scores_df, apply_prior_correction("p", 8 / 92)) == pytest.approx(
        [0, 0.08, 1]
    )


def test_dates_are_extracted_in_utc(table):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    expected = [date(2025, 1, 31), date(1969, 12, 31)]
    assert evaluate(table("t timestamp", timestamps), utc_date("t")) == expected


def test_unpivot_indices_are_contiguous_across_column_batches(table):
    n_columns = 2 * COLUMNS_PER_BATCH + 1
    unpivoted_df = unpivot_non_null(
        table("n int", [100, None]), [f"n + {i}" for i in range(n_columns)]
    )
    assert dict(unpivoted_df.collect()) == {i: 100 + i for i in range(n_columns)}


def test_union_all_preserves_duplicates(table):
    df = table("n int", [1, 1])
    assert union_all([df, df]).count() == 4


def test_require_columns_reports_all_missing_columns(table):
    with pytest.raises(ValueError, match="loans lacks the column.*: b, c"):
        require_columns(table("a int", []), ["a", "b", "c"], "loans")
