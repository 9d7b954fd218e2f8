"""Test the built-in analyses against hand-computed results for a small synthetic portfolio."""

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.lending import SOURCE_TABLES
from riskloom.queries import cleaning, evaluation, exploration, features, profiles
from riskloom.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    get_data_folder,
    get_physical_plan,
    collect_sorted_rows,
)

JANUARY = datetime(2025, 1, 31, 23, tzinfo=UTC)
FEBRUARY = datetime(2025, 2, 1, tzinfo=UTC)

# Columns not listed here are null.
PORTFOLIO = {
    "application_train": {
        "sk_id_curr": [1, 2, 3, 4],
        "target": [1, 0, 0, 1],
        "code_gender": ["F", "F", "f", None],
        "amt_income_total": [100, 200, 300, 400],
        "amt_credit": [9, 19, 29, 39],
        "amt_annuity": [4, -1, NAN, 4],
        "days_birth": [-9000, -9000, -9400, None],
    },
    "application_test": {
        "sk_id_curr": [5, 6],
        "code_gender": ["M", "M"],
        "amt_credit": [None, 1],
    },
    "bureau": {
        "sk_id_bureau": [10, 10, 11, 10, 12],
        "sk_id_curr": [1, 1, 1, 2, 3],
        "credit_active": ["Active", "Active", "Closed", "Active", "active"],
        "amt_credit_sum_debt": [5, 5, NAN, 2, None],
    },
    "bureau_balance": {
        "sk_id_bureau": [10, 10, 10, 11, 99],
        "months_balance": [-1, -2, -3, None, 0],
        "status": ["Overdue", "Overdue", "Current", None, "Overdue"],
    },
    "previous_application": {
        "sk_id_prev": [20, 21, 22, 23],
        "sk_id_curr": [1, 1, 1, 2],
        "name_contract_type": ["Cash", "Card", None, None],
        "amt_annuity": [1, 3, None, None],
        "amt_application": [20, 10, NAN, None],
        "amt_credit": [9, -1, 4, None],
        "name_contract_status": ["Approved", "Refused", "approved", "Approved"],
        "days_decision": [-10, -20, -60, None],
    },
    "installments_payments": {
        "sk_id_curr": [1, 2],
        "days_due": [-5, -5],
        "days_paid": [-4, None],
    },
    "pos_cash_balance": {
        "sk_id_curr": [1, 1, 1, 5, 9],
        "months_balance": [-1, -1, -4, -2, 0],
        "name_contract_status": ["Open", "Open", "open", None, "Open"],
    },
    "credit_card_balance": {
        "sk_id_curr": [1, 1, 1, 1, 2],
        "months_balance": [-2, -2, -1, 0, -1],
        "amt_balance": [100, 200, -25, 50, NAN],
        "amt_credit_limit": [100, 300, 100, 0, 100],
    },
    "score_log": {
        "score_id": [1, 2, 3, 4, 5, 6, 7],
        "sk_id_curr": [1, 2, 1, 2, 3, 1, 3],
        "model_name": ["a", "a", "a", "a", "a", "b", "b"],
        "scored_at": [JANUARY, JANUARY, *[FEBRUARY] * 5],
        "score": [0.9, 0.1, 0.15, 0.15, 0.01, 0.2, 0.01],
        "target": [1, 0, 1, 0, None, 1, None],
        "amt_credit": [1, 2, 10, 20, NAN, 5, 6],
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("portfolio")
    for name in (*SOURCE_TABLES, "score_log"):
        columns = PORTFOLIO.get(name, {})
        rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
        schema = pq.read_schema(f"{get_data_folder('sf0.001')}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


EXPECTED = {
    features.applicant_ratio_features: [
        ("train", 1, 10.0, None, 20.0, None, 9 / 101),
        ("train", 2, 10.0, None, None, None, 19 / 201),
    ],
    features.previous_application_features: [
        (
            "train",
            1,
            3,
            1,
            1,
            1 / 3,
            4.0,
            9.0,
            -1.0,
            12.0,
            15.0,
            20.0,
            30.0,
            -11.0,
            2.0,
            2.0,
            3.0,
            4.0,
        )
        + (-30.0, -10, -60, 2, "Card"),
        ("train", 2, 1, 1, 0, 1.0, *[0.0] * 13, 0, 0, 0, "No Previous Apps"),
    ],
    features.card_utilisation: [(1, 2, 0.25, 0.75, -1, -0.25)],
    features.pos_cash_rollup: [
        ("train", 1, -2.0, -4.0, -1.0, -6.0, 3.0, *[0.0] * 15, 3, 2),
        ("train", 2, *[0.0] * 20, 0, 0),
    ],
    features.bureau_balance_rollup: [
        (
            1,
            2,
            2.0,
            1.0,
            3.0,
            4.0,
            2.0,
            *[1.0, 0.0, 2.0, 2.0, 2.0] * 2,
            *[-3.0] * 4,
            None,
        ),
        (2, 1, *[3.0] * 4, None, *[2.0, 2.0, 2.0, 2.0, None] * 2, *[-3.0] * 4, None),
    ],
    exploration.risk_by_repayment_history: [
        ("overdue", "refused", "late", 1, 1, 100.0),
        ("overdue", "clean", "clean", 1, 0, 0.0),
        ("clean", "none", "none", 1, 0, 0.0),
        ("none", "none", "none", 1, 1, 100.0),
    ],
    exploration.risk_by_age_and_active_loans: [
        ("18-25", True, 2, 50.0, 6.0),
        ("26-35", False, 1, 0.0, 0.0),
        ("unknown", False, 1, 100.0, 0.0),
    ],
    exploration.default_rate_by_segment: [
        ("code_gender", "F", 2, 50.0),
        ("code_gender", "f", 1, 0.0),
    ],
    evaluation.decision_changes_between_models: [
        ("a", "b", "Manual Review", "Reject", 1, 1),
        ("a", "b", "Auto-Approve", "Auto-Approve", 1, 0),
    ],
    evaluation.auc_stability: [
        ("a", date(2025, 1, 1), 2, 1.0, 0.75, 0.5),
        ("a", date(2025, 2, 1), 2, 0.5, 0.75, 0.5),
        ("b", date(2025, 2, 1), 1, None, None, None),
    ],
    evaluation.decision_bands: [
        ("a", "Manual Review", 2, 2 / 3, 30.0, 2, 0.5),
        ("a", "Auto-Approve", 1, 1 / 3, 0.0, 0, None),
        ("b", "Reject", 1, 0.5, 5.0, 1, 1.0),
        ("b", "Auto-Approve", 1, 0.5, 6.0, 0, None),
    ],
}


@pytest.mark.parametrize("analysis", EXPECTED)
def test_analysis_returns_expected_rows(spark, folder, analysis):
    result_df = analysis(spark, folder)
    actual_df = (
        result_df.where("sk_id_curr <= 2")
        if "sk_id_curr" in result_df.columns
        else result_df
    )
    assert_same_rows(actual_df, EXPECTED[analysis])


def test_label_correlation_ranks_by_magnitude_then_name(spark, folder):
    ranked_df = exploration.label_correlation(spark, folder).where("place IS NOT NULL")
    expected = [("amt_annuity", 1.0, 1), ("days_birth", 0.5, 2)]
    expected += [("amt_credit", 0.0, 3), ("amt_income_total", 0.0, 4)]
    assert_same_rows(ranked_df.select("feature", "correlation", "place"), expected)


def test_build_summary_counts_features_added_per_stage(spark, folder):
    summary_df = features.feature_build_summary(spark, folder).where("stage_no <= 4")
    stages = [
        ("raw", 59, None),
        ("application", 77, 18),
        ("bureau", 98, 21),
        ("previous", 121, 23),
    ]
    expected = [
        (stage, i, 4, 2, n + 2, n + 1, n, added)
        for i, (stage, n, added) in enumerate(stages, 1)
    ]
    assert_same_rows(summary_df, expected)


def test_previews_and_feature_tables(spark, folder):
    preview_df = profiles.preview_rows(spark, folder).where(
        "table_name = 'application_test' AND row_no = 1"
    )
    assert [json.loads(row.row_json) for row in preview_df.collect()] == [
        {"sk_id_curr": 5, "code_gender": "M"}
    ]
    features_df = features.applicant_feature_tables(spark, folder)
    assert "legacy_limit" not in features_df.columns
    assert collect_sorted_rows(features_df, "sk_id_curr", "bureau_loan_count") == list(
        enumerate([3, 1, 1, 0, 0, 0], 1)
    )


def test_analyses_write_tables_to_output_folder(spark, folder, tmp_path):
    def run_and_read_output(analysis, name):
        report_df = analysis(spark, folder, str(tmp_path))
        return report_df, read_table(spark, str(tmp_path), name)

    expected_columns = [
        name for name in PORTFOLIO["application_train"] if name != "target"
    ]
    assert (
        run_and_read_output(cleaning.drop_sparse_and_constant_columns, "test")[
            1
        ].columns
        == expected_columns
    )
    test_df = read_table(spark, folder, "application_test")
    assert (
        run_and_read_output(cleaning.drop_correlated_columns, "test")[1].columns
        == test_df.drop("amt_credit").columns
    )
    report_df, aligned_df = run_and_read_output(cleaning.train_test_alignment, "test")
    assert_same_rows(aligned_df, test_df)
    expected_report = [
        ("amt_credit", 7, 0.0, 0.5, None, None),
        ("code_gender", 2, 0.25, 0.0, 1, 2),
    ]
    assert (
        collect_sorted_rows(report_df.where("test_null_share < 1")) == expected_report
    )
    _, downcast_df = run_and_read_output(
        profiles.narrow_storage_types, "bureau_balance"
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "tinyint",
        "string",
    ]
    assert_same_rows(downcast_df, zip(*PORTFOLIO["bureau_balance"].values()))


def test_payment_discipline_scans_payments_once(spark, folder):
    assert (
        get_physical_plan(features.payment_discipline(spark, folder)).count("FileScan")
        == 1
    )
