"""Test applicant and history features against hand-computed results."""

from itertools import groupby

import numpy as np
import pytest

from riskloom.features.applicant import add_applicant_features
from riskloom.features.behaviour import aggregate_instalment_features
from riskloom.features.histories import (
    add_bureau_features,
    add_status_counts,
    find_statuses,
)
from riskloom.features.recipe import FeatureInputs
from riskloom.operators.rollups import consecutive_runs, look_up, roll_up
from riskloom.queries import exploration, features
from tests.support import NAN, assert_same_rows, get_physical_plan, collect_sorted_rows


def test_days_employed_sentinel_is_nulled_and_flagged(table):
    applicants_df = table("id int, days_employed int", enumerate([365243, -1461, None]))
    assert collect_sorted_rows(add_applicant_features(applicants_df)) == [
        (0, None, 1, None, 0),
        (1, -1461, 0, 4.0, 1),
        (2, None, 0, None, 0),
    ]


def test_features_are_added_only_when_input_columns_exist(table):
    schema = (
        "flag_document_2 int, flag_document_3 int, x_flag_document int, flag_email int"
    )
    applicants_df = table(
        f"{schema}, amt_credit double, flag_own_car string",
        [(1, None, 1, None, 5, "y")],
    )
    assert add_applicant_features(applicants_df).drop(
        *applicants_df.columns
    ).first().asDict() == {
        "document_count": 2,
        "has_documents": 1,
        "contact_info_count": 0,
        "has_contact_info": 0,
        "owns_car": 0,
    }


def test_bureau_features_handle_ties_missing_values_and_no_history(table):
    bureau_df = table(
        "sk_id_curr bigint, amt_credit_sum_debt double, amt_credit_sum double, credit_type string",
        [
            (1, 50, 99, "b"),
            (1, 0, 9, "a"),
            (1, 1, -1, None),
            (2, NAN, 5, None),
            (9, 1, 1, "a"),
        ],
    )
    features_df = add_bureau_features(table("sk_id_curr bigint", [1, 2, 3]), bureau_df)
    columns = ["loan_count", "debt_sum", "debt_credit_ratio_mean", "main_credit_type"]
    assert collect_sorted_rows(
        features_df, "sk_id_curr", *(f"bureau_{name}" for name in columns)
    ) == [
        (1, 3, 51.0, 0.25, "a"),
        (2, 1, 0.0, 0.0, "No Bureau Data"),
        (3, 0, 0.0, 0.0, "No Bureau Data"),
    ]
    assert "bureau_active_ratio" not in features_df.columns


def test_status_counts_group_by_normalised_status(table):
    statuses = ["Offer lapsed", "OFFER-LAPSED", "", "É\U0001f600", None]
    previous_df = table(
        "sk_id_curr bigint, name_contract_status string", [(1, s) for s in statuses]
    )
    counts_df = add_status_counts(
        table("sk_id_curr bigint", [1]), previous_df, find_statuses(previous_df)
    )
    assert list(counts_df.first().asDict().items())[1:] == [
        ("prev_status____count", 1),
        ("prev_status__count", 1),
        ("prev_status_offer_lapsed_count", 2),
    ]


def test_roll_up_handles_groups_with_zero_or_one_valid_value(table):
    history_df = table(
        "sk_id_curr bigint, x double, s string", [(1, NAN, None), (2, 3, "a")]
    )
    assert collect_sorted_rows(roll_up(history_df)) == [
        (1, None, None, None, 0.0, None, 0, 0),
        (2, 3.0, 3.0, 3.0, 3.0, None, 1, 1),
    ]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_consecutive_runs_are_merged_across_blocks(table, block_size):
    rng = np.random.default_rng(4)
    rows = [(key, n) for key in range(3) for n in range(-40, 80) if rng.random() < 0.8]
    runs = groupby(enumerate(rows), key=lambda item: (item[1][0], item[1][1] - item[0]))
    expected = [
        (*run_rows[-1][1], len(run_rows)) for run_rows in (list(run) for _, run in runs)
    ]
    actual_df = consecutive_runs(
        table("key int, n int", rows), ["key"], "n", block_size
    )
    assert_same_rows(actual_df, expected)


def test_aggregate_lookup_uses_skew_join_for_hot_key(spark, many_tasks):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = look_up(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_partial_payments_are_summed_and_duplicates_ignored(table):
    payments_df = table(
        "sk_id_curr bigint, sk_id_prev bigint, instalment_no int, days_due int, days_paid int,"
        " amt_due double, amt_payment double",
        [
            (1, 7, 1, -90, -91, 100, 60),
            (1, 7, 1, -90, -85, 100, 40),
            (1, 7, 2, -60, -50, 100, 50),
            (1, 7, 2, -60, -50, 100, 50),
            (1, 7, 3, -30, None, 100, None),
            (1, 8, 3, -30, -20, 100, 99.999),
            (2, 9, None, -30, -20, 100, 1),
        ],
    )
    assert collect_sorted_rows(aggregate_instalment_features(payments_df)) == [
        (1, 4, 3, 2, 150.0, 2)
    ]


def test_derive_requires_input_columns_used_during_fit(table):
    applicants_df = table("sk_id_curr bigint, target int, amt_credit double", [])
    bureau_df = table("sk_id_curr bigint, days_credit int, unused string", [])
    inputs = FeatureInputs.fit(applicants_df, {"bureau": bureau_df})
    assert (
        "bureau_credit_days_max"
        in inputs.derive(applicants_df, {"bureau": bureau_df.drop("unused")}).columns
    )
    with pytest.raises(ValueError, match="amt_credit"):
        inputs.derive(applicants_df.drop("amt_credit"), {"bureau": bureau_df})
    with pytest.raises(ValueError, match="days_credit"):
        inputs.derive(applicants_df, {"bureau": bureau_df.drop("days_credit")})
    with pytest.raises(ValueError, match="bureau"):
        inputs.derive(applicants_df, {})


def test_report_prunes_unused_source_columns(spark, awkward_folder):
    plan = get_physical_plan(
        exploration.risk_by_age_and_active_loans(spark, awkward_folder)
    )
    assert plan.count("FileScan") == 2
    assert "struct<sk_id_curr:bigint,target:int,days_birth:int>" in plan
    assert (
        "struct<sk_id_curr:bigint,credit_active:string,amt_credit_sum_debt:double>"
        in plan
    )


def test_history_is_partially_aggregated_before_single_shuffle(
    spark, awkward_folder, many_tasks
):
    plan = get_physical_plan(features.payment_features(spark, awkward_folder))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.rindex("Exchange hashpartitioning") < plan.index("partial_count")
