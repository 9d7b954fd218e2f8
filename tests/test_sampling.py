"""Tests that samples, splits and folds are exact in size, unbiased and independent of partitioning."""

from collections import Counter

import pytest

from riskloom.operators import sampling
from riskloom.operators.sampling import (
    class_weights,
    filter_histories_by_applicants,
    sample_rows,
    sample_size,
    stratified_folds,
    stratified_split,
)
from riskloom.queries import samples
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(5003).selectExpr(
        "id AS sk_id_curr", "int(id % 10 = 0) AS target"
    )


def test_sample_size_rounds_half_to_even():
    assert [sample_size(count, 0.1) for count in (4, 5, 15, 25, 35, 36)] == [
        0,
        0,
        2,
        2,
        4,
        4,
    ]


def test_split_holds_out_20_percent_per_class_without_shuffle(labelled):
    split_df = stratified_split(labelled)
    assert "Exchange" not in get_physical_plan(split_df)
    validation_rows = split_df.where("split = 'validation'").collect()
    assert Counter(row.target for row in validation_rows) == {0: 900, 1: 100}
    for size in Counter(row.sk_id_curr // 1001 for row in validation_rows).values():
        assert size == pytest.approx(200, abs=45)


def test_split_depends_on_seed_but_not_partitioning(labelled):
    split_rows = collect_sorted_rows(stratified_split(labelled))
    assert collect_sorted_rows(stratified_split(labelled.repartition(5))) == split_rows
    assert collect_sorted_rows(stratified_split(labelled, seed=1)) != split_rows


def test_folds_are_balanced_within_each_class(labelled):
    sizes = Counter(
        (row.target, row.fold) for row in stratified_folds(labelled).collect()
    )
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [900, 900, 900, 901, 901]
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [100, 100, 100, 100, 101]


def test_stratification_handles_small_and_missing_classes(table):
    df = table("sk_id_curr bigint, target int", [(1, 0), (2, 0)])
    assert collect_sorted_rows(stratified_split(df), "split") == [("train",)] * 2
    assert len(set(collect_sorted_rows(stratified_folds(df), "fold"))) == 2


def test_split_rejects_duplicate_applicant_ids(table):
    with pytest.raises(ValueError, match="not unique"):
        stratified_split(table("sk_id_curr bigint, target int", [(1, 0)] * 10))


def test_heavily_duplicated_rows_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 700)
    df = spark.range(9005).selectExpr(
        "IF(id < 3000, NULL, id DIV 2) AS a", "int(NULL) AS b"
    )
    sampled_rows = collect_sorted_rows(sample_rows(df, 0.1))
    counts = Counter(a for a, _ in sampled_rows)
    assert len(sampled_rows) == 900
    assert counts.pop(None) == pytest.approx(300, abs=60)
    assert max(counts.values()) <= 2

    monkeypatch.undo()
    assert collect_sorted_rows(sample_rows(df.repartition(3), 0.1)) == sampled_rows


@pytest.mark.parametrize(("fraction", "size"), [(0, 0), (1, 3)])
def test_sampling_handles_fractions_zero_and_one(table, fraction, size):
    assert sample_rows(table("n int", [1, 1, 2]), fraction).count() == size


def test_sampling_preserves_signed_zero(table):
    sampled_df = sample_rows(
        table("n int, x double", [(0, -0.0), (1, 0.0), (2, None)] * 4), 0.75
    )
    assert set(collect_sorted_rows(sampled_df.selectExpr("n", "string(x)"))) == {
        (0, "-0.0"),
        (1, "0.0"),
        (2, None),
    }


def test_filters_histories_by_applicant_without_join_fan_out(table):
    histories = {
        "bureau": table(
            "sk_id_bureau bigint, sk_id_curr bigint", [(7, 1), (7, 1), (7, 2), (8, 3)]
        ),
        "bureau_balance": table(
            "month int, sk_id_bureau bigint", [(0, 7), (0, 7), (0, 8)]
        ),
    }
    filtered = filter_histories_by_applicants(
        table("sk_id_curr bigint", [1, 2]), histories
    )
    assert collect_sorted_rows(filtered["bureau"]) == [(7, 1), (7, 1), (7, 2)]
    assert collect_sorted_rows(filtered["bureau_balance"]) == [(0, 7), (0, 7)]


def test_class_weights_balance_classes():
    assert class_weights(90, 10, "balanced") == pytest.approx((5 / 9, 5))
    assert class_weights(90, 10, "positive") == (1, 9)


def test_samples_10_percent_of_applicants_with_full_history(spark, awkward_folder):
    report = samples.sample_applicants_with_history(spark, awkward_folder).collect()
    sampled_rows = [row for row in report if row.sampled]
    assert len(sampled_rows) == round(len(report) / 10)
    assert not any(any(row[3:]) for row in report if not row.sampled)
    count_sql = "(SELECT count(*) FROM {} WHERE sk_id_curr = $1)"
    balance_count_sql = """(SELECT count(*) FROM bureau_balance
                 WHERE sk_id_bureau IN (SELECT sk_id_bureau FROM bureau WHERE sk_id_curr = $1))"""
    other_tables = [
        "previous_application",
        "installments_payments",
        "pos_cash_balance",
        "credit_card_balance",
    ]
    query = f"SELECT {count_sql.format('bureau')}, {balance_count_sql}, {', '.join(map(count_sql.format, other_tables))}"
    with connect_duckdb(awkward_folder) as connection:
        for row in sampled_rows:
            assert_same_rows(
                [row[3:]], connection.execute(query, [row.sk_id_curr]).fetchall()
            )


def test_sample_and_split_queries_are_consistent_with_source_tables(
    spark, awkward_folder
):
    sampled_table = samples.sample_table_rows(spark, awkward_folder).toArrow()
    with connect_duckdb(awkward_folder) as connection:
        payments = connection.table("installments_payments")
        assert len(sampled_table) == round(len(payments) / 10)
        connection.register("drawn", sampled_table)
        assert not connection.sql(
            "FROM drawn EXCEPT ALL FROM installments_payments"
        ).fetchall()
        labels = connection.sql(
            "SELECT sk_id_curr, target FROM application_train"
        ).fetchall()
    for analysis in (samples.stratified_split, samples.stratified_folds):
        assert_same_rows(
            analysis(spark, awkward_folder).select("sk_id_curr", "target"), labels
        )
