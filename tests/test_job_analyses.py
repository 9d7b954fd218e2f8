"""Test analyses that run end-to-end jobs against pandas references on edge-case data."""

import numpy as np
import pandas as pd
import pytest

from riskloom.lending import DATASET_TABLES, HISTORY_TABLES
from riskloom.plans.exploration import KEY_CATEGORICAL_COLUMNS
from riskloom.queries import cleaning, features, modelling
from tests.support import get_data_folder, read_finite_table, pairwise_auc, to_pandas


def test_standard_cleaning_recipe_matches_pandas_at_each_step(spark, awkward_folder):
    tables = {
        dataset: read_finite_table(awkward_folder, name)
        for dataset, name in DATASET_TABLES.items()
    }
    pdf = pd.concat(tables).drop(columns=["sk_id_curr", "target"])
    steps = [
        pdf.loc[
            :,
            (pdf.loc["train"].isna().mean() <= 0.8) & (pdf.loc["train"].nunique() > 1),
        ]
    ]
    numeric_columns, float_columns = (
        steps[0].select_dtypes(dtype).columns for dtype in ("number", "float")
    )
    pdf = steps[0].astype(dict.fromkeys(numeric_columns, float))
    steps.append(
        pdf := pdf.fillna(pdf.loc["train", numeric_columns].mean()).fillna("Missing")
    )
    mean = pdf.loc["train", float_columns].mean()
    std = pdf.loc["train", float_columns].std()
    steps.append(
        pdf := pdf.assign(
            **pdf[float_columns].clip(mean - 3 * std, mean + 3 * std, axis=1)
        )
    )
    one_hot_columns = {
        f"{column}_{level}": (pdf[column] == level).astype(int)
        for column in KEY_CATEGORICAL_COLUMNS
        for level in sorted(set(pdf.loc["train", column]))[1:]
    }
    steps.append(
        pdf := pdf.drop(columns=list(KEY_CATEGORICAL_COLUMNS)).join(
            pd.DataFrame(one_hot_columns)
        )
    )
    abs_corr = pdf.loc["train"].select_dtypes("number").corr().abs()
    steps += [
        pdf.drop(columns=abs_corr.columns[(np.triu(abs_corr, 1) > 0.9).any(axis=0)])
    ] * 2

    report = to_pandas(cleaning.clean_by_recipe(spark, awkward_folder)).set_index(
        "column_name"
    )
    assert set(report.query("step_no == 6").stored_type) == {
        "string",
        "float",
        "tinyint",
    }
    assert report.groupby(["step_no", "dataset"]).ngroups == 12
    for (step_no, dataset), actual in report.groupby(["step_no", "dataset"]):
        expected = steps[step_no - 1].loc[dataset]
        assert actual.n_missing.to_dict() == expected.isna().sum().to_dict()
        summary = (
            expected.select_dtypes("number").astype(float).agg(["mean", "min", "max"]).T
        )
        np.testing.assert_allclose(
            actual.loc[summary.index, "mean_value":], summary, rtol=1e-6
        )


def test_history_aggregates_match_pandas_for_every_column(spark, awkward_folder):
    report = to_pandas(
        features.full_history_features(spark, awkward_folder)
    ).sort_values("sk_id_curr")
    applications = pd.concat(
        read_finite_table(awkward_folder, name) for name in DATASET_TABLES.values()
    )
    applicant_ids = sorted(applications.sk_id_curr)
    tables = {name: read_finite_table(awkward_folder, name) for name in HISTORY_TABLES}
    bureau_keys = tables["bureau"][["sk_id_bureau", "sk_id_curr"]].drop_duplicates()
    tables["bureau_balance"] = tables["bureau_balance"].merge(bureau_keys)
    stats_by_column = dict(list(report.groupby(["table_name", "column_name"])))
    for name, pdf in tables.items():
        for column in pdf.columns[~pdf.columns.str.startswith("sk_id_")]:
            is_categorical = pdf[column].dtype == object
            aggregations = (
                ["count", "nunique"]
                if is_categorical
                else ["mean", "min", "max", "sum", "var"]
            )
            expected = (
                pdf.groupby("sk_id_curr")[column]
                .agg(aggregations)
                .reindex(applicant_ids)
            )
            actual = (
                stats_by_column.pop((name, column)).loc[:, "mean_value":].dropna(axis=1)
            )
            np.testing.assert_allclose(
                actual, expected.astype(float).fillna(0), 1e-9, 1e-9
            )
    assert not stats_by_column


def test_features_from_encoded_stage_use_imputed_values_and_decoded_categories(
    spark, awkward_folder
):
    actual = to_pandas(
        features.features_from_cleaned_stage(spark, awkward_folder)
    ).set_index("sk_id_curr")
    assert set(actual.read_from) == {"stage"}

    def impute_column(name, column):
        values = read_finite_table(awkward_folder, name).set_index("sk_id_curr")[column]
        if values.dtype == object:
            return values.fillna(values.mode()[0])
        return values.astype(float).fillna(values.median())

    def count_by_applicant(mask):
        return (
            mask.groupby("sk_id_curr")
            .sum()
            .reindex(actual.index, fill_value=0)
            .to_dict()
        )

    for name in DATASET_TABLES.values():
        for column in ("occupation_type", "ext_rating_1"):
            expected = impute_column(name, column)
            assert list(actual[column][expected.index]) == pytest.approx(list(expected))
    assert actual.bureau_active_count.to_dict() == count_by_applicant(
        impute_column("bureau", "credit_active") == "Active"
    )
    days_paid, days_due = (
        impute_column("installments_payments", column)
        for column in ("days_paid", "days_due")
    )
    assert actual.payment_late_count.to_dict() == count_by_applicant(
        days_paid > days_due
    )


def test_tuning_candidates_respect_hyperparameter_limits(spark):
    results = to_pandas(
        modelling.tune_model_settings(spark, get_data_folder("sf0.001"))
    )
    candidates = results.groupby("candidate_no").first()
    assert (candidates.most_leaves <= [31, 8, 8, 4]).all() and list(
        candidates.n_rounds[2:]
    ) == [100, 1]
    assert list(candidates.index[candidates.is_best]) == [candidates.auc.idxmax()]


def test_pipeline_is_accurate_and_calibrated_on_20k_applicants(spark):
    decisions_df = modelling.applications_to_decisions(spark, get_data_folder("sf0.1"))
    validation_pdf = to_pandas(decisions_df.where("split = 'validation'"))
    assert 0.78 <= pairwise_auc(validation_pdf.target, validation_pdf.pd) <= 0.95
    assert validation_pdf.pd.mean() == pytest.approx(
        validation_pdf.target.mean(), abs=0.02
    )
