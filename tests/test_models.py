"""Tests for logistic regression, random forest, validation and linear model explanations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegression

from riskloom.models import base
from riskloom.models.base import Examples
from riskloom.models.core import CORE_FEATURES
from riskloom.models.logistic import LinearModel, Logistic
from riskloom.models.mllib import ClassBalancedLearner, MLlibModel, RandomForest
from riskloom.models.validation import cross_validate, with_validation_metrics
from riskloom.queries import modelling
from tests.support import assert_same_rows, connect_duckdb, pairwise_auc, to_pandas


def compute_objective_and_gradient(values, labels, intercept, coefficients):
    """Return the reference logistic objective and its gradient, scaled by feature standard deviation."""
    weights = 0.1 * len(labels) / (2 * np.bincount(labels)[labels])
    log_odds = intercept + values @ coefficients
    loss = weights @ np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds))
    residuals = weights * (np.exp(-np.logaddexp(0, -log_odds)) - labels)
    gradient = (residuals @ values + coefficients) / np.maximum(values.std(axis=0), 1)
    return loss + coefficients @ coefficients / 2, [residuals.sum(), *gradient]


def assert_minimizes_objective(model, examples):
    pdf = to_pandas(examples.rows)
    objective, gradient = compute_objective_and_gradient(
        pdf[list(examples.features)].to_numpy(),
        pdf.target.to_numpy(),
        model.intercept,
        np.array(list(model.coefficients.values())),
    )
    assert model.objective == pytest.approx(objective, rel=1e-9, abs=1e-12)
    assert np.abs(gradient).max() < 1e-6


def test_logistic_regression_converges_and_matches_spark_ml(hold_out):
    model = hold_out.fit(Logistic())
    assert_minimizes_objective(model, hold_out.training)
    penalty = 1 / (0.1 * sum(hold_out.training.class_sizes))
    mllib_model = hold_out.fit(
        ClassBalancedLearner(
            LogisticRegression(regParam=penalty, standardization=False)
        )
    )
    assert_same_rows(
        hold_out.predict(model), hold_out.predict(mllib_model), tolerance=1e-4
    )


def test_logistic_regression_handles_collinearity_and_perfect_separation(hold_out):
    df = hold_out.training.rows.selectExpr(
        "*", "3 * amount AS triple", "1e6 * (target + noise / 2) AS giveaway"
    )
    for features in (["rating", "amount", "triple"], ["rating", "giveaway"]):
        examples = Examples(df, features)
        assert_minimizes_objective(Logistic().fit(examples), examples)


def test_training_requires_label_column_and_both_classes(hold_out):
    with pytest.raises(ValueError, match="lacks the column.*target"):
        replace(hold_out.training, rows=hold_out.training.rows.drop("target"))
    with pytest.raises(ValueError, match="both classes"):
        Logistic().fit(hold_out.training.where("target = 0"))


@pytest.mark.parametrize(
    ("learner", "saved_as"), [(Logistic(), LinearModel), (RandomForest(), MLlibModel)]
)
def test_validation_metrics_and_save_load_round_trip(
    spark, hold_out, tmp_path, learner, saved_as
):
    model = hold_out.fit(learner)
    predictions = hold_out.predict(model)
    metrics = to_pandas(with_validation_metrics(predictions)).query(
        "split == 'validation'"
    )
    assert metrics.auc.to_numpy() == pytest.approx(
        pairwise_auc(metrics.target, metrics.pd)
    )
    assert metrics.accuracy.iloc[0] == pytest.approx(
        (metrics.predicted == metrics.target).mean()
    )
    assert metrics.auc.iloc[0] > 0.78

    model.save(spark, str(tmp_path))
    assert_same_rows(hold_out.predict(saved_as.load(spark, str(tmp_path))), predictions)


def test_random_forest_is_independent_of_parallelism(hold_out, monkeypatch):
    monkeypatch.setattr(base, "MIN_ROWS_PER_TASK", 500)
    scores = []
    for cores in (2, 3):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        scores.append(
            hold_out.predict(hold_out.fit(RandomForest(n_trees=5, max_depth=3)))
        )
    assert_same_rows(*scores)


def test_cross_validation_returns_out_of_fold_scores(hold_out):
    scored_df = cross_validate(hold_out.examples, Logistic(), n_folds=3)
    pdf = to_pandas(scored_df)
    aucs = [pairwise_auc(fold.target, fold.pd) for _, fold in pdf.groupby("fold")]
    assert list(pdf.groupby("fold").fold_auc.first()) == pytest.approx(aucs)
    assert (pdf.mean_auc[0], pdf.auc_spread[0]) == pytest.approx(
        (np.mean(aucs), 2 * np.std(aucs))
    )

    folds_df = hold_out.examples.rows.join(
        scored_df.select("sk_id_curr", "fold"), "sk_id_curr"
    )
    model = Logistic().fit(replace(hold_out.examples, rows=folds_df.where("fold != 2")))
    expected = model.score(folds_df.where("fold = 2")).select("sk_id_curr", "pd")
    assert_same_rows(scored_df.where("fold = 2").select("sk_id_curr", "pd"), expected)


def test_core_model_and_explanations_match_reference(spark, awkward_folder):
    with connect_duckdb(awkward_folder) as connection:
        train, test = (
            connection.table(name)
            .df()
            .set_index("sk_id_curr")
            .replace([np.inf, -np.inf], np.nan)
            for name in ("application_train", "application_test")
        )
    labels = train.target.to_numpy()
    features = list(CORE_FEATURES)
    train, test = (
        pdf[features].astype(float).replace({"days_employed": 365243}, np.nan)
        for pdf in (train, test)
    )
    means = train.mean()

    terms = to_pandas(modelling.logistic_coefficients(spark, awkward_folder)).set_index(
        "term"
    )
    intercept = terms.coefficient["intercept"]
    coefficients = terms.coefficient[features]
    imputed = train.fillna(means).to_numpy()
    objective, gradient = compute_objective_and_gradient(
        imputed, labels, intercept, coefficients.to_numpy()
    )
    assert np.abs(gradient).max() < 1e-8
    assert terms.objective.to_numpy() == pytest.approx(objective)
    assert list(terms.fill_value[features]) == pytest.approx(list(means))

    contributions = (test - means).fillna(0) * coefficients
    baseline = intercept + means @ coefficients
    expected = [
        (
            key,
            name,
            value,
            1 / (1 + np.exp(-baseline - row.sum())),
            1 / (1 + np.exp(-baseline)),
            rank,
        )
        for key, row in contributions.iterrows()
        for rank, (name, value) in enumerate(
            sorted(row.items(), key=lambda item: (-item[1], item[0])), 1
        )
    ]
    assert_same_rows(modelling.explain_linear_scores(spark, awkward_folder), expected)

    importances = (
        ((train - means).fillna(0) * coefficients)
        .abs()
        .mean()
        .sort_values(ascending=False)
    )
    ranking = [
        (name, value, value / importances.sum(), n)
        for n, (name, value) in enumerate(importances.items(), 1)
    ]
    assert_same_rows(modelling.global_risk_drivers(spark, awkward_folder), ranking)
