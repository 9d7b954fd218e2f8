"""Test evaluation metrics and decision reports against their definitions."""

from datetime import UTC, datetime

import numpy as np
import pytest

from riskloom.operators import calibration
from riskloom.operators.decisions import get_latest_decisions
from riskloom.operators.roc import curve_points, exact_auc, sketched_auc
from riskloom.queries import evaluation
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    pairwise_auc,
    to_pandas,
    get_physical_plan,
    collect_sorted_rows,
)

SCORES_SCHEMA = "model_name string, target int, score double"


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(5)
    labels = (rng.random(4000) < 0.2).astype(int)
    signal = rng.normal(labels, 1)
    scores_by_model = {
        "smooth": signal,
        "coarse": signal.round(),
        "one_hot_value": np.where(rng.random(4000) < 0.6, 0.3, signal),
        "crowded": 0.5 + signal * 1e-13,
        "constant": np.zeros(4000),
    }
    return labels, scores_by_model


@pytest.fixture(scope="module")
def scores(table, samples):
    labels, scores_by_model = samples
    return table(
        SCORES_SCHEMA,
        [
            (name, *row)
            for name in scores_by_model
            for row in zip(labels, scores_by_model[name])
        ],
    )


def test_exact_auc_counts_ties_as_half_and_ignores_invalid_rows(table):
    valid_rows = [
        ("a", 0, 0.1),
        ("a", 0, 0.4),
        ("a", 1, 0.4),
        ("a", 1, 0.8),
        ("one class", 0, 0.2),
    ]
    invalid_rows = [
        ("a", None, 0.9),
        ("a", 2, 0.9),
        ("a", 1, NAN),
        ("a", 0, INF),
        ("none", 1, None),
    ]
    auc_df = exact_auc(table(SCORES_SCHEMA, valid_rows + invalid_rows), ["model_name"])
    assert collect_sorted_rows(auc_df) == [
        ("a", 2, 2, 0.875),
        ("one class", 0, 1, None),
    ]


def test_empty_input_returns_no_rows(table):
    for operator in (exact_auc, sketched_auc, curve_points):
        assert operator(table(SCORES_SCHEMA, []), ["model_name"]).isEmpty()


@pytest.mark.parametrize("n_slices", [1, 3, 200])
def test_exact_auc_is_independent_of_partition_count(
    spark, scores, samples, many_tasks, request, n_slices
):
    request.addfinalizer(lambda: spark.conf.set("spark.sql.shuffle.partitions", 8))
    spark.conf.set("spark.sql.shuffle.partitions", n_slices)
    labels, scores_by_model = samples
    actual = {
        row.model_name: row.auc for row in exact_auc(scores, ["model_name"]).collect()
    }
    assert actual == pytest.approx(
        {name: pairwise_auc(labels, scores_by_model[name]) for name in scores_by_model}
    )
    spark.conf.set("spark.sql.shuffle.partitions", 20_000)
    plan = get_physical_plan(exact_auc(scores, ["model_name"]))
    assert len(plan) < 10_000 and "percentile" not in plan


def test_calibration_matches_isotonic_regression(
    table, scores, samples, many_tasks, monkeypatch
):
    monkeypatch.setattr(calibration, "SLICES_PER_MERGE", 3)
    labels, scores_by_model = samples
    calibrator = calibration.Calibration.fit(scores)
    actual = (
        to_pandas(calibrator.apply(scores)).groupby(["model_name", "score"]).pd.first()
    )
    for name, model_scores in scores_by_model.items():
        _, ranks = np.unique(model_scores, return_inverse=True)
        cum_defaults, cum_counts = (
            np.append(0, np.bincount(ranks, weights).cumsum())
            for weights in (labels, None)
        )
        # Max-min formula: the fitted value at i is max over start <= i of min over end >= i of the interval mean.
        expected = np.zeros(len(cum_counts) - 1)
        for start in range(len(expected)):
            means = (cum_defaults[start + 1 :] - cum_defaults[start]) / (
                cum_counts[start + 1 :] - cum_counts[start]
            )
            expected[start:] = np.maximum(
                expected[start:], np.minimum.accumulate(means[::-1])[::-1]
            )
        assert list(actual[name]) == list(expected)
    new_rows = [
        ("coarse", None, -99.0),
        ("coarse", None, 0.99),
        ("coarse", None, NAN),
        ("unseen", None, 0.5),
    ]
    coarse_probs = actual["coarse"]
    expected = [
        (-99.0, coarse_probs.iloc[0], "Auto-Approve"),
        (0.99, coarse_probs[0.0], "Manual Review"),
    ]
    expected += [(NAN, None, None), (0.5, None, None)]
    assert_same_rows(
        calibrator.apply(table(SCORES_SCHEMA, new_rows)).select(
            "score", "pd", "decision"
        ),
        expected,
    )


def test_sketched_auc_bounds_hold_across_score_distributions(scores, samples):
    labels, scores_by_model = samples
    replicated_df = scores.selectExpr("*", "explode(sequence(1, 20))")
    for row in sketched_auc(replicated_df, ["model_name"]).collect():
        assert (
            row.auc_low
            <= pairwise_auc(labels, scores_by_model[row.model_name])
            <= row.auc_high
        )
        assert row.auc_low <= row.approx_auc <= row.auc_high <= row.auc_low + 0.002


def test_approx_auc_is_close_to_exact_auc_on_score_log(spark, awkward_folder):
    exact_by_model = {
        row.model_name: row
        for row in evaluation.roc_auc(spark, awkward_folder).collect()
    }
    for row in evaluation.approx_roc_auc(spark, awkward_folder).collect():
        name, n_defaulted, n_repaid, auc = exact_by_model.pop(row.model_name)
        assert row[:4] == (name, n_defaulted, n_repaid, pytest.approx(auc, abs=0.001))
    assert not exact_by_model


def test_simplified_roc_curve_preserves_exact_auc(scores, samples, many_tasks):
    labels, scores_by_model = samples
    curves = (
        curve_points(scores, ["model_name"])
        .toArrow()
        .to_pandas()
        .sort_values("point_no")
    )
    for name, curve in curves.groupby("model_name"):
        assert list(curve.point_no) == list(range(len(curve)))
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
            pairwise_auc(labels, scores_by_model[name])
        )


def test_roc_curve_drops_collinear_points(table):
    df = table("target int, score double", zip([1, 1, 1, 0, 0, 0], range(6, 0, -1)))
    assert collect_sorted_rows(curve_points(df), "point_no", "threshold") == [
        (0, None),
        (1, 6),
        (2, 4),
        (3, 1),
    ]


def test_decision_uses_latest_finite_score(table):
    timestamps = [datetime(2025, 1, day, tzinfo=UTC) for day in (1, 2, 2, 3)]
    score_log_df = table(
        "scored_at timestamp, score_id bigint, score double",
        zip(timestamps, [9, 1, 2, 3], [0, 0.1, 1, NAN]),
    ).selectExpr(
        "*", "'a' AS model_name", "1L AS sk_id_curr", "0 AS target", "1D AS amt_credit"
    )
    assert collect_sorted_rows(get_latest_decisions(score_log_df), "decision") == [
        ("Reject",)
    ]
