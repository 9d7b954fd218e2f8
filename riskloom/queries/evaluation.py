"""Evaluation metrics for deployed models, computed from the score log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import utc_date
from riskloom.operators.classification import (
    class_report,
    confusion,
    leaderboard,
    prediction_counts,
    sweep_thresholds,
)
from riskloom.operators.decisions import (
    band_report,
    decision_migrations,
    get_latest_decisions,
)
from riskloom.operators.roc import (
    curve_points,
    exact_auc,
    sketched_auc,
    with_auc_spread,
)
from riskloom.plans.recalibration import recalibrate
from riskloom.sources.storage import scratch_folder
from riskloom.sources.tables import read_table

_MODEL = ("model_name",)


def _read_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_log")


def threshold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Count predicted defaults, predicted repayments and unscored rows per model."""
    return prediction_counts(_read_scores(spark, folder), _MODEL)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix and accuracy."""
    return confusion(_read_scores(spark, folder), _MODEL)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with their averages."""
    return class_report(confusion_matrix(spark, folder), _MODEL)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall at thresholds 1%, 2%, ..., 99%."""
    thresholds = [percent / 100 for percent in range(1, 100)]
    return sweep_thresholds(_read_scores(spark, folder), thresholds, _MODEL).selectExpr(
        "model_name",
        "int(round(100 * threshold)) AS threshold_pct",
        "* EXCEPT (model_name, threshold)",
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return exact_auc(_read_scores(spark, folder), _MODEL)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's ROC AUC in a single scan, with guaranteed error bounds."""
    return sketched_auc(_read_scores(spark, folder), _MODEL)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return curve_points(_read_scores(spark, folder), _MODEL)


def auc_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact AUC per UTC month, with the mean and spread across months."""
    month_expr = f"trunc({utc_date('scored_at')}, 'month') AS month_start"
    auc_df = exact_auc(
        _read_scores(spark, folder).selectExpr("*", month_expr),
        [*_MODEL, "month_start"],
    )
    monthly_df = auc_df.selectExpr(
        *_MODEL, "month_start", "n_defaulted + n_repaid AS n_rows", "auc"
    )
    return with_auc_spread(monthly_df, _MODEL)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank models by AUC, report their accuracy and flag the best model."""
    return leaderboard(_read_scores(spark, folder))


def decision_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Report volume, exposure and observed default rate for each model's approvals, reviews and rejections."""
    return band_report(get_latest_decisions(_read_scores(spark, folder)), "model_name")


def decision_changes_between_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the decision migration matrix for each pair of models."""
    return decision_migrations(get_latest_decisions(_read_scores(spark, folder)))


def recalibrate_scores(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Calibrate on the first half-year's outcomes and return each logged score's probability and decision."""
    return recalibrate(
        spark, folder, output_folder or scratch_folder(spark, "calibration")
    )
