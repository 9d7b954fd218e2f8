"""Train, compare, explain and apply the models using their default hyperparameters."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.features.matrix import ModelMatrix
from riskloom.features.recipe import CREDIT_HISTORIES
from riskloom.functions.columns import union_with_tag
from riskloom.lending import APPLICANT_KEY, LABEL
from riskloom.models.base import PD
from riskloom.models.boosting.stopping import learning_curve
from riskloom.models.core import CoreModel
from riskloom.models.importance import compare_top_features, importance_table
from riskloom.models.kinds import BASELINE_KIND, MODEL_KINDS, PRIMARY_KIND, TREE_KINDS
from riskloom.models.reasons import rank_features, rank_reasons
from riskloom.models.scorer import Scorer
from riskloom.models.validation import (
    HoldOut,
    cross_validate,
    get_labelled_examples,
    with_validation_metrics,
)
from riskloom.plans.comparison import compare_saved_models, write_model_reports
from riskloom.plans.decisioning import decide_applications
from riskloom.plans.explaining import explain_scores
from riskloom.plans.scoring import score_applicants
from riskloom.plans.training import train_and_select
from riskloom.plans.tuning import tune
from riskloom.sources.storage import materialize, scratch_folder, write_json
from riskloom.sources.tables import read_datasets, read_table, read_tables

# Tuning candidates: the primary model plus smaller, faster alternatives.
TRIAL_CANDIDATES = [
    {"model": "boosted_balanced"},
    {
        "model": "boosted_balanced",
        "learning_rate": 0.1,
        "max_leaves": 8,
        "max_depth": 4,
        "max_rounds": 300,
    },
    {
        "model": "boosted_subsampled",
        "learning_rate": 0.1,
        "max_depth": 3,
        "max_rounds": 100,
    },
    {"model": "boosted_subsampled", "max_depth": 2, "max_rounds": 1},
]


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate the interpretable baseline, a class-balanced logistic regression."""
    return _train_and_evaluate(spark, folder, "logistic")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train a class-balanced random forest and evaluate it on the holdout set."""
    return _train_and_evaluate(spark, folder, "random_forest")


def train_boosted_subsampled(spark: SparkSession, folder: str) -> DataFrame:
    """Train boosted trees with row and feature subsampling and no early stopping."""
    return _train_and_evaluate(spark, folder, "boosted_subsampled", count_trees=True)


def train_boosted_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Train the primary model: boosted trees with up to 31 leaves and early stopping on validation AUC."""
    return _train_and_evaluate(spark, folder, "boosted_balanced", count_trees=True)


def train_boosted_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Train boosted trees with unordered categorical features and early stopping on validation log-loss."""
    return _train_and_evaluate(spark, folder, "boosted_categorical", count_trees=True)


def cross_validate_logistic(
    spark: SparkSession, folder: str, kind: str = BASELINE_KIND
) -> DataFrame:
    """Return out-of-fold probabilities and AUCs across five folds for ``kind`` (default: the baseline)."""
    return cross_validate(
        get_labelled_examples(_prepare_model_matrix(spark, folder)), MODEL_KINDS[kind]
    )


def boosting_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subsampled model's validation AUC per boosting round and its early stopping point."""
    hold_out = HoldOut.split(
        get_labelled_examples(_prepare_model_matrix(spark, folder))
    )
    return learning_curve(
        hold_out.fit(MODEL_KINDS["boosted_subsampled"]), hold_out.validation.rows
    )


def tree_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return feature importances for each of the four tree models."""
    hold_out = HoldOut.split(
        get_labelled_examples(_prepare_model_matrix(spark, folder))
    )
    models = map_concurrently(
        spark, lambda kind: hold_out.fit(MODEL_KINDS[kind]), TREE_KINDS
    )
    return importance_table(spark, models)


def importance_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the five most important features of each tree model."""
    return compare_top_features(tree_feature_importance(spark, folder), TREE_KINDS)


def train_and_select_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job and return each model's predictions with its leaderboard metrics."""
    work_folder = scratch_folder(spark, "training")
    selection = train_and_select(
        spark,
        f"{work_folder}/features",
        f"{work_folder}/model",
        f"{work_folder}/scores",
        input_folder=folder,
    )
    return selection.predictions.join(selection.leaderboard, "model_name").select(
        "model_name", APPLICANT_KEY, LABEL, "split", PD, "auc", "accuracy", "is_best"
    )


def tune_model_settings(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Run the tuning job and return each trial candidate's predictions with its leaderboard metrics."""
    work_folder = output_folder or scratch_folder(spark, "tuning")
    write_json(
        spark, f"{work_folder}/candidates.json", {"candidates": TRIAL_CANDIDATES}
    )
    result = tune(
        spark,
        f"{work_folder}/candidates.json",
        f"{work_folder}/features",
        f"{work_folder}/model",
        folder,
    )
    leaderboard_columns = "n_rounds", "greatest_depth", "most_leaves", "auc", "is_best"
    return result.predictions.join(result.leaderboard, "model_name").selectExpr(
        "candidate_no",
        "kind AS model_name",
        APPLICANT_KEY,
        LABEL,
        "split",
        PD,
        *leaderboard_columns,
    )


def model_comparison_report(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Train, save and evaluate all five models, and return validation scores joined to the leaderboard."""
    work_folder = output_folder or scratch_folder(spark, "comparison")
    selection = train_and_select(
        spark,
        f"{work_folder}/features",
        f"{work_folder}/model",
        input_folder=folder,
        save_all=True,
    )
    model_paths = [f"{work_folder}/model/models/{name}" for name in selection.models]
    report = compare_saved_models(
        spark, f"{work_folder}/features", model_paths, f"{work_folder}/report"
    )
    ranked_features_expr = F.expr(
        "sort_array(collect_list(struct(place, feature))).feature AS top"
    )
    top_features = (
        report["importances"]
        .where("place <= 5")
        .groupBy("model_name")
        .agg(ranked_features_expr)
    )
    leaderboard = report["leaderboard"].join(top_features, "model_name", "left")
    top_features_expr = "coalesce(top, array()) AS top_features"
    leaderboard = leaderboard.selectExpr(
        "model_name", "auc", "accuracy", "place", top_features_expr
    )
    return report["validation_scores"].join(leaderboard, "model_name")


def score_new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the baseline, then run the scoring job on the saved model."""
    work_folder = scratch_folder(spark, "scoring")
    matrix = _prepare_model_matrix(spark, folder)
    hold_out = HoldOut.split(get_labelled_examples(matrix))
    model = hold_out.fit(MODEL_KINDS[BASELINE_KIND])
    scorer = Scorer(BASELINE_KIND, matrix.recipe, model, hold_out.training.default_odds)
    scorer.save(spark, f"{work_folder}/model")
    return score_applicants(
        spark, f"{work_folder}/model", folder, f"{work_folder}/scores"
    )


def applications_to_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from raw tables to a credit decision for each applicant."""
    return decide_applications(spark, folder, scratch_folder(spark, "decisions"))


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the core model and return its coefficients."""
    return CoreModel.fit(read_table(spark, folder, "application_train")).describe(spark)


def explain_linear_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Explain each new applicant's core model score with feature contributions ranked as reason codes."""
    train_df, test_df = read_datasets(spark, folder).values()
    reasons = rank_reasons(CoreModel.fit(train_df).explain(test_df))
    return reasons.select(
        APPLICANT_KEY, "feature", "contribution", PD, "base_pd", "reason_no"
    )


def global_risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the core model's features by mean absolute contribution across the portfolio."""
    applicants = read_table(spark, folder, "application_train")
    return rank_features(CoreModel.fit(applicants).explain(applicants))


def explain_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the primary model's exact Shapley values for the applicants being scored.

    Rows with ``scope`` 'applicant' hold each applicant's five largest contributions to the log-odds of
    default, the predicted probability and ``base_pd``, the probability when no feature is known. Rows with
    ``scope`` 'global' have no applicant key and rank all features by mean absolute contribution.
    """
    matrix = _prepare_model_matrix(spark, folder, "application_test")
    model = HoldOut.split(get_labelled_examples(matrix)).fit(MODEL_KINDS[PRIMARY_KIND])
    reasons, feature_ranking = explain_scores(model, matrix)
    explanations_by_scope = {
        "applicant": reasons.withColumnRenamed("reason_no", "place"),
        "global": feature_ranking.withColumnRenamed(
            "mean_abs_contribution", "contribution"
        ),
    }
    return union_with_tag(explanations_by_scope, "scope").select(
        "scope", APPLICANT_KEY, "feature", "contribution", "place", PD, "base_pd"
    )


def _prepare_model_matrix(
    spark: SparkSession, folder: str, *more_tables: str
) -> ModelMatrix:
    """Build the model matrix and materialize its training set, since every model scans it repeatedly."""
    tables = read_tables(
        spark, folder, ["application_train", *CREDIT_HISTORIES, *more_tables]
    )
    matrix = ModelMatrix.build(tables)
    return replace(
        matrix,
        datasets=matrix.datasets | {"train": materialize(matrix.datasets["train"])},
    )


def _train_and_evaluate(
    spark: SparkSession, folder: str, kind: str, count_trees: bool = False
) -> DataFrame:
    """Fit one model, write its reports, and return all predictions with the validation metrics."""
    hold_out = HoldOut.split(
        get_labelled_examples(_prepare_model_matrix(spark, folder))
    )
    model = hold_out.fit(MODEL_KINDS[kind])
    predictions = hold_out.predict(model)
    tagged_predictions = union_with_tag({kind: predictions}, "model_name")
    evaluated_df, _ = run_concurrently(
        spark,
        lambda: with_validation_metrics(predictions),
        lambda: write_model_reports(
            {kind: model}, tagged_predictions, scratch_folder(spark, kind)
        ),
    )
    return (
        evaluated_df.selectExpr("*", f"{len(model.trees)} AS n_rounds")
        if count_trees
        else evaluated_df
    )
