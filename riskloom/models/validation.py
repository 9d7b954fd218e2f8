"""Evaluate models with holdout validation and cross-validation."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.features.matrix import ModelMatrix
from riskloom.functions.columns import union_all
from riskloom.functions.credit import predicts_default
from riskloom.functions.sql import to_select_exprs, literal, literal_array
from riskloom.lending import APPLICANT_KEY, DEFAULT_SEED, LABEL
from riskloom.models.base import PD, Classifier, Examples, Learner
from riskloom.operators.classification import confusion
from riskloom.operators.roc import exact_auc, with_auc_spread
from riskloom.operators.sampling import (
    N_FOLDS,
    VALIDATION_FRACTION,
    stratified_folds,
    stratified_split,
)
from riskloom.sources.storage import materialize


def get_labelled_examples(matrix: ModelMatrix) -> Examples:
    """Return the labelled rows of a model matrix."""
    return Examples(
        matrix.datasets["train"], matrix.features, matrix.recipe.cleaning.categorical
    )


@dataclass(frozen=True)
class HoldOut:
    """A fixed train/validation split, so all models are trained and evaluated on the same rows."""

    examples: Examples

    @classmethod
    def split(
        cls,
        examples: Examples,
        fraction: float = VALIDATION_FRACTION,
        seed: int = DEFAULT_SEED,
    ) -> "HoldOut":
        """Create a stratified split that holds out ``fraction`` of each class for validation."""
        return cls(
            replace(examples, rows=stratified_split(examples.rows, fraction, seed))
        )

    @property
    def training(self) -> Examples:
        """The training split."""
        return self.examples.shared(_get_train_split)

    @cached_property
    def validation(self) -> Examples:
        """The validation split."""
        return self.examples.where("split = 'validation'")

    def fit(self, learner: Learner) -> Classifier:
        """Fit a model on the training split, passing the validation split to the learner."""
        return learner.fit(self.training, self.validation)

    def predict(self, model: Classifier) -> DataFrame:
        """Score all examples and materialize their id, label, split and probability of default."""
        return materialize(
            model.score(self.examples.rows).select(APPLICANT_KEY, LABEL, "split", PD)
        )


def _get_train_split(examples: Examples) -> Examples:
    return examples.where("split = 'train'")


def validation_scores(predictions: DataFrame) -> DataFrame:
    """Return the validation predictions in the schema expected by the evaluation operators."""
    return predictions.where("split = 'validation'").withColumnRenamed(PD, "score")


def with_validation_metrics(predictions: DataFrame) -> DataFrame:
    """Add the predicted class, plus the validation AUC and accuracy as constant columns."""
    scores_df = validation_scores(predictions)
    (auc_row,), (confusion_row,) = run_concurrently(
        predictions.sparkSession,
        lambda: exact_auc(scores_df).collect(),
        confusion(scores_df).collect,
    )
    new_columns = {
        "predicted": f"int({predicts_default(PD)})",
        "auc": f"double({literal(auc_row.auc)})",
        "accuracy": f"double({literal(confusion_row.accuracy)})",
    }
    return predictions.selectExpr("*", *to_select_exprs(new_columns))


def cross_validate(
    examples: Examples,
    learner: Learner,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return out-of-fold predictions with the per-fold AUCs and their mean and spread.

    Learners with early stopping also take their validation rows from the training folds, so a row's
    label never leaks into the model that scores it.
    """
    spark = examples.rows.sparkSession
    cv_examples = replace(examples, rows=stratified_folds(examples.rows, n_folds, seed))
    folds = range(1, n_folds + 1)

    def predict_fold(fold: int) -> DataFrame:
        model = learner.fit(cv_examples.where(f"fold != {fold}"))
        return model.score(cv_examples.rows.where(f"fold = {fold}")).select(
            APPLICANT_KEY, LABEL, "fold", PD
        )

    predictions = materialize(
        union_all(map_concurrently(spark, predict_fold, folds).values())
    )
    auc_rows = with_auc_spread(
        exact_auc(predictions.withColumnRenamed(PD, "score"), ["fold"])
    ).collect()
    auc_by_fold = {row.fold: row.auc for row in auc_rows}
    new_columns = {
        "fold_auc": f"double({literal_array(map(auc_by_fold.get, folds))}[fold - 1])",
        "mean_auc": f"double({literal(auc_rows[0].mean_auc)})",
        "auc_spread": f"double({literal(auc_rows[0].auc_spread)})",
    }
    return predictions.selectExpr("*", *to_select_exprs(new_columns))
