"""Resumable end-to-end pipeline that builds features, trains a model and produces a decision per applicant."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.matrix import ModelMatrix
from riskloom.features.recipe import ALL_HISTORIES
from riskloom.functions.columns import union_with_tag
from riskloom.functions.sql import to_aliased_columns
from riskloom.lending import APPLICANT_KEY, DATASET_TABLES, DEFAULT_SEED, LABEL
from riskloom.models.base import PD, Learner
from riskloom.models.kinds import BASELINE_KIND
from riskloom.models.scorer import Scorer
from riskloom.operators.sampling import VALIDATION_FRACTION, stratified_split
from riskloom.plans.feature_store import open_feature_store
from riskloom.plans.training import train_and_select
from riskloom.sources.stage import Stage
from riskloom.sources.tables import write_tables

STAGES = ("features", "model", "decisions")


def decide_applications(
    spark: SparkSession,
    input_folder: str,
    work_folder: str,
    models: Sequence[str] | Mapping[str, Learner] = (BASELINE_KIND,),
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run any incomplete stages and return the decision for each applicant.

    Each stage has its own folder in ``work_folder`` and reads only the saved outputs of upstream
    stages. A restart resumes at the first incomplete stage, so use a new folder for new data.
    The final stage writes the ``train`` and ``test`` tables and a ``report`` aggregated by decision.
    """
    feature_stage, model_stage, decision_stage = stages = [
        Stage(spark, f"{work_folder}/{name}") for name in STAGES
    ]
    _invalidate_downstream_stages(stages)
    if not decision_stage.is_complete():
        matrix = open_feature_store(
            spark, feature_stage.folder, input_folder, ALL_HISTORIES
        )
        if not model_stage.is_complete():
            train_and_select(
                spark,
                feature_stage.folder,
                model_stage.folder,
                models=models,
                validation_fraction=validation_fraction,
                seed=seed,
            )
        _run_decision_stage(
            decision_stage,
            Scorer.load(spark, model_stage.folder),
            matrix,
            validation_fraction,
            seed,
        )
    return union_with_tag(decision_stage.read(DATASET_TABLES), "dataset")


def _invalidate_downstream_stages(stages: Sequence[Stage]) -> None:
    """Mark all stages downstream of an incomplete stage as incomplete, because their input will change."""
    for upstream, downstream in zip(stages, stages[1:]):
        if downstream.is_complete() and not upstream.is_complete():
            downstream.begin()


def _run_decision_stage(
    stage: Stage,
    scorer: Scorer,
    matrix: ModelMatrix,
    validation_fraction: float,
    seed: int,
) -> None:
    splits = {
        "train": stratified_split(matrix.datasets["train"], validation_fraction, seed)
    }
    if "test" in matrix.datasets:
        test_df = matrix.datasets["test"]
        splits["test"] = test_df.selectExpr(
            "*", f"int(NULL) AS {LABEL}", "'test' AS split"
        )
    decisions = {
        dataset: scorer.decide(
            scorer.classifier.score(df).select(APPLICANT_KEY, LABEL, "split", PD)
        )
        for dataset, df in splits.items()
    }
    stage.begin()
    written_tables = write_tables(stage.spark, decisions, stage.folder)
    agg_exprs = {
        "n_test": "count_if(split = 'test')",
        "n_validation": "count_if(split = 'validation')",
        "validation_default_rate": f"avg(IF(split = 'validation', {LABEL}, NULL))",
    }
    report_df = (
        union_with_tag(written_tables, "dataset")
        .groupBy("decision")
        .agg(*to_aliased_columns(agg_exprs))
    )
    stage.finish(written_tables | {"report": stage.write("report", report_df)})
