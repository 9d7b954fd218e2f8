"""Recalibration job: calibrate logged scores on earlier outcomes and validate on later ones."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import finite_or_null, to_aliased_columns
from riskloom.lending import CLASSES, LABEL
from riskloom.operators.calibration import Calibration
from riskloom.sources.tables import read_table, write_table

CUT_OFF = datetime(2025, 7, 1, tzinfo=UTC)


def recalibrate(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Assign a probability and a decision to each deduplicated finite score, and return the saved table.

    The calibration is fitted only on outcomes scored before the cut-off (``period`` 'fit'). A
    timezone-naive cut-off is treated as UTC. Writes the ``calibration`` for new scores, the ``scores``,
    and a ``check_report`` with the holdout period's mean score, mean probability and default rate per
    model and decision.
    """
    is_before_cut_off = F.col("scored_at").cast("timestamp") < cut_off.replace(
        tzinfo=cut_off.tzinfo or UTC
    )
    scores_df = (
        read_table(spark, input_folder, "score_log")
        .where(f"{finite_or_null('score')} IS NOT NULL")
        .withColumn("period", F.when(is_before_cut_off, "fit").otherwise("check"))
        .select("score_id", "model_name", "period", "score", LABEL)
        .distinct()
    )
    calibration = Calibration.fit(scores_df.where("period = 'fit'"))
    calibration.save(output_folder)
    calibrated_df = calibration.apply(scores_df).select(
        *scores_df.columns, "pd", "decision"
    )
    saved_df = write_table(calibrated_df, output_folder, "scores")
    agg_exprs = {
        "n_scores": "count(*)",
        "mean_score": "avg(score)",
        "mean_pd": "avg(pd)",
        "default_rate": f"avg({LABEL}) FILTER (WHERE {LABEL} IN {CLASSES})",
    }
    report_df = (
        saved_df.where("period = 'check'")
        .groupBy("model_name", "decision")
        .agg(*to_aliased_columns(agg_exprs))
    )
    write_table(report_df, output_folder, "check_report")
    return saved_df
