"""Calibrate scores to probabilities of default with isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so each slice of
a model's distinct scores is pooled independently, and the few resulting steps are then merged across
adjacent slices. Rates are compared as exact fractions.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.credit import decision
from riskloom.functions.sql import finite_or_null, to_aliased_columns
from riskloom.operators.ordering import SLICE, slice_by_cuts_column
from riskloom.operators.roc import score_counts
from riskloom.session import ship_package
from riskloom.sources.storage import materialize
from riskloom.sources.tables import read_table, write_table

SLICES_PER_MERGE = 256
_STEPS = (
    f"model_name string, {SLICE} int, score double, n_defaulted bigint, n_repaid bigint"
)


@dataclass(frozen=True)
class Calibration:
    """A step function per model. ``steps`` holds each step's minimum ``score`` and class counts."""

    steps: DataFrame

    @classmethod
    def fit(cls, scores: DataFrame) -> "Calibration":
        """Fit default rates to the observed outcomes as a non-decreasing function of the score."""
        spark = scores.sparkSession
        ship_package(spark)
        steps = score_counts(scores, ["model_name"])
        n_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
        while True:
            steps = steps.groupBy("model_name", SLICE).applyInArrow(
                _pool_adjacent_violators, _STEPS
            )
            if n_slices <= 1:
                return cls(materialize(steps.drop(SLICE)))
            steps = steps.withColumn(
                SLICE, F.expr(f"int({SLICE} DIV {SLICES_PER_MERGE})")
            )
            n_slices /= SLICES_PER_MERGE

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add ``pd``, the default rate of the step containing each score, and the resulting ``decision``.

        Scores below the first step use its rate. Both columns are null for missing or non-finite scores
        and for models with no steps.
        """
        steps_expr = "sort_array(collect_list(struct(score, n_defaulted / (n_defaulted + n_repaid) AS pd)))"
        lookup_df = self.steps.groupBy("model_name").agg(
            *to_aliased_columns({"steps": steps_expr})
        )
        lookup_df = lookup_df.selectExpr(
            "model_name", "steps.score AS _starts", "steps.pd AS _rates"
        )
        lookup_df = materialize(lookup_df)
        max_steps = lookup_df.agg(F.max(F.size("_starts"))).first()[0] or 0
        binned_df = slice_by_cuts_column(
            scores.join(lookup_df, "model_name", "left"), "score", "_starts", max_steps
        )
        rate_expr = f"IF({finite_or_null('score')} IS NULL, NULL, _rates[greatest({SLICE} - 1, 0)])"
        calibrated_df = binned_df.withColumn("pd", F.expr(rate_expr)).drop(
            "_starts", "_rates", SLICE
        )
        return calibrated_df.withColumn(
            "decision", F.expr(f"IF(pd IS NULL, NULL, {decision('pd')})")
        )

    def save(self, folder: str) -> None:
        """Save the calibration steps to ``folder``."""
        write_table(self.steps, folder, "calibration")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Calibration":
        """Load a calibration written by :meth:`save`."""
        return cls(read_table(spark, folder, "calibration"))


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until their default rates are strictly increasing."""
    steps, pooled = steps.sort_by("score"), []
    for start_index, counts in enumerate(
        zip(steps["n_defaulted"].to_pylist(), steps["n_repaid"].to_pylist())
    ):
        defaulted, repaid = counts
        while pooled and pooled[-1][1] * repaid >= defaulted * pooled[-1][2]:
            start_index, prev_defaulted, prev_repaid = pooled.pop()
            defaulted = defaulted + prev_defaulted
            repaid = repaid + prev_repaid
        pooled.append((start_index, defaulted, repaid))
    start_indices, defaulted, repaid = map(pa.array, zip(*pooled))
    merged_steps = steps.select(["model_name", SLICE, "score"]).take(start_indices)
    return merged_steps.append_column("n_defaulted", defaulted).append_column(
        "n_repaid", repaid
    )
