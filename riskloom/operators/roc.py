"""ROC curves and AUC, measuring how well scores rank defaulted loans above repaid ones.

The operators take a DataFrame with ``score``, the label and any non-null group columns. Rows are first
aggregated by score and then range-partitioned into slices, so no group is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    finite_or_null,
    literal,
    literal_array,
    to_aliased_columns,
)
from riskloom.lending import CLASSES, DEFAULTED, LABEL, REPAID
from riskloom.operators.ordering import SLICE, running_totals, slice_by_range
from riskloom.operators.statistics import coalesce_for_sketching
from riskloom.sources.storage import materialize

CLASS_COUNTS = {
    "n_defaulted": f"count_if({LABEL} = {DEFAULTED})",
    "n_repaid": f"count_if({LABEL} = {REPAID})",
}
_CLASS_TOTALS = {name: f"sum({name})" for name in CLASS_COUNTS}


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep only rows with a finite score and a valid label."""
    return scores.where(
        f"{finite_or_null('score')} IS NOT NULL AND {LABEL} IN {CLASSES}"
    )


def exact_auc(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and exact AUC (the fraction of concordant pairs) per group.

    Tied pairs count as 0.5. The AUC is null unless both classes are present.
    """
    counts_df = score_counts(scores, groups).selectExpr(
        "*", "0.5D * n_defaulted * n_repaid AS wins"
    )
    return auc_from_slices(
        _merge_score_ranges(counts_df, [*groups, SLICE], "score"), groups
    )


def auc_from_slices(slice_stats_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the :func:`exact_auc` result from per-slice class counts and concordant pairs (``wins``)."""
    return _merge_score_ranges(slice_stats_df, groups, SLICE).selectExpr(
        *groups,
        *CLASS_COUNTS,
        "try_divide(wins, double(n_defaulted) * n_repaid) AS auc",
    )


def sketched_auc(
    scores: DataFrame, groups: Sequence[str] = (), error: float = 0.0009
) -> DataFrame:
    """Estimate the AUC in a single scan, with error bounds that hold for any distribution.

    Each class is approximated by evenly spaced quantiles. This shifts its CDF by at most half the
    quantile spacing plus the sketch's rank error, and the AUC by at most the sum of these terms
    over both classes. Each of the four terms is kept within a quarter of ``error``.
    """
    n_points = int(2 / error) + 1
    accuracy = int(8 / error) + 1
    midpoints = literal_array((i + 0.5) / n_points for i in range(n_points))
    quantiles_df = (
        coalesce_for_sketching(filter_labelled_scores(scores))
        .groupBy(*groups, LABEL)
        .agg(
            *to_aliased_columns(
                {
                    "n": "count(*)",
                    "points": f"percentile_approx(score, {midpoints}, {accuracy})",
                }
            )
        )
        .selectExpr(*groups, LABEL, "n", "explode(points) AS score")
    )
    score_window = Window.partitionBy(*groups).orderBy("score")
    repaid_count = F.expr(CLASS_COUNTS["n_repaid"])
    concordant_pairs = (
        repaid_count.over(score_window)
        - repaid_count.over(score_window.rangeBetween(0, 0)) / 2
    )
    agg_exprs = {
        "n_defaulted": f"max(IF({LABEL} = {DEFAULTED}, n, 0))",
        "n_repaid": f"max(IF({LABEL} = {REPAID}, n, 0))",
        "area": f"avg(IF({LABEL} = {DEFAULTED}, beaten, NULL)) / {n_points}",
    }
    estimate_exprs = {
        "approx_auc": "area",
        "auc_low": f"greatest(area - {literal(error)}, 0D)",
        "auc_high": f"least(area + {literal(error)}, 1D)",
    }
    has_both_classes = "n_defaulted > 0 AND n_repaid > 0"
    return (
        quantiles_df.withColumn("beaten", concordant_pairs)
        .groupBy(*groups)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            *groups,
            *CLASS_COUNTS,
            *(
                f"IF({has_both_classes}, {expr}, NULL) AS {name}"
                for name, expr in estimate_exprs.items()
            ),
        )
    )


def with_auc_spread(auc_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add each group's mean ``auc`` and twice its population standard deviation. Assumes small groups."""
    group_window = Window.partitionBy(*groups)
    return auc_df.withColumns(
        {
            "mean_auc": F.avg("auc").over(group_window),
            "auc_spread": 2 * F.stddev_pop("auc").over(group_window),
        }
    )


def curve_points(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve of each group that has both classes, with the origin as point 0."""
    return simplify_roc_curve(threshold_rates(scores, groups), groups)


def threshold_rates(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return the slice ID, ``fpr``, ``tpr`` and ``on_curve`` per distinct score in groups with both classes.

    ``on_curve`` is false for an intermediate threshold if the next one adds the same class counts,
    because the point is then collinear with its neighbours.
    """
    keys = [*groups, SLICE]
    steps_df = materialize(score_counts(scores, groups)).withColumns(
        {SLICE: -F.col(SLICE), "step": F.struct(*CLASS_COUNTS)}
    )
    slice_window = Window.partitionBy(*keys).orderBy(F.desc("score"))
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_rate(column: str):
        return (F.col(f"above_{column}") + F.sum(column).over(running_window)) / F.col(
            f"all_{column}"
        )

    return (
        steps_df.join(_cross_slice_statistics(steps_df, groups), keys)
        .withColumns(
            {
                "fpr": compute_rate("n_repaid"),
                "tpr": compute_rate("n_defaulted"),
                "next_step": F.coalesce(
                    F.lead("step").over(slice_window), "step_after_slice"
                ),
            }
        )
        .selectExpr(
            *keys,
            "score",
            "fpr",
            "tpr",
            "score = top_score OR NOT step <=> next_step AS on_curve",
        )
    )


def simplify_roc_curve(rates_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Keep the ``on_curve`` points from :func:`threshold_rates`, number them and prepend the origin."""
    points_df = rates_df.where("on_curve")
    order_by = [F.desc("score")]
    point = "struct(point_no, score AS threshold, fpr, tpr)"
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    return running_totals(
        points_df, groups, order_by, {"point_no": F.lit(1)}
    ).selectExpr(
        *groups, f"inline(IF(point_no = 1, array({origin}, {point}), array({point})))"
    )


def score_counts(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return class counts per group and distinct score, with the score's slice ID."""
    counts_df = (
        filter_labelled_scores(scores)
        .groupBy(*groups, "score")
        .agg(*to_aliased_columns(CLASS_COUNTS))
    )
    return slice_by_range(counts_df, groups, [F.col("score")])


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge ordered score ranges, counting defaulted rows as concordant with repaid rows in lower ranges."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = "sum(wins + double(n_defaulted) * coalesce(repaid_below, 0))"
    return (
        ranges_df.withColumn("repaid_below", F.sum("n_repaid").over(preceding_window))
        .groupBy(*keys)
        .agg(*to_aliased_columns({**_CLASS_TOTALS, "wins": concordant_pairs}))
    )


def _cross_slice_statistics(steps_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each slice's offsets, the next slice's first step, and the group's top score and class totals."""
    group_window = Window.partitionBy(*groups)
    ordered_window = group_window.orderBy(SLICE)
    first_exprs = {"first_score": "max(score)"} | {
        f"first_{c}": f"max_by({c}, score)" for c in CLASS_COUNTS
    }
    first_step = F.struct(*(F.col(f"first_{c}").alias(c) for c in CLASS_COUNTS))
    return (
        steps_df.groupBy(*groups, SLICE)
        .agg(*to_aliased_columns(_CLASS_TOTALS | first_exprs))
        .select(
            *groups,
            SLICE,
            F.max("first_score").over(group_window).alias("top_score"),
            F.lead(first_step).over(ordered_window).alias("step_after_slice"),
            *(F.sum(c).over(group_window).alias(f"all_{c}") for c in CLASS_COUNTS),
            *(
                (F.sum(c).over(ordered_window) - F.col(c)).alias(f"above_{c}")
                for c in CLASS_COUNTS
            ),
        )
        .where("all_n_defaulted > 0 AND all_n_repaid > 0")
    )
