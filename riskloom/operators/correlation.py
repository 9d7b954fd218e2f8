"""Pearson correlations among columns and with the label."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import build_numeric_expressions, unpivot_non_null
from riskloom.functions.sql import to_aliased_columns, pearson, quoted
from riskloom.lending import LABEL
from riskloom.operators.statistics import coalesce_for_sketching, series_statistics
from riskloom.sources.tables import create_local_dataframe

# Round absolute correlations to this many decimals so that summation order cannot change a ranking.
RANKING_DECIMALS = 12

# Statistics of one column over the rows where another is non-null, and the aggregate that merges each.
_MASKED_SUMS = {
    "n": "sum",
    "total": "sum",
    "square": "sum",
    "product": "sum",
    "low": "min",
    "high": "max",
}


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered pair of columns over the rows where both are non-null.

    A first scan computes the means, since centring avoids catastrophic cancellation. Each task then
    multiplies its centred values by their non-null masks, and Spark sums the results. Min and max detect
    columns that are constant on a pair's rows, because rounding error can leave a non-zero variance.
    """
    series = build_numeric_expressions(df, columns)
    size = len(columns)
    means = series_statistics(df, series, mean="avg({})")
    centre = np.array([[stats.mean or 0.0] for stats in means.values()])

    def compute_masked_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = ~np.isnan(values)
            centred = np.where(not_null, values - centre, 0)
            mask = not_null.astype(float)
            matrices = [
                mask @ mask.T,
                mask @ centred.T,
                mask @ (centred**2).T,
                centred @ centred.T,
            ]
            for ufunc, initial in ((np.fmin, np.inf), (np.fmax, -np.inf)):
                matrices.append(
                    [
                        ufunc.reduce(values[:, rows], axis=1, initial=initial)
                        for rows in not_null
                    ]
                )
            yield pa.record_batch(
                [np.arange(size**2), *map(np.ravel, matrices)], ["cell", *_MASKED_SUMS]
            )

    merged_df = (
        df.selectExpr(
            *(f"{expr} AS value_{index}" for index, expr in enumerate(series.values()))
        )
        .mapInArrow(
            compute_masked_sums,
            ", ".join(["cell bigint", *(f"{name} double" for name in _MASKED_SUMS)]),
        )
        .groupBy("cell")
        .agg(
            *to_aliased_columns(
                {name: f"{agg_func}({name})" for name, agg_func in _MASKED_SUMS.items()}
            )
        )
    )
    matrices = np.zeros((len(_MASKED_SUMS), size**2))
    for cell, *stats in merged_df.collect():
        matrices[:, cell] = stats
    n_rows, totals, squares, products, mins, maxs = matrices.reshape(-1, size, size)
    with np.errstate(divide="ignore", invalid="ignore"):
        norms = np.sqrt(np.where(mins < maxs, squares - totals**2 / n_rows, np.nan))
        correlations = (products - totals * totals.T / n_rows) / (norms * norms.T)
    return create_local_dataframe(
        df.sparkSession,
        (
            (
                column_a,
                column_b,
                int(n_rows[a, b]),
                _clip_correlation(correlations[a, b], a == b),
            )
            for a, column_a in enumerate(columns)
            for b, column_b in enumerate(columns)
        ),
        "column_a string, column_b string, n_rows bigint, correlation double",
    )


def dense_correlations(df: DataFrame, centres: Mapping[str, float]) -> np.ndarray:
    """Compute the correlation matrix of many columns in a single scan, with NaN for constant columns.

    ``centres`` maps each column to a typical value such as its median, used to impute missing values
    and subtracted to avoid catastrophic cancellation. A hundred columns have too many pairs for
    SQL aggregates, so each task computes a Gram matrix from Arrow batches and Spark sums the results.
    """
    size = len(centres) + 1
    centre = np.array([*centres.values(), 0.0])[:, None]

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            values = np.where(np.isfinite(values), values - centre, 0)
            total += values @ values.T
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    value_exprs = (
        f"double({quoted(name)}) AS value_{index}" for index, name in enumerate(centres)
    )
    sums = (
        coalesce_for_sketching(df.selectExpr(*value_exprs, "1D AS one"))
        .mapInArrow(compute_partial_gram, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
        .toArrow()
    )
    gram = np.zeros((size, size))
    gram.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        comoments = (
            gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / gram[-1, -1]
        )
        norms = np.sqrt(comoments.diagonal())
        return np.clip(comoments / np.outer(norms, norms), -1, 1)


def correlations_with_label(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, float]:
    """Return each numeric feature's signed correlation with the label, by descending absolute value.

    Features with an undefined correlation are omitted, and ties are broken by name.
    """
    series = build_numeric_expressions(df, columns)
    names = list(series)
    corr_df = (
        unpivot_non_null(df, series.values(), LABEL)
        .groupBy("slot")
        .agg(F.expr(pearson("value", LABEL)))
    )
    corrs = {
        names[slot]: _clip_correlation(r)
        for slot, r in corr_df.collect()
        if _clip_correlation(r) is not None
    }
    sorted_names = sorted(
        corrs, key=lambda name: (-round(abs(corrs[name]), RANKING_DECIMALS), name)
    )
    return {name: corrs[name] for name in sorted_names}


def rank_by_label_correlation(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rank numeric features by absolute correlation with the label, flagging the top and bottom ten."""
    ranked = correlations_with_label(df, columns)
    rows = [
        (name, correlation, rank, rank <= 10, rank > len(ranked) - 10)
        for rank, (name, correlation) in enumerate(ranked.items(), 1)
    ]
    undefined = [
        name for name in build_numeric_expressions(df, columns) if name not in ranked
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows + [(name, None, None, False, False) for name in undefined],
        "feature string, correlation double, place int, in_top_ten boolean, in_bottom_ten boolean",
    )


def _clip_correlation(
    correlation: float | None, is_diagonal: bool = False
) -> float | None:
    """Clip a correlation to [-1, 1] to correct for rounding error, or return None if it is undefined."""
    if correlation is None or np.isnan(correlation):
        return None
    return 1.0 if is_diagonal else min(max(correlation, -1.0), 1.0)
