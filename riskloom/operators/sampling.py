"""Deterministic, exact-size samples, splits and folds, plus class weights.

Each row gets a *sampling key*, a seeded 64-bit hash of its identifying columns, and the rows with
the lowest keys are selected. The threshold is an exact order statistic applied as a filter, so no
sort is needed and the result is independent of row order, partitioning and task retries.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions.columns import FLOAT_TYPES, get_columns_by_type
from riskloom.functions.sql import (
    flag,
    literal,
    to_aliased_columns,
    quoted,
    sum_of,
    with_expressions,
    with_expressions,
)
from riskloom.lending import (
    APPLICANT_KEY,
    BUREAU_LOAN_KEY,
    CLASSES,
    DEFAULT_SEED,
    DEFAULTED,
    LABEL,
)
from riskloom.operators.rollups import look_up
from riskloom.operators.statistics import K, order_statistics
from riskloom.sources.storage import materialize

VALIDATION_FRACTION = 0.2
N_FOLDS = 5

COPIES_PER_TASK = 100_000
MAX_DRAWS = 3
# Oversampling margin, in standard deviations of the number of sampling keys below a threshold.
MARGIN = 8


def sample_size(count: int, fraction: float) -> int:
    """Return ``fraction * count`` using exact arithmetic, rounding half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return round(Fraction(str(fraction)) * count)


def stratified_split(
    df: DataFrame,
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: 'validation' for exactly the given fraction of each class, else 'train'."""
    bucket_expr = _stratified_bucket_expr(
        df, f"split {seed}", lambda count: [sample_size(count, validation_fraction)]
    )
    return with_expressions(
        df, {"split": f"IF({bucket_expr} = 0, 'validation', 'train')"}
    )


def split_summary(split: DataFrame) -> DataFrame:
    """Return the row count and default rate of the training and validation sets."""
    agg_exprs = {"n_applicants": "count(*)", "default_share": f"avg({LABEL})"}
    return split.groupBy("split").agg(*to_aliased_columns(agg_exprs))


def stratified_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    bucket_expr = _stratified_bucket_expr(
        df,
        f"folds {seed}",
        lambda count: [count * n // n_folds for n in range(1, n_folds)],
    )
    return with_expressions(df, {"fold": f"1 + {bucket_expr}"})


def sample_applicants(
    applicants: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly the given fraction of applicants."""
    bucket_exprs = _bucket_exprs_by_stratum(
        applicants,
        f"sample {seed}",
        {"all": "true"},
        lambda n: [sample_size(n, fraction)],
    )
    return applicants.where(f"{bucket_exprs['all']} = 0")


def sample_rows(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly the given fraction of a table with no primary key, without replacement.

    Each duplicate row gets its own sampling key. Keys are uniformly distributed, so only the rows
    below the expected threshold plus a safety margin are materialized to find the exact threshold.
    """
    n_rows = df.count()
    size = sample_size(n_rows, fraction)
    if size in (0, n_rows):
        return df if size else df.where("false")
    columns = [quoted(name) for name in df.columns]
    # The hash function skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        [*columns, *(f"{column} IS NULL" for column in columns), "_copy"]
    )
    candidate_fraction = min((size + MARGIN * (math.sqrt(size) + MARGIN)) / n_rows, 1)
    max_key = int(Fraction(candidate_fraction) * (2**64 - 1)) - 2**63
    for key_expr in _sampling_key_exprs(f"sample {seed}", hash_inputs):
        keyed_df = _number_duplicates(df).selectExpr(*columns, f"{key_expr} AS _ticket")
        candidates_df = materialize(keyed_df.where(f"_ticket <= {literal(max_key)}"))
        stats = order_statistics(
            candidates_df, {"all": "_ticket"}, lambda n: _boundary_ranks([size], n)
        )["all"]
        if stats.count > size and stats.at[size - 1] < stats.at[size]:
            return candidates_df.where(f"_ticket < {literal(stats.at[size])}").drop(
                "_ticket"
            )
    raise RuntimeError("the table changed while it was being sampled")


def filter_histories_by_applicants(
    applicants: DataFrame, histories: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter each history table to the given applicants, preserving duplicate rows.

    Monthly bureau reports have no applicant key, so they are filtered by the retained bureau loans.
    Tables with neither key are returned unfiltered. Adaptive query execution splits skewed partitions.
    """
    applicant_ids_df = applicants.select(APPLICANT_KEY)
    filtered_tables = {
        name: df.join(applicant_ids_df, APPLICANT_KEY, "left_semi")
        for name, df in histories.items()
        if APPLICANT_KEY in df.columns
    }
    if "bureau_balance" in histories and "bureau" in filtered_tables:
        loan_ids_df = filtered_tables["bureau"].select(BUREAU_LOAN_KEY).distinct()
        filtered_tables["bureau_balance"] = look_up(
            histories["bureau_balance"], loan_ids_df, BUREAU_LOAN_KEY, "left_semi"
        )
    return {
        name: filtered_tables.get(name, df).selectExpr(*map(quoted, df.columns))
        for name, df in histories.items()
    }


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the repaid and defaulted row counts."""
    (counts,) = df.selectExpr(
        *(f"count_if({LABEL} = {label})" for label in CLASSES)
    ).collect()
    return tuple(counts)


def class_weights(
    n_repaid: int, n_defaulted: int, scheme: str = "balanced"
) -> tuple[float, float]:
    """Return the repaid and defaulted row weights that give both classes the same total weight.

    With 'balanced', the weights sum to the row count. With 'positive', repaid rows have weight 1.
    """
    if scheme == "balanced":
        weight_per_class = (n_repaid + n_defaulted) / 2
        return weight_per_class / max(n_repaid, 1), weight_per_class / max(
            n_defaulted, 1
        )
    if scheme == "positive":
        return 1.0, n_repaid / max(n_defaulted, 1)
    raise ValueError(f"unknown weighting scheme: {scheme!r}")


def class_weight_expr(weights: tuple[float, float]) -> str:
    """Build a SQL expression for each row's class weight."""
    repaid_weight, defaulted_weight = map(literal, weights)
    return f"IF({LABEL} = {DEFAULTED}, {defaulted_weight}, {repaid_weight})"


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``_copy`` column that numbers each set of duplicate rows from 1.

    Duplicates are counted and then exploded instead of being numbered with a window function.
    Heavily duplicated rows are exploded in chunks that are distributed across tasks to avoid skew.
    """
    columns = [quoted(name) for name in df.columns]
    # groupBy normalizes -0.0 to 0.0, so also group by a negative-zero flag and restore the sign afterwards.
    sign_columns = {
        name: f"_negative_zero_{index}"
        for index, name in enumerate(get_columns_by_type(df, FLOAT_TYPES))
    }
    sign_exprs = {
        sign: f"{quoted(name)} = 0 AND string({quoted(name)}) = '-0.0'"
        for name, sign in sign_columns.items()
    }
    counts_df = df.groupBy(*columns, *to_aliased_columns(sign_exprs)).agg(
        *to_aliased_columns({"_copies": "count(*)"})
    )
    restore_exprs = {
        name: f"IF({sign}, -{quoted(name)}, {quoted(name)})"
        for name, sign in sign_columns.items()
    }
    counts_df = with_expressions(counts_df, restore_exprs)
    is_skewed = f"_copies > {COPIES_PER_TASK}"
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    non_skewed_df = counts_df.where(f"NOT {is_skewed}").selectExpr("*", "1L AS _first")
    skewed_df = (
        counts_df.where(is_skewed)
        .selectExpr(
            "*", f"explode(sequence(1L, _copies, {COPIES_PER_TASK}L)) AS _first"
        )
        .repartition(n_partitions, "_first")
    )
    chunk_end = f"least(_first + {COPIES_PER_TASK - 1}, _copies)"
    return non_skewed_df.union(skewed_df).selectExpr(
        *columns, f"explode(sequence(_first, {chunk_end})) AS _copy"
    )


def _sampling_key_exprs(seed: str, hash_inputs: str) -> list[str]:
    """Build one sampling key expression per attempt. Later ones are used if keys tie at a threshold."""
    return [
        f"xxhash64({literal(seed)}, {attempt}, {hash_inputs})"
        for attempt in range(MAX_DRAWS)
    ]


def _boundary_ranks(cutoffs: list[int], count: int) -> list[int]:
    """Return the in-bounds ranks on either side of each cutoff."""
    return [
        rank for cutoff in cutoffs for rank in (cutoff - 1, cutoff) if 0 <= rank < count
    ]


def _stratified_bucket_expr(
    df: DataFrame, seed: str, get_cutoffs: Callable[[int], list[int]]
) -> str:
    strata = {label: f"{LABEL} = {label}" for label in CLASSES}
    bucket_exprs = _bucket_exprs_by_stratum(df, seed, strata, get_cutoffs)
    return f"CASE {' '.join(f'WHEN {strata[label]} THEN {bucket_exprs[label]}' for label in strata)} END"


def _bucket_exprs_by_stratum(
    applicants: DataFrame,
    seed: str,
    strata: Mapping[K, str],
    get_cutoffs: Callable[[int], list[int]],
) -> dict[K, str]:
    """Build a SQL expression per stratum that assigns each applicant a zero-based bucket index.

    Applicants are ranked by sampling key, and a new bucket starts at each rank in ``get_cutoffs(count)``.
    """
    for key_expr in _sampling_key_exprs(seed, APPLICANT_KEY):
        key_exprs = {
            stratum: f"IF({predicate}, {key_expr}, NULL)"
            for stratum, predicate in strata.items()
        }
        stats_by_stratum = order_statistics(
            applicants,
            key_exprs,
            lambda count: _boundary_ranks(get_cutoffs(count), count),
        )
        bucket_exprs, has_ties = {}, False
        for stratum, stats in stats_by_stratum.items():
            cutoffs = [
                cutoff for cutoff in get_cutoffs(stats.count) if cutoff < stats.count
            ]
            has_ties |= any(
                stats.at[cutoff] == stats.at.get(cutoff - 1) for cutoff in cutoffs
            )
            bucket_exprs[stratum] = sum_of(
                [
                    flag(f"{key_expr} >= {literal(stats.at[cutoff])}")
                    for cutoff in cutoffs
                ]
            )
        if not has_ties:
            return bucket_exprs
    raise ValueError(f"rows are not unique in {APPLICANT_KEY}")
