"""Data profiling: table shape, missing values, column roles and summary statistics.

The number of Spark jobs never depends on the number of columns.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, NumericType, StringType

from riskloom.concurrency import map_concurrently
from riskloom.functions.columns import (
    FLOAT_TYPES,
    get_columns_by_type,
    get_feature_columns,
    finite_only,
    build_numeric_expressions,
    unpivot_non_null,
    slot_to_name,
    union_with_tag,
    union_all,
)
from riskloom.functions.sql import quoted
from riskloom.operators.statistics import (
    QUARTILES,
    quantile_order_statistics,
    sketch_quantiles,
    stacked_statistics,
)
from riskloom.sources.tables import create_local_dataframe

# A column whose type is ambiguous is categorical when it has fewer distinct values than this.
CATEGORICAL_BELOW = 20


def apply_per_table(
    tables: Mapping[str, DataFrame],
    operator: Callable[[DataFrame], DataFrame],
    tag_column: str = "table_name",
) -> DataFrame:
    """Apply an operator to several tables concurrently and union the results, tagged by table name."""
    spark = next(iter(tables.values())).sparkSession
    return union_with_tag(
        map_concurrently(spark, lambda name: operator(tables[name]), tables), tag_column
    )


def percent(part: float, total: float) -> float | None:
    """Return ``part`` as a percentage of ``total``, or None if ``total`` is zero."""
    return 100 * part / total if total else None


@dataclass(frozen=True)
class Gaps:
    """Per-column counts of missing (null, NaN or infinite) values."""

    frame: DataFrame
    n_rows: int
    missing: dict[str, int]

    @classmethod
    def measure(cls, frame: DataFrame) -> "Gaps":
        """Count the missing values of all columns in one scan."""
        count_exprs = (f"count({quoted(name)})" for name in frame.columns)
        ((n_rows, *valid_counts),) = (
            finite_only(frame).selectExpr("count(*)", *count_exprs).collect()
        )
        return cls(
            frame,
            n_rows,
            {name: n_rows - n for name, n in zip(frame.columns, valid_counts)},
        )

    @property
    def missing_cells(self) -> int:
        """The total number of missing values in the table."""
        return sum(self.missing.values())

    @property
    def missing_pct(self) -> float | None:
        """The percentage of all cells that are missing."""
        return percent(self.missing_cells, self.n_rows * len(self.missing))

    def share(self, column: str) -> float | None:
        """Return the fraction of a column's values that are missing."""
        return self.missing[column] / self.n_rows if self.n_rows else None

    def overview(self) -> DataFrame:
        """Return one row with the table's shape, column counts by type and missing value totals."""
        data_types = (IntegralType, FLOAT_TYPES, StringType)
        type_counts = [
            len(get_columns_by_type(self.frame, data_type)) for data_type in data_types
        ]
        return create_local_dataframe(
            self.frame.sparkSession,
            [
                (
                    self.n_rows,
                    len(self.missing),
                    *type_counts,
                    self.missing_cells,
                    self.missing_pct,
                )
            ],
            "n_rows bigint, n_columns int, n_integer int, n_floating int, n_string int,"
            " missing_cells bigint, missing_pct double",
        )

    def worst_columns(self, top: int | None = 20) -> DataFrame:
        """Return the ``top`` columns with missing values, by descending missing count."""
        incomplete_columns = sorted(
            (-n, name) for name, n in self.missing.items() if n
        )[:top]
        return create_local_dataframe(
            self.frame.sparkSession,
            (
                (
                    name,
                    rank,
                    self.missing[name],
                    percent(self.missing[name], self.n_rows),
                )
                for rank, (_, name) in enumerate(incomplete_columns, 1)
            ),
            "column_name string, place int, missing_count bigint, missing_pct double",
        )


class NumericSummary(NamedTuple):
    """Count, mean, sample standard deviation, range and exact quartiles of a column."""

    n_values: int
    mean_value: float | None
    std_value: float | None
    min_value: float | None
    q1: float | None
    q2: float | None
    q3: float | None
    max_value: float | None


def summarize_numeric(frame: DataFrame) -> dict[str, NumericSummary]:
    """Compute summary statistics over the finite values of every numeric feature."""
    probabilities = (0, *QUARTILES, 1)
    order_stats = quantile_order_statistics(
        frame, build_numeric_expressions(frame), probabilities, with_moments=True
    )
    return {
        name: NumericSummary(
            stats.count, stats.mean, stats.std, *map(stats.quantile, probabilities)
        )
        for name, stats in order_stats.items()
    }


def summary_table(
    spark: SparkSession, summaries: Mapping[str, NumericSummary]
) -> DataFrame:
    """Convert numeric summaries to a DataFrame with one row per column."""
    return create_local_dataframe(
        spark,
        ((name, *summary) for name, summary in summaries.items()),
        "column_name string, n_values bigint, mean_value double, std_value double,"
        " min_value double, q1 double, q2 double, q3 double, max_value double",
    )


def describe(frame: DataFrame) -> DataFrame:
    """Return one row of exact statistics per numeric feature."""
    return summary_table(frame.sparkSession, summarize_numeric(frame))


def sketch_quartiles(frame: DataFrame) -> DataFrame:
    """Compute each numeric feature's count, range and quartiles in one scan, within 0.01% rank error."""
    sketches = sketch_quantiles(frame, build_numeric_expressions(frame), QUARTILES)
    return create_local_dataframe(
        frame.sparkSession,
        (
            (name, n, low, *quartiles, high)
            for name, (n, low, high, quartiles) in sketches.items()
        ),
        "column_name string, n_values bigint, min_value double, q1 double, q2 double, q3 double,"
        " max_value double",
    )


def distinct_counts(frame: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count distinct non-missing values per column exactly. Columns of the same type share a scan."""
    columns_by_type: dict[str, list[str]] = {}
    for name in columns:
        columns_by_type.setdefault(
            frame.schema[name].dataType.simpleString(), []
        ).append(name)
    finite_df = finite_only(frame)
    count_dfs = [
        unpivot_non_null(finite_df, map(quoted, names))
        .distinct()
        .groupBy("slot")
        .count()
        .selectExpr(f"{slot_to_name(names)} AS column_name", "count")
        for names in columns_by_type.values()
    ]
    return dict.fromkeys(columns, 0) | dict(
        union_all(count_dfs).collect() if count_dfs else []
    )


def classify_columns(
    frame: DataFrame, categorical_below: int = CATEGORICAL_BELOW
) -> DataFrame:
    """Classify features as 'numeric' or 'categorical', both by data type and by cardinality.

    Low-cardinality integer columns are categorical in ``role_by_count``. Columns that are neither
    numeric nor string, such as dates, are classified by cardinality in both roles.
    """
    rows = []
    for name, n_distinct in distinct_counts(frame, get_feature_columns(frame)).items():
        data_type = frame.schema[name].dataType
        cardinality_role = (
            "categorical" if n_distinct < categorical_below else "numeric"
        )
        if isinstance(data_type, StringType):
            roles = ("categorical", "categorical")
        elif isinstance(data_type, IntegralType):
            roles = ("numeric", cardinality_role)
        elif isinstance(data_type, NumericType):
            roles = ("numeric", "numeric")
        else:
            roles = (cardinality_role, cardinality_role)
        rows.append((name, n_distinct, *roles))
    return create_local_dataframe(
        frame.sparkSession,
        rows,
        "column_name string, n_distinct bigint, role_by_type string, role_by_count string",
    )


def preview(frame: DataFrame, n_rows: int = 3) -> DataFrame:
    """Return the first rows, sorted by all columns, as JSON so previews of any schema can be unioned."""
    return (
        frame.orderBy(*map(quoted, frame.columns))
        .limit(n_rows)
        .selectExpr("sort_array(collect_list(struct(*))) AS records")
        .selectExpr("posexplode(records) AS (position, record)")
        .selectExpr("position + 1 AS row_no", "to_json(record) AS row_json")
    )


def profile_columns(
    frame: DataFrame, display_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Report each column's position, type and missing count, plus numeric mean and range or character count."""
    numeric_exprs = build_numeric_expressions(
        frame, get_columns_by_type(frame, NumericType)
    )
    length_exprs = {
        name: f"length({quoted(name)})"
        for name in frame.columns
        if name not in numeric_exprs
    }
    # Include a constant expression to get the row count from the same aggregation.
    exprs = (
        numeric_exprs
        | {name: f"double({length})" for name, length in length_exprs.items()}
        | {None: "0D"}
    )
    stats = stacked_statistics(
        frame, exprs, n="count({})", total="sum({})", low="min({})", high="max({})"
    )
    n_rows = stats[None].n if stats else 0
    rows = []
    for position, (name, data_type) in enumerate(frame.dtypes, 1):
        n, total, low, high = stats.get(name, (0, 0, None, None))
        if name in numeric_exprs:
            metrics = total / n if n else None, low, high, None
        else:
            metrics = None, None, None, int(total)
        rows.append(
            (
                (display_names or {}).get(name, name),
                position,
                data_type,
                n_rows,
                n_rows - n,
                *metrics,
            )
        )
    return create_local_dataframe(
        frame.sparkSession,
        rows,
        "column_name string, column_no int, stored_type string, n_rows bigint, n_missing bigint,"
        " mean_value double, min_value double, max_value double, n_characters bigint",
    )
