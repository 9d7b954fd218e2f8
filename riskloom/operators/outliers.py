"""Count, clip or remove outliers based on their z-scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from riskloom.functions.columns import (
    finite_only,
    get_float_features,
    build_numeric_expressions,
)
from riskloom.functions.sql import array, literal, quoted, with_expressions
from riskloom.operators.statistics import series_statistics


@dataclass(frozen=True)
class ZScoreBounds:
    """Per-column bounds at the mean plus and minus ``threshold`` sample standard deviations.

    Outliers are values strictly outside the bounds. Missing values are never outliers, and constant
    columns have no bounds.
    """

    moments: dict[str, Row]
    threshold: float

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 3.0
    ) -> "ZScoreBounds":
        """Compute the moments of ``columns`` (default: all floating-point features) in one scan."""
        moments = series_statistics(
            df,
            build_numeric_expressions(
                df, get_float_features(df) if columns is None else columns
            ),
            n="count({})",
            mean="avg({})",
            std="stddev({})",
            varies="min({}) < max({})",
        )
        return cls(moments, threshold)

    @property
    def columns(self) -> list[str]:
        """The names of the fitted columns."""
        return list(self.moments)

    def count(self, df: DataFrame) -> DataFrame:
        """Return one row per column with its moments and its low and high outlier counts."""
        report_exprs = []
        for name, stats in self.moments.items():
            low, high = self._bounds(name)
            report_exprs.append(f"""struct(
                    {literal(name)} AS column_name,
                    {literal(stats.n)} AS n_values,
                    double({literal(stats.mean)}) AS mean_value,
                    double({literal(stats.std)}) AS std_value,
                    count_if({quoted(name)} < {low}) AS n_low,
                    count_if({quoted(name)} > {high}) AS n_high)""")
        counts_df = finite_only(df).selectExpr(f"{array(report_exprs)} AS reports")
        return counts_df.selectExpr("inline(reports)")

    def clip(self, df: DataFrame, clip_to: str = "nearer") -> DataFrame:
        """Replace each outlier with the 'nearer' bound, or all outliers with the 'upper' bound."""
        if clip_to not in ("nearer", "upper"):
            raise ValueError(f"clip_to must be 'nearer' or 'upper', not {clip_to!r}")
        clip_exprs = {}
        for name in self.moments:
            value, (low, high) = quoted(name), self._bounds(name)
            clip_exprs[name] = f"""
                CASE WHEN {value} > {high} THEN {high}
                     WHEN {value} < {low} THEN {low if clip_to == "nearer" else high}
                     ELSE {value} END"""
        return with_expressions(finite_only(df), clip_exprs)

    def remove(self, df: DataFrame) -> DataFrame:
        """Drop rows that have an outlier in any fitted column."""
        outlier_conditions = ["false"]
        for name in self.moments:
            low, high = self._bounds(name)
            outlier_conditions.append(
                f"{quoted(name)} < {low} OR {quoted(name)} > {high}"
            )
        return finite_only(df).where(f"({' OR '.join(outlier_conditions)}) IS NOT TRUE")

    def _bounds(self, name: str) -> tuple[str, str]:
        stats = self.moments[name]
        if not stats.varies:
            return "double(NULL)", "double(NULL)"
        max_deviation = self.threshold * stats.std
        return literal(stats.mean - max_deviation), literal(stats.mean + max_deviation)
