"""Helpers for building Spark SQL expression strings.

Lending tables are wide, and most operators apply one formula to a hundred columns. A SQL string
needs one JVM call per column, whereas every ``Column`` operator needs several, so building plans
from strings is about twenty times faster. Catalyst sees the same expressions either way.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a string, integer or double as a lossless SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The dollar sign is escaped because Spark substitutes ${name} inside SQL text.
        return (
            "'"
            + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, Integral):
        return f"{value}L"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array of expressions."""
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[str | float | None]) -> str:
    """Build a SQL array of literals."""
    return array(map(literal, values))


def sum_of(terms: Sequence[str]) -> str:
    """Sum any number of terms as a balanced expression tree to limit nesting depth."""
    if len(terms) <= 2:
        return f"({' + '.join(terms) or '0'})"
    middle = len(terms) // 2
    return f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Compute ``numerator / (denominator + 1)``; null on null input, division by zero or overflow.

    Adding one keeps the ratio defined for the many amounts that are exactly zero.
    """
    return finite_or_null(f"try_divide(double({numerator}), double({denominator}) + 1)")


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def pearson(x: str, y: str) -> str:
    """Compute the Pearson correlation over rows where both inputs are non-null; null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode. Constant columns are detected by
    comparing min and max, because merging partial variances can leave a rounding error instead of zero.
    """
    pair = f"{x}, {y}"
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({col}) {non_null_filter} < max({col}) {non_null_filter}" for col in (x, y)
    )
    denominator = f"sqrt(regr_sxx({pair})) * sqrt(regr_syy({pair}))"
    return f"IF({both_vary}, try_divide(regr_sxy({pair}), {denominator}), NULL)"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to arguments for ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: expression}`` to arguments for ``agg`` or ``groupBy``."""
    return [F.expr(expression) for expression in to_select_exprs(expressions)]


def with_expressions(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in a single projection."""
    passthrough = {name: quoted(name) for name in frame.columns}
    return frame.selectExpr(*to_select_exprs({**passthrough, **expressions}))
