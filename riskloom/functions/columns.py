"""Select columns by type and reshape wide tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from riskloom.functions.sql import (
    array,
    finite_or_null,
    literal_array,
    quoted,
    with_expressions,
)
from riskloom.lending import is_key_or_label

FLOAT_TYPES = (FloatType, DoubleType)
COLUMNS_PER_BATCH = 24


def get_columns_by_type(
    frame: DataFrame, data_type: type | tuple[type, ...]
) -> list[str]:
    """Return the columns of the given type in schema order, including keys and the label."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, data_type)
    ]


def get_feature_columns(
    frame: DataFrame, data_type: type | tuple[type, ...] = DataType
) -> list[str]:
    """Return the columns of the given type, excluding keys and the label."""
    return [
        name
        for name in get_columns_by_type(frame, data_type)
        if not is_key_or_label(name)
    ]


def numeric_features(frame: DataFrame) -> list[str]:
    """Return the integer, decimal and floating-point feature columns."""
    return get_feature_columns(frame, NumericType)


def get_float_features(frame: DataFrame) -> list[str]:
    """Return the floating-point feature columns."""
    return get_feature_columns(frame, FLOAT_TYPES)


def get_string_features(frame: DataFrame) -> list[str]:
    """Return the string feature columns."""
    return get_feature_columns(frame, StringType)


def require_columns(frame: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing all missing columns, if there are any."""
    existing = set(frame.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the column(s): {', '.join(missing)}")


def finite_only(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so missing values have a single representation."""
    float_columns = get_columns_by_type(frame, FLOAT_TYPES)
    return with_expressions(
        frame, {name: finite_or_null(quoted(name)) for name in float_columns}
    )


def build_numeric_expressions(
    frame: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, str]:
    """Map columns (default: all numeric features) to expressions yielding a finite double or null."""
    float_columns = set(get_columns_by_type(frame, FLOAT_TYPES))
    return {
        name: f"double({finite_or_null(quoted(name)) if name in float_columns else quoted(name)})"
        for name in (numeric_features(frame) if columns is None else columns)
    }


def unpivot_non_null(
    frame: DataFrame, expressions: Iterable[str], *passthrough: str
) -> DataFrame:
    """Unpivot to one ``(slot, value)`` row per non-null value, where ``slot`` is the expression's index.

    Grouping by slot gives per-column results in one job. Wide tables are read in column batches,
    which adds no cost for columnar files and keeps the generated code small enough for the JVM to
    compile. Materialize an expensive DataFrame before unpivoting many of its columns.
    """
    expressions = list(expressions)

    def unpivot_batch(start: int) -> DataFrame:
        explode_expr = f"posexplode({array(expressions[start : start + COLUMNS_PER_BATCH])}) AS (slot, value)"
        rows = frame.selectExpr(*passthrough, explode_expr)
        return rows.withColumn("slot", F.expr(f"slot + {start}")) if start else rows

    batch_starts = range(0, max(len(expressions), 1), COLUMNS_PER_BATCH)
    return union_all(map(unpivot_batch, batch_starts)).where("value IS NOT NULL")


def slot_to_name(names: Iterable[str]) -> str:
    """Build an expression that maps a ``slot`` from :func:`unpivot_non_null` back to its name."""
    return f"string({literal_array(names)}[slot])"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_tag(frames: Mapping[str | int, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading column named ``tag_column``."""
    return union_all(
        frame.select(F.lit(key).alias(tag_column), "*") for key, frame in frames.items()
    )
