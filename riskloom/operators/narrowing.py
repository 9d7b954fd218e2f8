"""Downcast each numeric column to the smallest storage type that fits its range.

Downcast only just before writing, because arithmetic on small integer types can overflow.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from riskloom.functions.columns import FLOAT_TYPES, get_columns_by_type
from riskloom.functions.sql import quoted, with_expressions
from riskloom.operators.statistics import stacked_statistics

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT_MAX = float(np.finfo(np.float32).max)


class StorageChoice(NamedTuple):
    """The finite range of a column and the type chosen for it."""

    min_value: float | None
    max_value: float | None
    narrow_type: str


def choose_storage_types(df: DataFrame) -> dict[str, StorageChoice]:
    """Choose a storage type for every integer and floating-point column, scanning each once.

    Doubles are downcast to floats whenever their range allows it, regardless of precision loss.
    Columns with no values or with infinite values use the widest type.
    """
    int_columns = get_columns_by_type(df, IntegralType)
    float_columns = get_columns_by_type(df, FLOAT_TYPES)
    ranges = {}
    for widest_type, columns in (("bigint", int_columns), ("double", float_columns)):
        ranges |= stacked_statistics(
            df,
            {name: f"{widest_type}({quoted(name)})" for name in columns},
            low="min({}) FILTER (WHERE abs(double({})) < double('inf'))",
            high="max({}) FILTER (WHERE abs(double({})) < double('inf'))",
            infinite="any(abs(double({})) = double('inf'))",
        )
    choices = {}
    for name in get_columns_by_type(df, (IntegralType, *FLOAT_TYPES)):
        low, high, has_infinity = ranges.get(name, (None, None, None))
        if low is None:
            choices[name] = StorageChoice(
                None, None, "bigint" if name in int_columns else "double"
            )
        elif name in int_columns:
            choices[name] = StorageChoice(
                float(low), float(high), _smallest_integer_type(low, high)
            )
        else:
            fits_float = not has_infinity and max(-low, high) <= FLOAT_MAX
            choices[name] = StorageChoice(
                low, high, "float" if fits_float else "double"
            )
    return choices


def narrow(df: DataFrame, choices: Mapping[str, StorageChoice]) -> DataFrame:
    """Cast the columns listed in ``choices`` to their chosen storage types."""
    columns = [name for name in df.columns if name in choices]
    cast_exprs = {
        name: f"CAST({quoted(name)} AS {choices[name].narrow_type})" for name in columns
    }
    return with_expressions(df, cast_exprs)


def _smallest_integer_type(low: int, high: int) -> str:
    return next(
        name
        for name, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) <= low and high < 2 ** (bits - 1)
    )
