"""Helpers for feature definitions, which are ordered mappings from feature name to formula.

A formula is a Spark SQL expression with ``{column}`` placeholders for its inputs. A placeholder may
reference a table column or an earlier feature in the same mapping.
"""

from collections.abc import Iterable, Mapping
from string import Formatter

from riskloom.functions.sql import quoted


def inputs_of(formula: str) -> set[str]:
    """Return the column and feature names referenced by a formula."""
    return {field for _, field, _, _ in Formatter().parse(formula) if field}


def resolve_computable_features(
    formulas: Mapping[str, str], columns: Iterable[str]
) -> dict[str, str]:
    """Resolve formulas to SQL expressions, skipping features with missing inputs."""
    available_exprs = {name: quoted(name) for name in columns}
    features = {}
    for name, formula in formulas.items():
        if inputs_of(formula) <= available_exprs.keys():
            features[name] = formula.format_map(available_exprs)
            available_exprs[name] = f"({features[name]})"
    return features
