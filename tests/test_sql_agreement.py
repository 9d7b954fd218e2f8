"""Tests that every analysis with a DuckDB reference query matches it on edge-case data."""

import inspect
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_physical_plan

QUERY_MODULES = (
    "profiles",
    "exploration",
    "cleaning",
    "samples",
    "features",
    "evaluation",
)

# Plan nodes that compare all pairs of rows, or call Python once per row.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def find_analyses_with_sql():
    for module_name in QUERY_MODULES:
        sql_module = import_module(f"riskloom.queries.{module_name}_sql")
        query_module = import_module(f"riskloom.queries.{module_name}")
        for name, analysis in inspect.getmembers(query_module, inspect.isfunction):
            if hasattr(sql_module, name.upper()):
                yield pytest.param(analysis, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("analysis", "sql"), list(find_analyses_with_sql()))
def test_analysis_matches_reference_sql(spark, awkward_folder, analysis, sql):
    result_df = analysis(spark, awkward_folder)
    plan = get_physical_plan(result_df)
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    assert_matches_sql(result_df, sql, awkward_folder)
