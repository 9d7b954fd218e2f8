"""Shared CTEs and SQL helpers for the DuckDB queries. Each table is exposed as a view of the same name."""

from collections.abc import Iterable

IS_FEATURE = "NOT starts_with(column_name, 'sk_id_') AND column_name != 'target'"

APPLICANTS = """
applicants AS (
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM application_test
)"""


def finite(expr: str) -> str:
    """Build SQL that casts ``expr`` to a double and replaces NaN and infinite values with null."""
    return f"IF(isfinite({expr}::DOUBLE), {expr}::DOUBLE, NULL)"


def repeat_sql(template: str, items: Iterable[str], separator: str = ",\n") -> str:
    """Substitute each item for ``{0}`` in a SQL template and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def cells_of(tables: Iterable[str]) -> str:
    """Build the ``fields`` (column metadata) and ``cells`` (unpivoted text and numeric values) CTEs."""
    describe_template = """
        SELECT '{0}' AS table_name, column_name, column_type, row_number() OVER () AS position
        FROM (DESCRIBE {0})"""
    unpivot_template = """
        SELECT '{0}' AS table_name, *
        FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM {0})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))"""
    return f"""
    fields AS (
        SELECT table_name, column_name, position,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'floating'
                                ELSE 'integer' END AS kind
        FROM ({repeat_sql(describe_template, tables, " UNION ALL ")})
    ),
    cells AS MATERIALIZED (
        SELECT *,
               IF(kind = 'string', cell, NULL) AS text,
               IF(kind = 'string', NULL, {finite("try_cast(cell AS DOUBLE)")}) AS number,
               text IS NULL AND number IS NULL AS is_missing
        FROM ({repeat_sql(unpivot_template, tables, " UNION ALL ")}) JOIN fields USING (table_name, column_name)
    )"""


def unpivot_sql(source: str, feature_exprs: dict[str, str], *id_columns: str) -> str:
    """Build SQL that unpivots expressions to ``(*id_columns, feature, value)`` rows, dropping null values."""
    selects = (
        f"SELECT {', '.join([*id_columns, repr(name)])} AS feature, {expr} AS value FROM {source}"
        for name, expr in feature_exprs.items()
    )
    return f"SELECT * FROM ({' UNION ALL '.join(selects)}) WHERE value IS NOT NULL"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for ``numerator / (denominator + 1)``; null for non-finite inputs or a zero divisor."""
    return f"{finite(numerator)} / nullif({finite(denominator)} + 1, 0)"


def decision(score: str) -> str:
    """Build a CASE expression that maps a probability of default to a credit decision."""
    return f"""
        CASE WHEN {finite(score)} IS NULL THEN 'Unscored'
             WHEN {score} < 0.05::DOUBLE THEN 'Auto-Approve'
             WHEN {score} <= 0.15::DOUBLE THEN 'Manual Review'
             ELSE 'Reject' END"""
