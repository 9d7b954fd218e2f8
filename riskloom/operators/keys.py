"""Join key checks to run before joining: cardinality, skew and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.columns import union_with_tag, union_all
from riskloom.functions.sql import array, literal, to_aliased_columns
from riskloom.lending import PARENT_TABLES_BY_KEY, KEY_COLUMNS
from riskloom.operators.statistics import coalesce_for_sketching
from riskloom.sources.tables import create_local_dataframe


def key_columns(df: DataFrame) -> list[str]:
    """Return the applicant and loan key columns present in the DataFrame."""
    return [key for key in KEY_COLUMNS if key in df.columns]


def count_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact distinct and duplicate key counts and the most frequent key, per table and key column.

    All key columns share one shuffle, after map-side partial aggregation.
    """
    table_keys = [(name, key) for name, df in tables.items() for key in key_columns(df)]
    key_dfs = {
        slot: tables[name].selectExpr(f"{key} AS key")
        for slot, (name, key) in enumerate(table_keys)
    }
    counts_df = (
        union_with_tag(key_dfs, "slot")
        .groupBy("slot", "key")
        .count()
        .groupBy("slot")
        .agg(
            *to_aliased_columns(
                {
                    "n_rows": "sum(count)",
                    "n_distinct": "count(key)",
                    "n_repeated_keys": "count_if(count > 1)",
                    "heaviest": "min(struct(-count AS minus_rows, key))",
                }
            )
        )
    )
    labels_df = create_local_dataframe(
        counts_df.sparkSession,
        ((slot, *label) for slot, label in enumerate(table_keys)),
        "slot int, table_name string, key_column string",
    )
    return labels_df.join(counts_df, "slot", "left").selectExpr(
        "table_name",
        "key_column",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_distinct, 0) AS n_distinct",
        "coalesce(n_repeated_keys, 0) AS n_repeated_keys",
        "heaviest.key AS heaviest_key",
        "coalesce(-heaviest.minus_rows, 0) AS heaviest_rows",
    )


def estimate_keys(
    tables: Mapping[str, DataFrame], precision_bits: int = 16
) -> DataFrame:
    """Estimate distinct key counts per table and across all tables (under the table name 'all').

    Each table is scanned once, and the totals come from merging the HyperLogLog sketches. The
    default precision has a standard error of 0.4%.
    """

    def build_sketches(df: DataFrame) -> DataFrame:
        sketches_expr = array(
            f"struct({literal(key)} AS key_column, hll_sketch_agg({key}, {precision_bits}) AS keys)"
            for key in key_columns(df)
        )
        sketches_df = coalesce_for_sketching(df).selectExpr(
            "count(*) AS n", f"{sketches_expr} AS sketches"
        )
        return sketches_df.selectExpr("n", "inline(sketches)")

    estimate_expr = "hll_sketch_estimate(hll_union_agg(keys))"
    return (
        union_with_tag(
            {name: build_sketches(df) for name, df in tables.items()}, "source"
        )
        .selectExpr(
            "explode(array(source, 'all')) AS table_name", "key_column", "n", "keys"
        )
        .groupBy("table_name", "key_column")
        .agg(
            *to_aliased_columns({"n_rows": "sum(n)", "approx_distinct": estimate_expr})
        )
    )


def foreign_key_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows and parent keys with no child rows, per child table and foreign key."""
    reports = []
    for key, parent_names in PARENT_TABLES_BY_KEY.items():
        parent_dfs = [
            tables[name].select(key) for name in parent_names if name in tables
        ]
        child_dfs = {
            name: df.select(key)
            for name, df in tables.items()
            if key in df.columns and name not in parent_names
        }
        if parent_dfs and child_dfs:
            reports.append(_key_coverage(key, union_all(parent_dfs), child_dfs))
    return union_all(reports)


def _key_coverage(
    key: str, parent_df: DataFrame, child_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Check all foreign key references to one key with a single aggregation and no join."""
    dfs_by_side = dict(enumerate([parent_df, *child_dfs.values()]))
    key_counts_df = (
        union_with_tag(dfs_by_side, "side")
        .groupBy(key)
        .agg(
            *to_aliased_columns(
                {f"rows_{side}": f"count_if(side = {side})" for side in dfs_by_side}
            )
        )
    )
    coverage_expr = array(
        f"""struct(
            {literal(name)} AS table_name,
            {literal(key)} AS key_column,
            coalesce(sum(rows_{side}), 0) AS n_rows,
            coalesce(sum(IF(rows_0 = 0, rows_{side}, 0)), 0) AS n_orphan_rows,
            count_if(rows_0 = 0 AND rows_{side} > 0) AS n_orphan_keys,
            count_if(rows_0 > 0) AS n_parent_keys,
            count_if(rows_0 > 0 AND rows_{side} = 0) AS n_parents_without_rows)"""
        for side, name in enumerate(child_dfs, 1)
    )
    return key_counts_df.selectExpr(f"{coverage_expr} AS links").selectExpr(
        "inline(links)"
    )
