"""Counts and default rates by class and category. Strings are matched exactly and nulls are excluded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import unpivot_non_null, slot_to_name
from riskloom.functions.sql import array, to_aliased_columns, quoted
from riskloom.lending import CLASSES, DEFAULTED, LABEL, REPAID
from riskloom.operators.ordering import number_rows


def label_balance(df: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Return the row count and percentage of each class present in each group."""
    class_counts = array(
        f"struct({label} AS {LABEL}, count_if({LABEL} = {label}) AS n_applicants)"
        for label in CLASSES
    )
    return (
        df.groupBy(*group_columns)
        .agg(*to_aliased_columns({"n_rows": "count(*)", "classes": class_counts}))
        .selectExpr(*group_columns, "n_rows", "inline(classes)")
        .where("n_applicants > 0")
        .selectExpr(
            *group_columns, LABEL, "n_applicants", "100D * n_applicants / n_rows AS pct"
        )
    )


def aggregate_by_category(
    df: DataFrame, columns: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate by ``(column_name, category)``, using one scan and one shuffle for all columns."""
    label_columns = [LABEL] if LABEL in df.columns else []
    return (
        unpivot_non_null(
            df, (f"string({quoted(name)})" for name in columns), *label_columns
        )
        .groupBy("slot", "value")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            f"{slot_to_name(columns)} AS column_name",
            "string(value) AS category",
            *agg_exprs,
        )
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count of each category as ``n_rows``."""
    return aggregate_by_category(df, columns, {"n_rows": "count(*)"})


def value_counts(
    df: DataFrame, columns: Sequence[str], top: int | None = 10
) -> DataFrame:
    """Return each column's ``top`` most frequent categories (all if None) with their counts and shares."""
    counts_df = category_counts(df, columns)
    sort_order = [F.desc("n_rows"), F.asc("category")]
    if top is None:
        ranked_df = number_rows(counts_df, ["column_name"], sort_order, "place")
        counts_df = ranked_df
    else:
        # Spark applies the limit in every task before the shuffle, so the window stays small.
        row_number = F.row_number().over(
            Window.partitionBy("column_name").orderBy(*sort_order)
        )
        ranked_df = counts_df.withColumn("place", row_number).where(f"place <= {top}")
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n_rows").alias("n_present"))
    return ranked_df.join(totals_df, "column_name").selectExpr(
        "column_name",
        "category",
        "int(place) AS place",
        "n_rows",
        "n_rows / n_present AS share",
    )


def label_crosstab(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return class counts and shares per category, ranked by descending default rate."""
    agg_exprs = {
        "n_repaid": f"count_if({LABEL} = {REPAID})",
        "n_defaulted": f"count_if({LABEL} = {DEFAULTED})",
    }
    shares_df = aggregate_by_category(df, columns, agg_exprs).selectExpr(
        "*",
        "try_divide(n_repaid, n_repaid + n_defaulted) AS share_repaid",
        "try_divide(n_defaulted, n_repaid + n_defaulted) AS share_defaulted",
    )
    sort_order = [F.desc("share_defaulted"), F.asc("category")]
    ranked_df = number_rows(shares_df, ["column_name"], sort_order, "place")
    return ranked_df.withColumn("place", F.expr("int(place)"))


def segment_default_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the applicant count and default percentage of each segment, with no minimum segment size."""
    agg_exprs = {"n_applicants": "count(*)", "default_pct": f"100 * avg({LABEL})"}
    return aggregate_by_category(df, columns, agg_exprs).withColumnRenamed(
        "category", "segment"
    )
