"""Remove boilerplate lines that appear on many different sites.

A site-specific footer or a line repeated within one document can be very frequent yet appear on only one
site, whereas cookie notices and share buttons appear on many. Lines are therefore classified by their
distinct site count. A HyperLogLog sketch estimates it in fixed space, with an exact count as a fallback
when the estimate is too close to the threshold to be reliable.

Lines are split on ``\\n`` and trimmed before comparison. Blank lines are never boilerplate, and
documents with a null site do not contribute to site counts.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common.frames import (
    left_join_null_safe,
    unique_column_name,
    find_count_threshold,
    broadcast_if_small,
    row_key,
    materialize_compacted,
)
from riskloom.sources.storage import materialize

BLANKS = " \t\v\f\r"
HOT_LINES = 100_000
STANDARD_ERRORS = 8


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 5, sketch_bits: int = 10
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites and add ``n_lines_removed``.

    Other lines keep their content and order. Null text stays null, and text containing only boilerplate
    becomes empty. Duplicate rows get the same result and do not increase site counts.
    """
    lines = _hash_lines(docs, site_col)
    site_counts = _count_sites(lines, min_sites, sketch_bits)
    removals = (
        _filter_lines(lines, site_counts, f"n_sites >= {min_sites}")
        .groupBy("row_key")
        .agg(F.collect_set("line_no").alias("n_lines_removed"))
    )
    removals = broadcast_if_small(removals, F.size("n_lines_removed"))
    removed_indices = F.coalesce("n_lines_removed", F.array().cast("array<int>"))
    lines_col = unique_column_name(docs, "lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_indices
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    return (
        left_join_null_safe(docs, row_key(), removals)
        .withColumn(
            lines_col, F.when(F.size(removed_indices) > 0, F.split("text", "\n"))
        )
        .withColumn(
            "text",
            F.when(F.col(lines_col).isNotNull(), cleaned_text).otherwise(F.col("text")),
        )
        .withColumn("n_lines_removed", F.size(removed_indices))
        .drop(lines_col)
    )


def count_sites_per_line(
    docs: DataFrame, site_col: str = "source", min_sites: int = 5, sketch_bits: int = 10
) -> DataFrame:
    """Return ``count``, ``n_sites`` and ``is_exact`` per ``line`` hash that occurs at least ``min_sites`` times."""
    return _count_sites(_hash_lines(docs, site_col), min_sites, sketch_bits)


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Materialize one row of hashes per non-blank line, so that downstream stages do not carry the text."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    return materialize(
        docs.select(row_key().alias("row_key"), site_hash.alias("site"), "text")
        .select("row_key", "site", numbered_lines)
        .withColumn("line", F.btrim("line", F.lit(BLANKS)))
        .where("line <> ''")
        .withColumn("line", F.xxhash64("line"))
    )


def _count_sites(lines: DataFrame, min_sites: int, sketch_bits: int) -> DataFrame:
    error_margin = max(
        1.0, STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits) * min_sites
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = materialize_compacted(
        lines.groupBy("line")
        .agg(F.count("*").alias("count"), estimate.alias("estimate"))
        .where(F.col("count") >= min_sites)
        .withColumn("is_exact", F.abs(F.col("estimate") - min_sites) <= error_margin)
    )
    # These lines have few distinct sites, so partial aggregation reduces even hot keys to a few rows per task.
    exact_counts = _filter_lines(lines, estimates, "is_exact").groupBy("line")
    exact_counts = exact_counts.agg(F.count_distinct("site").alias("recount"))
    return materialize_compacted(
        estimates.join(exact_counts, "line", "left").select(
            "line",
            "count",
            F.coalesce("recount", "estimate").alias("n_sites"),
            "is_exact",
        )
    )


def _filter_lines(lines: DataFrame, line_stats: DataFrame, condition: str) -> DataFrame:
    """Return occurrences of lines whose stats meet ``condition``, broadcasting hot keys to avoid shuffle skew."""
    is_hot = F.col("count") >= find_count_threshold(line_stats, HOT_LINES)
    hot_lines = line_stats.where(is_hot).select(
        "line", F.expr(condition).alias("is_met")
    )
    flagged = lines.join(F.broadcast(hot_lines), "line", "left")
    cold_matches = flagged.where("is_met IS NULL").join(
        line_stats.where(~is_hot).where(condition), "line", "semi"
    )
    return flagged.where("is_met").unionByName(cold_matches).drop("is_met")
