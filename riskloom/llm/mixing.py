"""Mix sources to target weights by capped water-filling.

A word budget is allocated to sources in proportion to their weights. Each source is capped at a maximum
number of epochs, and any excess is redistributed to the others. All of a source's documents are included
once per full epoch, and a seeded sample of them covers the remaining fractional epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common.frames import (
    left_join_null_safe,
    broadcast_if_small,
    materialize_compacted,
)
from riskloom.llm.common.words import WORD_PATTERN
from riskloom.operators.ordering import number_rows
from riskloom.sources.storage import materialize


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning weights round-robin to sources in code point order, nulls last."""
    sources = docs.select("source", F.lit(0).alias("corpus")).distinct()
    numbered = number_rows(
        sources, ["corpus"], [F.col("source").asc_nulls_last()], "place"
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    Targets sum to the budget unless every source with a positive weight reaches its cap first.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * level
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget - (capped_total or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the document's ``copies``.

    The budget is ``budget_share`` of the total word count. Documents are never split, and a source misses
    its target by at most half a document. The plan is independent of partitioning.

    Null is treated as a regular source. Sources missing from ``weights`` get no budget, and multiple
    weights for one source are summed. Null text has size 0. Rows with the same id and text are sampled
    together, so they get the same number of copies.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    sample_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    doc_sizes = materialize(
        docs.select("source", size.alias("size"), sample_key.alias("draw"))
    )

    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = left_join_null_safe(totals, F.col("source"), weights).withColumn(
        "weight", F.expr("greatest(weight, 0)")
    )
    sources = materialize_compacted(sources)
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = water_fill(sources, budget, max_epochs)
    sources = sources.withColumn(
        "epochs", F.expr("zeroifnull(floor(try_divide(target, source_size)))")
    )

    plan = left_join_null_safe(
        sources, F.col("source"), _find_sampling_cutoffs(doc_sizes, sources)
    )
    plan = plan.select(
        "source",
        "source_size",
        "target",
        F.struct("epochs", "last_draw").alias("copies"),
    )
    copies = F.col("copies.epochs") + F.when(
        sample_key <= F.col("copies.last_draw"), 1
    ).otherwise(0)
    return left_join_null_safe(
        docs, F.col("source"), broadcast_if_small(plan)
    ).withColumns({"size": size, "copies": copies})


def repeat_documents(plan: DataFrame) -> DataFrame:
    """Repeat each row of the plan ``copies`` times, numbering the copies with a zero-based ``epoch``."""
    epochs = F.sequence(F.lit(0), F.col("copies").cast("int") - 1)
    return plan.where("copies > 0").withColumn("epoch", F.explode(epochs))


def _exclusive_cumsum(value_col: str, order_col: str) -> Column:
    window = (
        Window.partitionBy("source")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value_col).over(window))


def _find_sampling_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(source, last_draw)``, the inclusive sampling key cutoff for each source's fractional epoch.

    To avoid sorting a whole source, its sampling keys are bucketed by range. Cumulative word counts
    identify the bucket that contains the cutoff, and only that bucket is sorted. For a source of ``n``
    documents, both windows hold about ``sqrt(n)`` rows.
    """
    remainders = sources.selectExpr(
        "source",
        "target - epochs * source_size AS wanted",
        "ceil(sqrt(n_docs)) AS slices",
    )
    bucketed = left_join_null_safe(
        doc_sizes, F.col("source"), broadcast_if_small(remainders)
    )
    bucketed = bucketed.withColumn("slice", F.floor(F.col("draw") * F.col("slices")))
    cutoff_buckets = (
        bucketed.groupBy("source", "wanted", "slice", "slices")
        .agg(F.sum("size").alias("size"))
        .withColumn("lacking", F.col("wanted") - _exclusive_cumsum("size", "slice"))
        .where("lacking > 0 AND lacking <= size")
        .selectExpr("source", "slice AS last_slice", "lacking")
    )
    # If the bucket's first document overshoots by more than half its size, place the cutoff just before it.
    cutoff_expr = "coalesce(max(IF(before + size / 2 <= lacking, draw, NULL)), min(draw) - pow(2, -53))"
    return (
        left_join_null_safe(
            bucketed, F.col("source"), broadcast_if_small(cutoff_buckets)
        )
        .where("slice = last_slice")
        .groupBy("source", "lacking", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", _exclusive_cumsum("size", "draw"))
        .groupBy("source")
        .agg(F.expr(cutoff_expr).alias("last_draw"))
    )
