"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Identical shingle sets are deduplicated (``sets``).
2. Shingles are counted across the corpus, and each set is sorted in one global order, rarest first.
3. Each set is indexed in one size-bounded trie and probes the tries that could contain a match (``tiles``).
4. A traversal compares all probe sets with all indexed sets, reusing the overlap of common prefixes and
   pruning subtrees with remaining-length bounds (``trie``).

Matching pairs are never materialized: each trie returns per-set link counts and a spanning forest of the links.

Words are split on whitespace, with A-Z lowercased. A text shorter than the shingle width is treated as a
single shingle. A text that is null or has no words has no shingles and is never linked.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import to_aliased_columns
from riskloom.llm.common.components import connected_components
from riskloom.llm.common.frames import (
    left_join_null_safe,
    unique_column_name,
    broadcast_if_small,
    row_key,
)
from riskloom.llm.jaccard.sets import ShingleSets
from riskloom.llm.jaccard.tiles import TRIE_TOKENS, find_links


def link_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    trie_tokens: int = TRIE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked when the Jaccard similarity of their shingle sets is at least ``threshold``, which
    includes exact duplicates. ``n_links`` is the number of other rows linked to a row. ``component_id`` is
    the minimum id in the row's connected component, including its own, or null if all those ids are null.
    Rows that share an id are compared independently, each on its own text.
    """
    sets = ShingleSets.of(docs, width, _to_fraction(threshold))
    links = find_links(sets, trie_tokens, must_count=True)
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = left_join_null_safe(
        _find_duplicate_groups(sets, links), F.col("set_id"), link_counts
    )
    n_links_expr = "copies - 1 + zeroifnull(n_links) AS n"
    groups = groups.selectExpr("fingerprint", "first_row.doc_id AS first", n_links_expr)
    return left_join_null_safe(
        sets.rows, F.col("fingerprint"), broadcast_if_small(groups)
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first, doc_id) AS component_id",
        "zeroifnull(n) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    trie_tokens: int = TRIE_TOKENS,
) -> DataFrame:
    """Keep one row per :func:`link_documents` component, choosing the minimum id (nulls last).

    Link counts are not needed here, so very large near-duplicate groups take far fewer comparisons.
    """
    sets = ShingleSets.of(docs, width, _to_fraction(threshold))
    groups = _find_duplicate_groups(
        sets, find_links(sets, trie_tokens, must_count=False)
    )
    groups = groups.selectExpr("fingerprint", "first_row.row_key AS kept_key")
    key_col = unique_column_name(docs, "row_key")
    duplicates = left_join_null_safe(
        sets.rows, F.col("fingerprint"), broadcast_if_small(groups)
    ).where("row_key <> kept_key")
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select(F.col("row_key").alias(key_col))),
        row_key() == F.col(key_col),
        "anti",
    )
    return (
        deduplicated
        if sets.has_unique_ids
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _find_duplicate_groups(sets: ShingleSets, links: DataFrame) -> DataFrame:
    """Return the distinct sets in components with more than one row, each with its component's ``first_row``."""
    sets_with_root = left_join_null_safe(
        sets.distinct, F.col("set_id"), connected_components(links)
    )
    sets_with_root = sets_with_root.withColumn("root", F.coalesce("root", "set_id"))
    components = sets_with_root.groupBy("root").agg(
        *to_aliased_columns({"first_row": "min(first_row)", "n_rows": "sum(copies)"})
    )
    return sets_with_root.drop("first_row").join(
        broadcast_if_small(components.where("n_rows > 1")), "root"
    )
