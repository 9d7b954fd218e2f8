"""Distribute the Jaccard similarity join across tries of bounded size.

If two sets match at threshold ``t``, the suffix starting at their first common token covers at least ``t`` of
the larger set and ``2t / (1 + t)`` of the smaller. Tokens within these bounds form a set's *probe prefix* and
*index prefix*, respectively. Each set is indexed in one cluster (``home``), which also holds most of its likely
matches and is split into as many tries as needed. A set probes every trie in which its probe prefix overlaps
the index prefix of a set that precedes it in (size, id) order. Each pair is therefore compared at most once,
and a set is shuffled once per trie rather than once per token.

An oversized cluster usually consists of near-duplicates of one text. Its *dense group* holds the sets so close
to the cluster's majority tokens that an overlap bound guarantees their links, with no pairwise comparison.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import to_aliased_columns
from riskloom.llm.common.frames import broadcast_if_small, materialize_compacted
from riskloom.llm.jaccard.sets import ShingleSets
from riskloom.llm.jaccard.trie import LINKS_SCHEMA, join_tile

TRIE_TOKENS = 1 << 18
# Fixed cost of storing a set in a trie, added to its token count.
SET_OVERHEAD = 64
HOME_STEPS = 2


def find_links(sets: ShingleSets, trie_tokens: int, must_count: bool) -> DataFrame:
    """Return ``LINKS_SCHEMA`` edges with the same connected components as the full similarity graph.

    With ``must_count``, each set's ``n_links`` values sum to the total ``copies`` of the sets it matches.
    """
    numerator, denominator = sets.threshold.as_integer_ratio()
    prefixes = sets.ordered.selectExpr(
        "set_id",
        "size",
        f"size(tokens) + {SET_OVERHEAD} AS load",
        f"inline(filter(tokens, token -> token.rest * {denominator} >= size * {numerator}))",
    ).selectExpr(
        "set_id",
        "size",
        "load",
        "token",
        f"rest * {denominator + numerator} DIV {numerator} - size AS reach",
    )
    # ``reach`` is the maximum size of a matching set, given that this is the pair's first common token.
    index_prefixes = prefixes.where("reach >= size")
    clusters = _assign_clusters(index_prefixes)
    dense_links = _link_dense_clusters(sets, clusters, trie_tokens, must_count)
    hubs = dense_links.selectExpr("node AS set_id", "root AS hub")

    indexed = clusters.join(hubs, "set_id", "left").withColumn(
        "wing", F.xxhash64("hub")
    )
    indexed = _assign_slices(indexed, ["home", "wing"], trie_tokens)
    indexed = materialize_compacted(
        indexed.selectExpr("set_id", "wing", "xxhash64(home, wing, slice) AS trie")
    )
    probes = _route_probes(
        prefixes.join(hubs, "set_id", "left"), index_prefixes.join(indexed, "set_id")
    )
    return dense_links.unionByName(
        _join_tiles(sets, indexed, _assign_slices(probes, ["trie"], trie_tokens))
    )


def _assign_clusters(index_prefixes: DataFrame) -> DataFrame:
    """Assign each indexable set a cluster (``home``) by a few rounds of min-label propagation over shared tokens."""
    labelled = index_prefixes.withColumn("home", F.col("set_id"))
    for _ in range(HOME_STEPS):
        token_labels = broadcast_if_small(
            labelled.groupBy("token").agg(F.min("home").alias("home"))
        )
        clusters = (
            index_prefixes.join(token_labels, "token")
            .groupBy("set_id", "load")
            .agg(F.min("home").alias("home"))
        )
        labelled = index_prefixes.join(clusters, "set_id")
    return materialize_compacted(clusters)


def _link_dense_clusters(
    sets: ShingleSets, clusters: DataFrame, trie_tokens: int, must_count: bool
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` edges from each oversized cluster's dense group to its most representative set.

    Two sets that cover weights ``a`` and ``b`` of a core of weight ``c`` overlap by at least ``a + b - c``.
    This guarantees a match when their ``slack`` values sum to 0 or more, so all sets with non-negative slack
    match each other. If link counts are not required, the largest slack can also offset a negative one.
    """
    numerator, denominator = sets.threshold.as_integer_ratio()
    oversized = clusters.groupBy("home").agg(
        *to_aliased_columns({"n_sets": "count(*)", "total": "sum(load)"})
    )
    oversized = broadcast_if_small(oversized.where(F.col("total") > trie_tokens))
    set_tokens = (
        clusters.join(oversized, "home")
        .join(sets.ordered, "set_id")
        .selectExpr("*", "inline(tokens)")
    )
    core_tokens = (
        set_tokens.groupBy("home", "n_sets", "token", "weight")
        .count()
        .where("2 * count > n_sets")
    )
    core_tokens = broadcast_if_small(core_tokens.select("home", "token", "weight"))
    slacks = materialize_compacted(
        set_tokens.join(core_tokens, ["home", "token"], "semi")
        .groupBy("home", "set_id", "size", "copies")
        .agg(F.sum("weight").alias("held"))
        .join(
            broadcast_if_small(
                core_tokens.groupBy("home").agg(F.sum("weight").alias("core"))
            ),
            "home",
        )
        .withColumn(
            "slack",
            (denominator + numerator) * F.expr("2 * held - core")
            - 2 * numerator * F.col("size"),
        )
    )
    aggregations = {
        "hub": "max(struct(slack, set_id))",
        "n_rows": "sum(IF(slack >= 0, copies, 0))",
    }
    hubs = broadcast_if_small(
        slacks.groupBy("home").agg(*to_aliased_columns(aggregations))
    )
    dense_sets = slacks.join(hubs, "home").where(
        "slack >= 0" if must_count else "slack + hub.slack >= 0"
    )
    return dense_sets.selectExpr(
        "set_id AS node", "hub.set_id AS root", "n_rows - copies AS n_links"
    )


def _route_probes(probe_prefixes: DataFrame, index_prefixes: DataFrame) -> DataFrame:
    """Return the tries each set must probe, pruning whole groups (``wing``) first to limit join fan-out."""
    routes = index_prefixes.groupBy("token", "wing", "trie").agg(
        F.expr("min(struct(size, set_id)) AS first")
    )
    routes = broadcast_if_small(routes)
    group_routes = broadcast_if_small(
        routes.groupBy("token", "wing").agg(F.min("first").alias("first"))
    )
    can_link = "first < struct(size, set_id) AND first.size <= reach"
    return materialize_compacted(
        probe_prefixes.join(group_routes, "token")
        .where(f"{can_link} AND (hub IS NULL OR xxhash64(hub) <> wing)")
        .drop("first")
        .join(routes, ["token", "wing"])
        .where(can_link)
        .select("set_id", "load", "trie")
        .distinct()
    )


def _assign_slices(members: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Hash each set to a ``slice`` of its group, deriving ``n_slices`` from the group's load and ``capacity``."""
    counts = members.groupBy(*keys).agg(
        F.ceil(F.sum("load") / capacity).alias("n_slices")
    )
    return members.join(broadcast_if_small(counts), keys).selectExpr(
        "*", "pmod(xxhash64(set_id), n_slices) AS slice"
    )


def _join_tiles(sets: ShingleSets, indexed: DataFrame, probes: DataFrame) -> DataFrame:
    """Run the join per *tile*: one slice of a trie's probe sets paired with a replica of that trie."""
    tile_expr = "xxhash64(trie, slice) AS tile"
    replicas = indexed.join(probes.select("trie", "slice").distinct(), "trie")
    tiled = (
        replicas.selectExpr("set_id", tile_expr, "true AS resides")
        .union(probes.selectExpr("set_id", tile_expr, "false"))
        .repartition("set_id")
        .groupBy("set_id", "tile")
        .agg(
            *to_aliased_columns(
                {"is_resident": "any(resides)", "is_visitor": "NOT every(resides)"}
            )
        )
        .join(sets.ordered, "set_id")
    )
    threshold = sets.threshold

    def process_tile(table: pa.Table) -> pa.Table:
        return join_tile(
            table.filter(table["is_resident"]),
            table.filter(table["is_visitor"]),
            threshold,
        )

    return materialize_compacted(
        tiled.groupBy("tile").applyInArrow(process_tile, LINKS_SCHEMA)
    )
