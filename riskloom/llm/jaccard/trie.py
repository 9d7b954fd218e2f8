"""Join one tile by building a path-compressed trie of its indexed sets and probing it in vectorised batches."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa

from riskloom.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)

LINKS_SCHEMA = "node long, root long, n_links long"
# Probe sets are batched to keep the token-by-probe matrix within this many cells.
MAX_MATRIX_CELLS = 1 << 21


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming edge tokens, the sets that end at it, and pruning bounds for its subtree."""

    edge: np.ndarray
    ends: list[int]
    least_size: int
    # Upper bound on the margin any set in the subtree can add: remaining weight less size, scaled as in ``_probe_trie``.
    best_prospect: int
    children: list["_Node"] = field(default_factory=list)


def join_tile(indexed: pa.Table, probes: pa.Table, threshold: Fraction) -> pa.Table:
    """Match each probe set against the indexed sets that precede it in (size, id) order.

    Returns one row per matched set, with the minimum set id in its connected component within the tile
    (``root``) and the total copies of the sets it matches (``n_links``).
    """
    sets = pa.concat_tables([indexed, probes])
    set_ids, sizes, copies = (
        sets[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    token_lists = sets["tokens"].combine_chunks()
    lengths = token_lists.value_lengths().to_numpy()
    ranks, tokens, weights = (
        token_lists.flatten().field(name).to_numpy()
        for name in ("rank", "token", "weight")
    )
    _, first_indices, tokens = np.unique(tokens, return_index=True, return_inverse=True)
    tokens = np.argsort(np.argsort(ranks[first_indices], kind="stable"))[tokens]
    offsets = lengths_to_offsets(lengths)
    set_indices = lengths_to_segment_ids(lengths)
    roots = _build_trie(len(indexed), tokens, weights, lengths, sizes, threshold)

    nodes, node_indices = np.unique(set_ids, return_inverse=True)
    components = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    batch_size = max(MAX_MATRIX_CELLS // len(first_indices), 1)
    for start in range(len(indexed), len(sets), batch_size):
        end = min(start + batch_size, len(sets))
        probe_weights = np.zeros((len(first_indices), end - start), np.int32)
        batch_slice = slice(offsets[start], offsets[end])
        probe_weights[tokens[batch_slice], set_indices[batch_slice] - start] = weights[
            batch_slice
        ]
        for set_idx, matches in _probe_trie(
            roots, probe_weights, sizes[start:end], sizes, threshold
        ):
            matches = matches + start
            size_diffs = sizes[matches] - sizes[set_idx]
            matches = matches[
                (size_diffs > 0)
                | (size_diffs == 0) & (set_ids[matches] > set_ids[set_idx])
            ]
            n_links[node_indices[matches]] += copies[set_idx]
            n_links[node_indices[set_idx]] += copies[matches].sum()
            to_merge = np.unique(components[node_indices[np.append(matches, set_idx)]])
            if len(to_merge) > 1:
                components[np.isin(components, to_merge)] = to_merge[0]
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": nodes[components[is_linked]],
            "n_links": n_links[is_linked],
        }
    )


def _build_trie(
    n_sets: int,
    tokens: np.ndarray,
    weights: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> list[_Node]:
    """Build a trie from the first ``n_sets`` sets and return its top-level nodes."""
    numerator, denominator = threshold.as_integer_ratio()
    offsets = lengths_to_offsets(lengths)
    cumulative_weights = lengths_to_offsets(weights)
    max_gains = (denominator + numerator) * sum_segments(
        weights, lengths
    ) - numerator * sizes
    paths = [
        tokens[offsets[set_idx] : offsets[set_idx + 1]].tolist()
        for set_idx in range(n_sets)
    ]
    roots: list[_Node] = []
    stack = [(roots, sorted(range(n_sets), key=paths.__getitem__), 0)]
    while stack:
        siblings, subtree_sets, depth = stack.pop()
        for _, members in groupby(subtree_sets, lambda set_idx: paths[set_idx][depth]):
            members = list(members)
            # The paths are sorted, so the common prefix of the first and last is shared by all of them.
            first = paths[members[0]]
            last = paths[members[-1]]
            prefix_len = depth + 1 if first is not last else len(first)
            while prefix_len < len(first) and first[prefix_len] == last[prefix_len]:
                prefix_len += 1
            start = offsets[members[0]]
            prefix_weight = (
                cumulative_weights[start + prefix_len] - cumulative_weights[start]
            )
            terminal_sets = [
                set_idx for set_idx in members if len(paths[set_idx]) == prefix_len
            ]
            max_gain = (
                max_gains[members].max() - (denominator + numerator) * prefix_weight
            )
            edge = tokens[start + depth : start + prefix_len]
            siblings.append(_Node(edge, terminal_sets, sizes[members].min(), max_gain))
            stack.append(
                (siblings[-1].children, members[len(terminal_sets) :], prefix_len)
            )
    return roots


def _probe_trie(
    roots: list[_Node],
    probe_weights: np.ndarray,
    probe_sizes: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed sets with the probe sets that match them. ``probe_weights`` is a token-by-probe matrix.

    Two sets match if ``(denominator + numerator) * overlap >= numerator * (probe_size + indexed_size)``,
    where the threshold is ``numerator / denominator``. A probe's *margin* is the left-hand side
    accumulated so far, minus ``numerator * probe_size``.
    """
    numerator, denominator = threshold.as_integer_ratio()
    overlap_scale = np.int64(denominator + numerator)
    remaining = probe_weights.sum(axis=0, dtype=np.int32) - probe_weights.cumsum(
        axis=0, dtype=np.int32
    )
    stack = [
        (node, np.arange(len(probe_sizes)), -numerator * probe_sizes) for node in roots
    ]
    while stack:
        node, active, margin = stack.pop()
        margin = (
            margin
            + overlap_scale
            * probe_weights[node.edge].sum(axis=0, dtype=np.int32)[active]
        )
        max_probe_gain = (
            overlap_scale * remaining[node.edge[-1], active]
            - numerator * node.least_size
        )
        can_match = margin + np.minimum(max_probe_gain, node.best_prospect) >= 0
        if can_match.any():
            active, margin = active[can_match], margin[can_match]
            yield from (
                (set_idx, active[margin >= numerator * sizes[set_idx]])
                for set_idx in node.ends
            )
            stack += [(child, active, margin) for child in node.children]
