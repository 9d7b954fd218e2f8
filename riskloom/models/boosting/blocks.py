"""Executor-side boosting logic: store binned rows in blocks and aggregate their gradients."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from riskloom.models.boosting.binning import Binning
from riskloom.models.boosting.bundles import Bundles, bundles_of
from riskloom.models.boosting.tree import Candidates, Tree
from riskloom.models.passes import Batch

# Fixed-point scale for gradients. Integer sums are exact, so the trees do not depend on
# partitioning or task completion order.
GRADIENT_SCALE = 2**16
# A gradient and a hessian are packed into one 64-bit integer while their sums stay below this limit.
PACKED_LIMIT = 2**31
# Batches that reach PACKED_LIMIT are halved recursively, down to about this many rows.
MIN_PACKED_ROWS = 10_000
# Large blocks amortise the overhead of each array operation, while small ones fit in the CPU cache.
BLOCK_ROWS = 50_000


class Block(NamedTuple):
    """Training rows as bundled bin codes (single- and multi-byte), labels, sampling keys and log-odds."""

    narrow: np.ndarray
    wide: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def start(cls, binning: Binning, batch: Batch) -> "Block":
        """Bin a batch of examples. Log-odds start at zero because the classes are balanced."""
        values, labels, sampling_keys = batch
        codes = bundles_of(binning.n_bins).encode(binning.apply(values))
        return cls(*codes, labels, sampling_keys, np.zeros(len(labels)))

    def codes(self) -> np.ndarray:
        """Return all codes as an array of shape (n_bundles, n_rows)."""
        return (
            np.vstack([self.narrow.T, self.wide.T]) if self.wide.size else self.narrow.T
        )


def joined(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate adjacent blocks, up to ``BLOCK_ROWS`` rows."""

    def concat_blocks(group: list[Block]) -> Block:
        return Block(
            *(np.asfortranarray(np.concatenate(column)) for column in zip(*group))
        )

    buffer = []
    for block in blocks:
        if buffer and sum(len(b.labels) for b in [*buffer, block]) > BLOCK_ROWS:
            yield concat_blocks(buffer)
            buffer = []
        buffer.append(block)
    if buffer:
        yield concat_blocks(buffer)


class _TreeRouter:
    """Routes rows through trees using (n_bundles, n_rows) codes. Decoded features are cached across trees."""

    def __init__(self, n_bins: tuple[int, ...], codes: np.ndarray):
        self._codes = codes
        self._bundles = bundles_of(n_bins)
        self._bins_of = cache(partial(self._bundles.decode, codes))

    def marks(self, tree: Tree, node_lookup: np.ndarray) -> np.ndarray:
        """Look up each row's leaf in ``node_lookup``, whose values range from 0 to the number of nodes."""
        if tree.suits_columns(n_rows := self._codes.shape[1]):
            return tree.select(self._bins_of, n_rows, node_lookup)
        return node_lookup.take(self._bundles.translate(tree).route(self._codes))

    def advanced(self, log_odds: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
        """Return the log-odds with the trees' predictions added."""
        for tree in trees:
            log_odds = log_odds + tree.value.take(
                self.marks(tree, np.arange(len(tree.left)))
            )
        return log_odds


def after_trees(
    n_bins: tuple[int, ...], trees: Sequence[Tree], blocks: Iterable[Block]
) -> Iterator[Block]:
    """Yield each block with the trees' predictions added to its log-odds."""
    for block in blocks:
        yield block._replace(
            log_odds=_TreeRouter(n_bins, block.codes()).advanced(block.log_odds, trees)
        )


class TreeSample(NamedTuple):
    """The feature subset, row subsample and class weights used to fit one tree.

    A row is sampled if its sampling key (``Block.tickets``) times the odd ``multiplier``, modulo 2**64,
    is at most ``limit``.
    """

    candidates: Candidates
    class_weights: tuple[float, float]
    multiplier: np.uint64
    limit: np.uint64


class HistogramPass(NamedTuple):
    """Builds histograms for ``leaves``, first applying the ``recent`` trees not yet included in the blocks."""

    n_bins: tuple[int, ...]
    draw: TreeSample
    tree: Tree
    leaves: Sequence[int]
    recent: Sequence[Tree] = ()

    def __call__(self, blocks: Iterable[Block]) -> list[np.ndarray]:
        """Aggregate one partition into integer (gradient, hessian) sums."""
        candidates, _, multiplier, limit = self.draw
        histograms = _Histograms(bundles_of(self.n_bins), candidates, len(self.leaves))
        node_to_slot = np.full(len(self.tree.left), len(self.leaves))
        node_to_slot[self.leaves] = np.arange(len(self.leaves))
        for block in blocks:
            codes = block.codes()
            labels = block.labels
            log_odds = block.log_odds
            slots = _TreeRouter(self.n_bins, codes).marks(self.tree, node_to_slot)
            row_indices = np.flatnonzero(
                (slots < len(self.leaves)) & (block.tickets * multiplier <= limit)
            )
            if len(row_indices) < len(slots):
                columns = slots, codes, labels, log_odds
                slots, codes, labels, log_odds = (
                    column.take(row_indices, axis=-1) for column in columns
                )
            log_odds = _TreeRouter(self.n_bins, codes).advanced(log_odds, self.recent)
            histograms.add(
                slots.astype(np.int64), codes, *self._derivatives(labels, log_odds)
            )
        return [histograms.pairs()]

    def _derivatives(
        self, labels: np.ndarray, log_odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each row's fixed-point gradient and hessian of the weighted log-loss."""
        probability = sigmoid(log_odds)
        weight = GRADIENT_SCALE * np.take(self.draw.class_weights, labels)
        gradient = np.rint(weight * (probability - labels))
        hessian = np.maximum(np.rint(weight * probability * (1 - probability)), 1)
        return gradient.astype(np.int64), hessian.astype(np.int64)


def run_passes(
    passes: Sequence[HistogramPass], blocks: Iterable[Block]
) -> list[np.ndarray]:
    """Run several histogram passes over a partition, reading it only once."""
    blocks = list(blocks)
    return [sums for hist_pass in passes for sums in hist_pass(blocks)]


class _Histograms:
    """Accumulates exact gradient and hessian sums per leaf slot and bin.

    Both are packed into one integer so they can be added together, and unpacked before either can overflow.
    """

    def __init__(self, bundles: Bundles, candidates: Candidates, n_slots: int):
        self._bundles = bundles
        self._features = candidates.features
        bundle_indices = bundles.holding(candidates.features)
        self._columns = list(
            zip(bundle_indices.tolist(), bundles.starts[bundle_indices].tolist())
        )
        self._sums = np.zeros((n_slots, candidates.n_bins.sum(), 2), np.int64)
        self._packed = np.zeros((n_slots, bundles.sizes.sum()), np.int64)
        self._load = 0

    def add(
        self,
        slots: np.ndarray,
        codes: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        """Add a batch of rows to the histograms."""
        sum_bound = max(np.abs(gradient).sum(), hessian.sum())
        if sum_bound >= PACKED_LIMIT and len(slots) > MIN_PACKED_ROWS:
            for half in (slice(len(slots) // 2), slice(len(slots) // 2, None)):
                self.add(slots[half], codes[:, half], gradient[half], hessian[half])
            return
        if sum_bound >= PACKED_LIMIT:
            for component, values in enumerate((gradient, hessian)):
                histogram = np.zeros_like(self._packed)
                self._scatter(histogram, slots, codes, values)
                self._sums[..., component] += self._bundles.by_bin(
                    histogram, self._features
                )
            return
        if self._load + sum_bound >= PACKED_LIMIT:
            self._part()
        self._load += sum_bound
        self._scatter(self._packed, slots, codes, (gradient << 32) + hessian)

    def pairs(self) -> np.ndarray:
        """Return each slot's interleaved gradient and hessian sums, downcast to int32 if they fit."""
        self._part()
        pairs = self._sums.reshape(len(self._sums), -1)
        return (
            pairs.astype(np.int32) if max(-pairs.min(), pairs.max()) < 2**31 else pairs
        )

    def _scatter(
        self,
        histogram: np.ndarray,
        slots: np.ndarray,
        codes: np.ndarray,
        values: np.ndarray,
    ) -> None:
        flat = histogram.ravel()
        slot_offsets = slots * histogram.shape[1]
        for bundle, start in self._columns:
            np.add.at(flat[start:], slot_offsets + codes[bundle], values)

    def _part(self) -> None:
        packed = self._bundles.by_bin(self._packed, self._features)
        self._sums[..., 0] += packed >> 32
        self._sums[..., 1] += packed & (2**32 - 1)
        self._packed[:], self._load = 0, 0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def integers_to_complex(pairs: np.ndarray) -> np.ndarray:
    """Convert merged fixed-point sums to complex numbers (real: gradient, imaginary: hessian)."""
    return (pairs / GRADIENT_SCALE).view(complex)
