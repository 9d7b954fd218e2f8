"""The boosting loop. Each tree is fitted to the gradients of the ensemble built so far.

A tree needs at most one pass over the rows per level, in which tasks aggregate fixed-size histograms. The
same passes grow the next tree speculatively, so it can skip the levels that were predicted correctly.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, zip_longest

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskloom.concurrency import run_concurrently
from riskloom.lending import DEFAULT_SEED
from riskloom.models.base import Examples
from riskloom.models.boosting.binning import MAX_BINS, Binning, value_counts
from riskloom.models.boosting.blocks import (
    Block,
    TreeSample,
    HistogramPass,
    after_trees,
    integers_to_complex,
    joined,
    run_passes,
)
from riskloom.models.boosting.model import BoostedTrees
from riskloom.models.boosting.stopping import (
    METRICS,
    PATIENCE,
    ValidationCurve,
    best_rounds,
    stopping_round,
)
from riskloom.models.boosting.tree import Growth, Tree, TreeShape
from riskloom.models.passes import cache_blocks, run_promptly, sum_partitions
from riskloom.operators.sampling import class_weights, stratified_split
from riskloom.settings import require_settings, require_fractions
from riskloom.sources.storage import shared_folder

# Fitted trees are applied to the cached log-odds in batches, and periodic checkpoints truncate the lineage.
TREES_PER_REFRESH = 5
REFRESHES_PER_CHECKPOINT = 10
# Below this row count, launching another task and merging its histograms costs more than it saves.
MIN_ROWS_PER_TASK = 50_000
# Above this many rows per task, building speculative histograms costs more than the jobs it saves.
MAX_SPECULATION_ROWS = 200_000
# A speculative tree is rarely correct beyond this depth.
SPECULATION_DEPTH = 7


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted trees that minimise log-loss with balanced class weights.

    Attributes:
        max_rounds: The number of trees, unless training stops early.
        row_fraction: The fraction of rows sampled for each tree.
        feature_fraction: The fraction of features sampled for each tree.
        max_bins: The maximum number of quantile bins per ordered feature.
        weighting: The weighting scheme passed to :func:`riskloom.operators.sampling.class_weights`.
        unordered_categories: Split category codes into two arbitrary subsets instead of by threshold.
        stop_on: The early stopping metric, 'auc' or 'log_loss'. Training stops after ``patience`` rounds
            without improvement on the validation set and keeps the trees up to the earliest best round.
    """

    max_rounds: int = 1000
    learning_rate: float = 0.05
    shape: TreeShape = TreeShape()
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    max_bins: int = MAX_BINS
    weighting: str = "balanced"
    unordered_categories: bool = False
    stop_on: str | None = None
    patience: int = PATIENCE
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_settings(self, "at least 0", lambda value: value >= 0, "seed")
        require_settings(
            self, "at least 1", lambda value: value >= 1, "max_rounds", "patience"
        )
        require_settings(self, "at least 2", lambda value: value >= 2, "max_bins")
        require_fractions(self, "learning_rate", "row_fraction", "feature_fraction")
        require_settings(self, f"one of {METRICS}", METRICS.__contains__, "stop_on")
        class_weights(1, 1, self.weighting)

    def fit(
        self, training: Examples, validation: Examples | None = None
    ) -> BoostedTrees:
        """Fit the trees. Early stopping holds out 20% of ``training`` if no validation set is given."""
        if self.stop_on and validation is None:
            rows = stratified_split(training.rows, seed=self.seed + 1)
            examples = Examples(rows, training.features, training.categorical)
            return self.fit(
                examples.where("split = 'train'"),
                examples.where("split = 'validation'"),
            )

        weights = class_weights(*training.class_sizes, self.weighting)
        unordered = tuple(training.categorical if self.unordered_categories else [])
        binning = training.shared(_fit_binning, unordered, self.max_bins)
        draws = self._draws(binning, weights)
        with closing(_TrainingRows(training, binning, self)) as rows:
            if not self.stop_on:
                return BoostedTrees(binning, rows.boost(list(draws)))
            return BoostedTrees(
                binning,
                self._boost_until_stalled(rows, draws, binning, validation.rows),
            )

    def _boost_until_stalled(
        self,
        rows: "_TrainingRows",
        draws: Iterator[TreeSample],
        binning: Binning,
        validation: DataFrame,
    ) -> list[Tree]:
        """Boost with early stopping and return the trees up to the best round.

        Validation runs concurrently with fitting the next few trees.
        """

        def boost(n_trees: int) -> list[Tree]:
            samples = list(islice(draws, n_trees))
            return rows.boost(samples) if samples else []

        curve = ValidationCurve(validation, binning, self.stop_on)
        trees = []
        lookahead = []
        stop_round = None
        while stop_round is None and (
            batch := lookahead
            + boost(self._trees_to_next_check(curve.values) - len(lookahead))
        ):
            trees += batch
            evaluate = partial(curve.extend, batch)
            fit_lookahead = partial(boost, self.patience // 5)
            metric_values, lookahead = run_concurrently(
                validation.sparkSession, evaluate, fit_lookahead
            )
            stop_round = stopping_round(metric_values, self.patience)
        return trees[: best_rounds(curve.values[:stop_round])[-1]]

    def _draws(
        self, binning: Binning, weights: tuple[float, float]
    ) -> Iterator[TreeSample]:
        """Yield the feature and row sample for each boosting round."""
        n_features = len(binning.features)
        n_sampled = max(1, round(self.feature_fraction * n_features))
        limit = np.uint64(int(self.row_fraction * 2**64) - 1)
        for round_index in range(self.max_rounds):
            rng = np.random.default_rng([self.seed, round_index])
            features = np.sort(rng.choice(n_features, n_sampled, replace=False))
            multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
            yield TreeSample(binning.candidates(features), weights, multiplier, limit)

    def _trees_to_next_check(self, metric_values: Sequence[float | None]) -> int:
        """Return the number of trees to fit before the next evaluation.

        Early stopping cannot trigger until ``patience`` rounds after the best one.
        """
        best_round = best_rounds(metric_values)[-1] if metric_values else 1
        return max(
            best_round + self.patience - len(metric_values), self.patience // 5, 1
        )


class _TrainingRows:
    """The binned training rows with their current log-odds, cached across the cluster.

    Recovery from executor loss replays at most the trees since the last checkpoint in the shared folder.
    """

    _open: set["_TrainingRows"] = set()

    def __init__(
        self, examples: Examples, binning: Binning, settings: GradientBoosting
    ):
        shared_folder(examples.rows.sparkSession)
        self._settings = settings
        self._n_bins = binning.n_bins
        max_partitions = max(
            2, math.ceil(sum(examples.class_sizes) / MIN_ROWS_PER_TASK)
        )
        self._blocks = cache_blocks(
            examples, partial(Block.start, binning), max_partitions, joined
        )
        self._is_small = (
            sum(examples.class_sizes)
            <= MAX_SPECULATION_ROWS * self._blocks.getNumPartitions()
        )
        self._outdated: list[RDD] = []
        self._recent: list[Tree] = []
        self._n_refreshes = 0
        self._open.add(self)

    def boost(self, draws: list[TreeSample]) -> list[Tree]:
        """Fit one additional tree per sample in ``draws``."""
        if self._blocks.getNumPartitions() == 1:
            # A single partition's sums are already global, so skip the driver round trip at each level.
            boost = partial(_boost, self._settings, self._n_bins, self._recent, draws)
            trees = self._blocks.mapPartitions(boost).collect()
            self._add(trees)
            return trees
        trees = []
        for tree in _fit_speculatively(
            self._settings, self._n_bins, draws, self._run, self._may_draft
        ):
            trees.append(tree)
            self._add([tree])
        return trees

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._open.discard(self)
        for blocks in [*self._outdated, self._blocks]:
            blocks.unpersist()

    def _may_draft(self) -> bool:
        """Return whether to speculate. This needs idle cores, and concurrent model fits leave none."""
        return self._is_small and len(self._open) == 1

    def _run(self, *passes: HistogramPass) -> list[np.ndarray]:
        passes = [
            hist_pass._replace(recent=[*self._recent, *hist_pass.recent])
            for hist_pass in passes
        ]
        return sum_partitions(self._blocks, partial(run_passes, passes))

    def _add(self, trees: list[Tree]) -> None:
        """Register fitted trees so that later passes include them when computing gradients."""
        while self._outdated:
            self._outdated.pop().unpersist()
        self._recent += trees
        if len(self._recent) >= TREES_PER_REFRESH:
            self._outdated.append(self._blocks)
            refresh = partial(after_trees, self._n_bins, self._recent)
            refreshed = self._blocks.mapPartitions(partial(run_promptly, refresh))
            self._blocks, self._recent = (
                refreshed.persist(StorageLevel.MEMORY_AND_DISK),
                [],
            )
            if self._n_refreshes % REFRESHES_PER_CHECKPOINT == 0:
                self._blocks.checkpoint()
            self._n_refreshes += 1


def _count_feature_values(examples: Examples) -> tuple[DataFrame, int]:
    return value_counts(examples.rows, examples.features), examples.rows.count()


def _fit_binning(
    examples: Examples, unordered: tuple[str, ...], max_bins: int
) -> Binning:
    return Binning.from_counts(
        *examples.shared(_count_feature_values), examples.features, unordered, max_bins
    )


def _fit_tree(
    settings: GradientBoosting,
    n_bins: tuple[int, ...],
    sample: TreeSample,
    run_pass: Callable[[HistogramPass], list[np.ndarray]],
) -> Tree:
    def build_histograms(tree: Tree, leaves: list[int]) -> np.ndarray:
        return integers_to_complex(
            *run_pass(HistogramPass(n_bins, sample, tree, leaves))
        )

    return _apply_learning_rate(
        settings, settings.shape.grow(sample.candidates, build_histograms)
    )


def _fit_speculatively(
    settings: GradientBoosting,
    n_bins: tuple[int, ...],
    draws: list[TreeSample],
    run_job: Callable[..., list[np.ndarray]],
    can_speculate: Callable[[], bool],
) -> Iterator[Tree]:
    """Fit one tree per sample. ``run_job`` runs passes in one job, applying all trees yielded so far.

    Each tree changes the gradients only slightly, so the next tree is grown speculatively in the same jobs,
    on its own row and feature sample, using the current tree's speculative version as an approximation.
    Every final split is still chosen from exact sums.
    """
    shape, speculative_tree = settings.shape, None
    # Leaves at the last level need no histograms, so speculation stops one level earlier.
    speculative_shape = replace(
        shape,
        max_depth=min(SPECULATION_DEPTH, max((shape.max_depth or math.inf) - 1, 1)),
    )
    for sample, next_sample in zip_longest(draws, draws[1:]):
        grower = Growth(shape, sample.candidates, speculative_tree)
        next_grower = (
            Growth(speculative_shape, next_sample.candidates)
            if next_sample and can_speculate()
            else None
        )
        approx_trees = (
            [_apply_learning_rate(settings, speculative_tree)]
            if speculative_tree
            else []
        )
        while grower.wanted:
            passes = {grower: HistogramPass(n_bins, sample, grower.tree, grower.wanted)}
            if next_grower and next_grower.wanted:
                passes[next_grower] = HistogramPass(
                    n_bins,
                    next_sample,
                    next_grower.tree,
                    next_grower.wanted,
                    approx_trees,
                )
            for active_grower, pairs in zip(
                passes, run_job(*passes.values()), strict=True
            ):
                active_grower.add(integers_to_complex(pairs))
        speculative_tree = next_grower.tree if next_grower else None
        yield _apply_learning_rate(settings, grower.tree)


def _apply_learning_rate(settings: GradientBoosting, tree: Tree) -> Tree:
    return tree._replace(value=settings.learning_rate * tree.value)


def _boost(
    settings: GradientBoosting,
    n_bins: tuple[int, ...],
    recent: list[Tree],
    draws: list[TreeSample],
    blocks: Iterable[Block],
) -> Iterator[Tree]:
    for sample in draws:
        blocks = list(after_trees(n_bins, recent, blocks))
        recent = [
            _fit_tree(settings, n_bins, sample, lambda hist_pass: hist_pass(blocks))
        ]
        yield from recent
