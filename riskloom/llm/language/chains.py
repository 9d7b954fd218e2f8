"""The forward-backward algorithm, vectorised across label chains."""

import numpy as np

from riskloom.llm.common.arrays import lengths_to_offsets, ranges

# Longer texts are split evenly into chains, since distant words have little effect on a word's label.
CHAIN_WORDS = 128


class Chains:
    """The layout of concatenated texts split into chains, given each text's word count."""

    def __init__(self, n_words: np.ndarray):
        n_chains = -(-n_words // CHAIN_WORDS)
        divisors = np.repeat(n_chains, n_chains)
        lengths = (np.repeat(n_words, n_chains) + ranges(0, n_chains)) // divisors
        starts = lengths_to_offsets(lengths)[:-1]
        self.followers = ranges(starts + 1, lengths - 1)
        # Process words by chain position. Sorting longest first makes the active chains a prefix at each step.
        starts = starts[np.argsort(-lengths, kind="stable")]
        n_active = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        self._order = starts[ranges(0, n_active)] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        offsets = lengths_to_offsets(n_active).tolist()
        self._steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]

    def marginals(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal label probabilities per word and the expected count of each transition."""
        scores = np.ascontiguousarray(scores.take(self._order, axis=0).T)
        # Clip the scores to avoid slow subnormal arithmetic; the floor is too low to affect the result.
        emissions = np.exp(np.maximum(scores - scores.max(axis=0), -30))
        transition_factors = np.exp(transitions)
        forward = emissions / emissions.sum(axis=0)
        backward = np.ones_like(emissions)
        for prev, curr in self._steps:
            predicted = transition_factors.T @ forward[:, prev]
            emissions[:, curr] /= (predicted * emissions[:, curr]).sum(axis=0)
            forward[:, curr] = predicted * emissions[:, curr]
        pairwise_sums = np.zeros_like(transition_factors)
        for prev, curr in reversed(self._steps):
            weighted_backward = emissions[:, curr] * backward[:, curr]
            backward[:, prev] = transition_factors @ weighted_backward
            pairwise_sums += forward[:, prev] @ weighted_backward.T
        marginals = np.empty(scores.shape[::-1], scores.dtype)
        marginals[self._order] = (forward * backward).T
        return marginals, pairwise_sums * transition_factors
