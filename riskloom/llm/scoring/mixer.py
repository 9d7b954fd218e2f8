"""Online stage of the byte model: gated logistic mixing followed by an adaptive probability map (APM).

The predictions for a bit are combined as a weighted sum of log-odds. The weight set is selected by the byte's
position in its word and the bit's position in its byte. The APM then corrects the sum based on its confidence.
Every text starts from the same weights and APM, and both take a gradient step after each block of bytes. A
text's score is therefore independent of other texts, and many texts can be processed as a vectorized batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.common.arrays import slice_by_cost, lengths_to_offsets, ranges
from riskloom.llm.scoring.predictors import (
    FILL,
    HISTORY,
    LOG_ODDS_UNIT,
    N_CONTEXTS,
    LogOddsCache,
    Predictors,
    pad_texts,
    extract_byte_histories,
)

BLOCK_BYTES, TILE_BYTES = 256, 8
TEXTS_IN_STEP = 48
# Small enough that the blocks' log-odds are still in the CPU cache when they are mixed.
BLOCKS_PREDICTED_AT_ONCE = 144
N_GATES = 6
# Mixed log-odds are clipped to this magnitude. The APM has one correction per integer from 1 to this value.
MAX_LOG_ODDS = 15
MIXER_RATE, MAP_RATE = 0.001, 0.005
MAX_STEP = 0.1


@dataclass
class Mixer:
    """Mixing ``weights`` indexed by context, gate and bit, and APM ``corrections`` indexed by confidence."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def even(cls) -> "Mixer":
        """Create a mixer with uniform weights and zero corrections."""
        weights = np.full((N_CONTEXTS, N_GATES, 8), 1 / N_CONTEXTS, np.float32)
        return cls(weights, np.zeros(MAX_LOG_ODDS, np.float32))

    def code_lengths(
        self, texts: list[bytes], predictors: Predictors, learn: bool = False
    ) -> np.ndarray:
        """Return the code length of each text in bits, including its end marker.

        If ``learn`` is set, update the mixer after each batch to the mean of the per-text adapted parameters.
        """
        data, starts, n_blocks = pad_texts(texts, BLOCK_BYTES)
        blocks = sliding_window_view(data, HISTORY + BLOCK_BYTES)
        longest_first = np.argsort(-n_blocks, kind="stable")
        bits = np.zeros(len(texts))
        batches = np.split(
            longest_first, range(TEXTS_IN_STEP, len(texts), TEXTS_IN_STEP)
        )
        steps = [
            starts[batch[n_blocks[batch] > block]] + block * BLOCK_BYTES
            for batch in batches
            for block in range(n_blocks[batch[0]])
        ]
        cache = LogOddsCache(
            predictors,
            len(data),
            max(BLOCKS_PREDICTED_AT_ONCE, TEXTS_IN_STEP) * BLOCK_BYTES,
        )
        predictions = _predict_steps(blocks, steps, cache)
        for batch in batches:
            weights = np.tile(self.weights[:, None], (1, len(batch), 1, 1))
            corrections = np.tile(self.corrections, (len(batch), 1))
            # The APM is an odd function, so the probabilities of a bit's two values still sum to 1.
            apms = np.hstack(
                [
                    -corrections[:, ::-1],
                    np.zeros((len(batch), 1), np.float32),
                    corrections,
                ]
            )
            for entries, n_tiles in islice(predictions, n_blocks[batch[0]]):
                active = slice(len(n_tiles))
                bits[batch[active]] += _encode_and_update(
                    cache.log_odds(entries), n_tiles, weights[:, active], apms[active]
                )
            if learn:
                self.weights, self.corrections = weights.mean(axis=1), apms[
                    :, -MAX_LOG_ODDS:
                ].mean(axis=0)
        return bits + [8 * (len(text) + 1) for text in texts]


class _Tiles(NamedTuple):
    """Bytes grouped into tiles by block and gate, so that all bytes in a tile use the same weights.

    A tile is a column of cache entries in ``cases``, padded with the zero log-odds entry. ``counts`` holds the
    number of tiles per block and gate (at least one), and ``offsets`` holds the index of each block's first tile.
    """

    cases: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, blocks: np.ndarray, cache: LogOddsCache) -> "_Tiles":
        """Build tiles from blocks that are each prefixed with their history bytes."""
        histories = extract_byte_histories(np.append(blocks, blocks[0, :HISTORY]))
        history, word_pos, current = (
            values.reshape(blocks.shape)[:, :-HISTORY].ravel() for values in histories
        )
        # Padding sorts after the last gate and is excluded.
        gates = np.minimum(word_pos, N_GATES - 1)
        gates[current == ord(FILL)] = N_GATES
        entries = cache.of(history, word_pos, current).take(
            np.argsort(gates, kind="stable")
        )
        run_ids = (
            np.int64(len(blocks)) * gates.reshape(len(blocks), -1)
            + np.arange(len(blocks))[:, None]
        )
        sizes = np.bincount(run_ids.ravel(), minlength=N_GATES * len(blocks))[
            : N_GATES * len(blocks)
        ]
        ends, sizes = (
            values.reshape(N_GATES, -1).T.ravel() for values in (sizes.cumsum(), sizes)
        )
        counts = np.maximum(-(-sizes // TILE_BYTES), 1)
        tile_starts = (ends - sizes).repeat(counts) + TILE_BYTES * ranges(0, counts)
        positions = tile_starts + np.arange(TILE_BYTES)[:, None]
        entries = entries.take(positions, mode="clip") * (
            positions < ends.repeat(counts)
        )
        return cls(
            entries, counts.reshape(-1, N_GATES), lengths_to_offsets(counts)[::N_GATES]
        )


def _predict_steps(
    blocks: np.ndarray, steps: list[np.ndarray], cache: LogOddsCache
) -> Iterator[tuple]:
    """For each step (an array of block indices), yield tiled cache entries and tile counts by block and gate."""
    sizes = list(map(len, steps))
    for chunk in slice_by_cost(sizes, BLOCKS_PREDICTED_AT_ONCE):
        tiles = _Tiles.of(blocks[np.concatenate(steps[chunk])], cache)
        for start, stop in pairwise(lengths_to_offsets(sizes[chunk])):
            yield tiles.cases[
                :, tiles.offsets[start] : tiles.offsets[stop]
            ], tiles.counts[start:stop]


def _encode_and_update(
    log_odds: np.ndarray, n_tiles: np.ndarray, weights: np.ndarray, apms: np.ndarray
) -> np.ndarray:
    """Encode one block of each text, then update ``weights`` and ``apms`` in place.

    Return code lengths in bits, minus the uniform cost of 8 bits per byte. All log-odds are expressed in
    favour of the observed bit.
    """
    inputs = np.float32(log_odds)
    text_widths = 8 * n_tiles.sum(axis=1)
    n_tiles = n_tiles.ravel()
    tile_weights = (
        (weights * LOG_ODDS_UNIT).reshape(N_CONTEXTS, -1, 8).repeat(n_tiles, axis=1)
    )
    mixed = np.einsum("cbt,ct->bt", inputs, tile_weights.reshape(N_CONTEXTS, -1))
    mixed.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=mixed)

    rounded = np.rint(mixed)
    rounded += np.arange(
        MAX_LOG_ODDS, apms.size, apms.shape[1], dtype=np.float32
    ).repeat(text_widths)
    apm_indices = rounded.astype(np.int64)
    errors = (-apms).take(apm_indices, out=rounded, mode="clip")
    errors -= mixed
    np.exp(errors, out=errors)
    inverse_probs = np.add(errors, 1, out=mixed)
    errors /= inverse_probs

    # View as complex numbers to sum the gradients of two bits in one operation.
    pairs = (
        np.einsum("cbt,bt->ct", inputs, errors)
        .reshape(tile_weights.shape)
        .view(np.complex64)
    )
    grads = (
        np.add.reduceat(pairs, n_tiles.cumsum() - n_tiles, axis=1)
        .view(np.float32)
        .reshape(weights.shape)
    )
    weights += (grads * (MIXER_RATE * LOG_ODDS_UNIT)).clip(-MAX_STEP, MAX_STEP)
    grads = np.zeros(apms.shape, np.float32)
    np.add.at(grads.ravel(), apm_indices.ravel(), errors.ravel())
    apms += (MAP_RATE * (grads - grads[:, ::-1])).clip(-MAX_STEP, MAX_STEP)
    bits = (
        np.log2(
            (inverse_probs[::2] * inverse_probs[1::2]).prod(axis=0, dtype=np.float64)
        )
        - TILE_BYTES
    )
    return np.add.reduceat(bits, text_widths.cumsum() - text_widths)
