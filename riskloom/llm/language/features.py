"""Word features for language identification: affixes, byte n-grams and lexicon entries."""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.common.arrays import (
    GOLDEN_RATIO_64,
    SortedHashes,
    lengths_to_segment_ids,
    sum_segments,
    ranges,
    hash_uint64,
)
from riskloom.llm.common.words import Words

FEATURE_BITS = 17
N_FEATURES = 1 << FEATURE_BITS
NGRAM_BYTES = (2, 3, 4)
AFFIX_BYTES = (2, 4, 6)
LEXICON_MIN_COUNT = 3
# A lexicon entry encodes a word's most frequent language and how many of these thresholds its share meets.
PURITY_THRESHOLDS = (0.6, 0.9)


@dataclass(frozen=True)
class Lexicon:
    """A lookup table of frequent training words. The last entry is for out-of-vocabulary words."""

    words: SortedHashes
    entries: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray, n_languages: int) -> "Lexicon":
        unique_hashes, frequencies = np.unique(hashes, return_counts=True)
        words = SortedHashes(unique_hashes[frequencies >= LEXICON_MIN_COUNT])
        counts = np.zeros((len(words) + 1, max(n_languages, 1)), np.int64)
        np.add.at(counts, (words.find(hashes), labels), 1)
        purity = np.searchsorted(
            PURITY_THRESHOLDS, counts.max(axis=1) / counts.sum(axis=1).clip(1), "right"
        )
        entries = 1 + counts.argmax(axis=1) * (len(PURITY_THRESHOLDS) + 1) + purity
        entries[-1] = 0
        return cls(words, entries.astype(np.uint64))


class WordFeatures:
    """Hashed features for a sequence of words, computed once per distinct word."""

    def __init__(self, words: Words, lexicon: Lexicon):
        unique_hashes, self._kind_of_word = np.unique(words.hashes, return_inverse=True)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[self._kind_of_word] = np.arange(len(words.hashes))
        starts = words.starts[word_indices]
        lengths = words.lengths[word_indices]
        affix_lengths = [np.minimum(lengths, n_bytes) for n_bytes in AFFIX_BYTES]
        per_word = [
            lexicon.entries[lexicon.words.find(unique_hashes)],
            *(words.read(starts, affix_len) for affix_len in affix_lengths),
            *(
                words.read(starts + lengths - affix_len, affix_len)
                for affix_len in affix_lengths
            ),
        ]
        # N-grams begin at the space before the word and end no later than the space after it.
        self._n_positions = lengths + 1
        positions = ranges(starts - 1, self._n_positions)
        remaining_bytes = np.repeat(starts + lengths + 1, self._n_positions) - positions
        per_position = [
            words.read(positions, np.minimum(remaining_bytes, n_bytes))
            for n_bytes in NGRAM_BYTES
        ]
        salts = hash_uint64(
            np.arange(len(per_word) + len(per_position), dtype=np.uint64)
        )
        feature_ids = [
            ((values.byteswap() + salt) * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS).view(
                np.int64
            )
            for values, salt in zip(per_word + per_position, salts)
        ]
        self._per_word = feature_ids[: len(per_word)]
        self._per_position = feature_ids[len(per_word) :]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each word and language."""
        position_scores = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self._per_position
        )
        scores = sum_segments(position_scores, self._n_positions)
        scores += sum(
            weights.take(feature_ids, axis=0) for feature_ids in self._per_word
        )
        return scores.take(self._kind_of_word, axis=0)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` by feature and language."""
        totals = np.zeros((values.shape[1], N_FEATURES), np.float32)
        word_ids = lengths_to_segment_ids(self._n_positions)
        for lang_totals, lang_values in zip(totals, values.T):
            word_sums = np.bincount(self._kind_of_word, lang_values)
            for features, weights in (
                (self._per_word, word_sums),
                (self._per_position, word_sums[word_ids]),
            ):
                lang_totals += sum(
                    np.bincount(feature_ids, weights, N_FEATURES)
                    for feature_ids in features
                )
        return totals.T
