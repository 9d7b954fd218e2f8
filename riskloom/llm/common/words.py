"""Tokenize a batch of UTF-8 texts into hashed words without allocating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.llm.common.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    ranges,
    hash_uint64,
)

SPACE = ord(" ")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte translation tables that map separators to spaces; all but the first also lowercase A-Z.
# Non-ASCII characters are always treated as word characters.
CASED_NON_WHITESPACE_TABLE = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
NON_WHITESPACE_TABLE = CASED_NON_WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = re.sub(rb"[^0-9a-z\x80-\xFF]", b" ", NON_WHITESPACE_TABLE)
ALPHABETIC_TABLE = re.sub(rb"[^a-z\x80-\xFF]", b" ", NON_WHITESPACE_TABLE)


def eight_byte_windows(data: bytes | np.ndarray) -> np.ndarray:
    """Return a sliding-window view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words at each start index."""
    combined = hashes[starts]
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset:][starts]
    return hash_uint64(combined)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text ``i`` start at ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], translation_table: bytes = NON_WHITESPACE_TABLE
    ) -> "Words":
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_space = np.frombuffer(data, np.uint8) == SPACE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all of its bytes in eight-byte chunks."""
        hashes = hash_uint64(self.read(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        byte_offsets = 8 * ranges(1, n_extra_chunks)
        chunk_hashes = hash_uint64(
            self.read(
                self.starts[word_idx] + byte_offsets,
                self.lengths[word_idx] - byte_offsets,
            )
        )
        hashes[long_words] += sum_segments(
            hash_uint64(chunk_hashes + byte_offsets.view(np.uint64)), n_extra_chunks
        )
        return hash_uint64(hashes)

    def read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes (at least one, capped at eight) at each position as an integer."""
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        return eight_byte_windows(self.data)[positions] << excess_bits.view(np.uint64)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every shingle of ``width`` words within each text."""
        shingle_starts = ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return shingle_starts, hash_ngrams(self.hashes, shingle_starts, width)
