"""Assess document quality with two heuristic rules and per-language perplexity bands.

Text with unusually high perplexity for its language is noise, and text with unusually low perplexity is
repetitive or widely duplicated in the corpus. The bands are Tukey's fences on the log perplexity, so no
documents are dropped from a corpus without such outliers.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common.arrays import GOLDEN_RATIO_64, argsort_hashes, sum_segments
from riskloom.llm.common.frames import (
    left_join_null_safe,
    broadcast_if_small,
    materialize_compacted,
)
from riskloom.llm.common.words import CASED_NON_WHITESPACE_TABLE, Words

SYMBOLS = b"#*$%&|<>"
STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
REPEAT_WINDOW = 3
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def compute_perplexity_bands(
    scored_df: DataFrame, iqr_multiplier: float, min_iqr: float = 0.05
) -> DataFrame:
    """Return ``(lang, band_low, band_high)``, the log perplexity bounds for each language.

    Quartiles are computed from a histogram to avoid gathering all of a language's scores in one task.
    ``min_iqr`` keeps a band from collapsing when most of a language's documents are duplicates of one text.
    """
    histogram = scored_df.groupBy(
        "lang", F.round("log_perplexity", 3).alias("level")
    ).count()
    quartiles = histogram.groupBy("lang").agg(
        F.percentile("level", [0.25, 0.75], F.col("count")).alias("q")
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(min_iqr))
    return quartiles.select(
        "lang", (q1 - margin).alias("band_low"), (q3 + margin).alias("band_high")
    )


def _compute_statistics(texts: list[bytes], words: Words) -> list:
    def count_matching_bytes(byte_values: bytes) -> np.ndarray:
        return np.array(
            [len(text) - len(text.translate(None, byte_values)) for text in texts]
        )

    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return [
        words.counts,
        sum_segments(words.lengths, words.counts)
        - count_matching_bytes(_CONTINUATION_BYTES),
        count_matching_bytes(SYMBOLS),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(Words.of(texts, CASED_NON_WHITESPACE_TABLE)),
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, shingle_hashes = words.shingles(REPEAT_WINDOW)
    shingle_hashes += words.rows[starts].view(np.uint64) * GOLDEN_RATIO_64
    order = argsort_hashes(shingle_hashes)
    duplicates = np.flatnonzero(np.diff(shingle_hashes[order]) == 0)
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))
