"""Find benchmark items in a corpus using a prefix-filtered containment join.

A *passage* is either a whole item or a fixed-length sliding window over its words. A document matches a
passage if some window of the same length contains enough of the passage's distinct shingles. If ``m`` of
``n`` shingles are required, a matching window must contain at least one of any ``n - m + 1``, so only that
many are indexed, choosing the rarest in the corpus. Each index hit generates candidate windows around it.
A length filter and a positional filter prune most candidates, and the rest are verified exactly.

The corpus is scanned twice, to count shingles and to search, and is never shuffled. The benchmark is
broadcast in shards sized by byte count, and each shard takes its own pair of scans.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common.arrays import (
    SortedHashes,
    slice_by_cost,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    ranges,
    hash_uint64,
)
from riskloom.llm.common.batches import (
    to_list_array,
    map_texts,
    to_utf8_bytes,
    with_batch_columns,
)
from riskloom.llm.common.frames import unique_column_name
from riskloom.llm.common.words import ALPHANUMERIC_TABLE, Words, hash_ngrams
from riskloom.sources.storage import materialize

SHARD_BYTES = 2_000_000
# Maximum number of words per batch when expanding candidates.
WORDS_PER_BATCH = 1 << 19
MATCHES_SCHEMA = "array<struct<first_word: long, end_word: long, item_id: string>>"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int | None = None,
    shingle_words: int = 3,
    containment: float = 0.8,
    verbatim: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the columns ``n_words`` and ``matches``, the sorted word spans that match a benchmark passage.

    Passages are whole items unless ``passage_words`` is set. An item shorter than that is a single passage,
    and a passage shorter than a shingle is a single shingle. With ``verbatim``, a window must also match the
    passage word for word. Overlapping windows for the same item are merged into one end-exclusive span.

    A null text has no words and never matches, on either side. Duplicate documents each get their own
    matches, duplicate items count once, and an item with a null id is reported with a null ``item_id``.
    """
    if (
        not 0 < containment <= 1
        or shingle_words < 1
        or passage_words is not None
        and passage_words < 1
    ):
        raise ValueError(
            "containment must be above 0 and at most 1, and word counts at least 1"
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    n_shards = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // shard_bytes + 1
    prev_matches_col = unique_column_name(docs, "earlier_matches")
    result = docs.withColumn("matches", F.array().cast(MATCHES_SCHEMA))
    for shard in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).collect()
        index = _PassageIndex(
            shard_items, passage_words, shingle_words, containment, verbatim
        )
        index.keep_prefixes(_count_corpus_shingles(docs, index))
        result = (materialize(result) if shard else result).withColumn(
            prev_matches_col, F.col("matches")
        )
        result = _search_documents(result, index)
        result = result.withColumn(
            "matches", F.sort_array(F.concat(prev_matches_col, "matches"))
        ).drop(prev_matches_col)
    return result


def count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end_word)
        n_words = acc.n_words + end - F.greatest(acc.end, span.first_word)
        return F.struct(n_words.alias("n_words"), end.alias("end"))

    return F.aggregate(
        matches, F.expr("named_struct('n_words', 0L, 'end', 0L)"), add_span
    ).n_words


def _count_corpus_shingles(docs: DataFrame, index: "_PassageIndex") -> np.ndarray:
    """Count the occurrences of each indexed shingle in the corpus."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def count_partition(chunks: Iterator[list[bytes]]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_index.value.shingles), np.int64)
        for texts in chunks:
            for _, tokens in broadcast_index.value.tokens_by_width(
                Words.of(texts, ALPHANUMERIC_TABLE)
            ):
                np.add.at(counts, tokens[tokens >= 0], 1)
        seen_tokens = np.flatnonzero(counts)
        yield pa.record_batch({"token": seen_tokens, "count": counts[seen_tokens]})

    totals = (
        map_texts(docs, count_partition, "token long, count long")
        .groupBy("token")
        .sum("count")
        .toArrow()
    )
    broadcast_index.unpersist()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(index.shingles))


def _search_documents(docs: DataFrame, index: "_PassageIndex") -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return with_batch_columns(
        docs,
        lambda texts: broadcast_index.value.search(texts),
        f"n_words long, matches {MATCHES_SCHEMA}",
    )


class _PassageIndex:
    """Inverted index over the distinct passages of a benchmark shard. A *token* is a shingle's integer id."""

    def __init__(
        self,
        items: list,
        passage_words: int | None,
        width: int,
        containment: float,
        verbatim: bool,
    ):
        words = Words.of([bytes(text) for _, text in items], ALPHANUMERIC_TABLE)
        lengths = (
            np.minimum(words.counts, passage_words) if passage_words else words.counts
        )
        n_passages = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item = lengths_to_segment_ids(n_passages)
        start = ranges(words.offsets[:-1], n_passages)
        length = lengths[item]
        positional_hashes = hash_uint64(
            words.hashes[ranges(start, length)] + ranges(0, length).view(np.uint64)
        )
        _, unique_idx = np.unique(
            sum_segments(positional_hashes, length) + item.view(np.uint64),
            return_index=True,
        )

        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.words, self.verbatim = words.hashes, verbatim
        self.item = item[unique_idx]
        self.start = start[unique_idx]
        self.length = length[unique_idx]
        widths = np.minimum(self.length, width)
        self.widths = np.unique(widths)
        passage = lengths_to_segment_ids(self.length - widths + 1)
        shingle_starts = ranges(self.start, self.length - widths + 1)
        hashes = np.empty(len(shingle_starts), np.uint64)
        for shingle_width in self.widths:
            width_mask = widths[passage] == shingle_width
            hashes[width_mask] = hash_ngrams(
                self.words, shingle_starts[width_mask], shingle_width
            )
        self.shingles = SortedHashes(np.unique(hashes))
        self.members = np.unique(passage << 32 | self.shingles.find(hashes))
        self.size = np.bincount(self.members >> 32)
        self.needed = np.ceil(containment * self.size - 1e-9).astype(np.int64)

    def keep_prefixes(self, corpus_counts: np.ndarray) -> None:
        """Build posting lists that map each token to the passages whose rarest-first prefix contains it."""
        passage = self.members >> 32
        token = self.members & 0xFFFFFFFF
        rarest_first = np.lexsort((corpus_counts[token], passage))
        prefix = rarest_first[
            ranges(0, self.size) <= (self.size - self.needed)[passage]
        ]
        prefix = prefix[np.argsort(token[prefix], kind="stable")]
        self.postings = passage[prefix]
        self.n_postings = np.bincount(token[prefix], minlength=len(self.shingles))
        self.first_posting = lengths_to_offsets(self.n_postings)
        self.posted_words = sum_segments(self.length[self.postings], self.n_postings)

    def tokens_by_width(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed shingle width with the token starting at each word, or -1 where there is none."""
        for width in self.widths:
            shingle_starts, hashes = words.shingles(width)
            tokens = np.full(len(words.hashes), -1)
            tokens[shingle_starts] = self.shingles.find(hashes)
            yield width, tokens

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Return the word count and the matches for each text."""
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        spans = np.zeros((3, 0), np.int64)
        for width, tokens in self.tokens_by_width(words):
            for windows in self._candidates(words, width, tokens):
                for batch in slice_by_cost(windows[2], WORDS_PER_BATCH):
                    passage, start, length = self._verified(
                        words, width, tokens, windows[:, batch]
                    )
                    spans = _merge_spans(
                        np.hstack([spans, [self.item[passage], start, start + length]])
                    )
        item, start, end = spans[:, np.argsort(spans[1])]
        rows = words.rows[start]
        text_start = words.offsets[rows]
        matches = {
            "first_word": start - text_start,
            "end_word": end - text_start,
            "item_id": self.item_ids.take(item),
        }
        return words.counts, to_list_array(rows, len(texts), matches)

    def _candidates(
        self, words: Words, width: int, tokens: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ``(passage, start, length)`` windows around prefix tokens, after length and positional filtering."""
        cumulative_hits = lengths_to_offsets(tokens >= 0)
        anchors = np.flatnonzero(tokens >= 0)
        for batch in slice_by_cost(self.posted_words[tokens[anchors]], WORDS_PER_BATCH):
            token = tokens[anchors[batch]]
            anchor = np.repeat(anchors[batch], self.n_postings[token])
            passage = self.postings[
                ranges(self.first_posting[token], self.n_postings[token])
            ]
            text_start = words.offsets[words.rows[anchor]]
            text_end = words.offsets[words.rows[anchor] + 1]
            length = np.minimum(self.length[passage], text_end - text_start)
            min_start = np.maximum(text_start, anchor + width - length)
            max_start = np.minimum(anchor, text_end - length)
            # Length filter: a text shorter than the passage may have too few shingles to reach the required overlap.
            n_windows = np.where(
                length - width + 1 >= self.needed[passage], max_start - min_start + 1, 0
            )
            passage, length = np.repeat([passage, length], n_windows, axis=1)
            start = ranges(min_start, n_windows)
            # Positional filter: only positions that match a benchmark shingle can contribute to the overlap.
            can_match = (
                cumulative_hits[start + length - width + 1] - cumulative_hits[start]
                >= self.needed[passage]
            )
            windows = np.stack([passage, start, length])[:, can_match]
            yield windows[
                :, np.unique(windows[0] << 32 | windows[1], return_index=True)[1]
            ]

    def _verified(
        self, words: Words, width: int, tokens: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Return the windows that meet the containment threshold and, with ``verbatim``, match word for word."""
        passage, start, length = windows
        window = lengths_to_segment_ids(length - width + 1)
        token = tokens[ranges(start, length - width + 1)]
        lookup_keys = passage[window] << 32 | token
        is_member = (
            self.members.take(np.searchsorted(self.members, lookup_keys), mode="clip")
            == lookup_keys
        )
        overlaps = np.bincount(
            np.unique((window << 32 | token)[is_member]) >> 32, minlength=len(passage)
        )
        is_match = overlaps >= self.needed[passage]
        if self.verbatim:
            is_same_word = (
                words.hashes[ranges(start, length)]
                == self.words[ranges(self.start[passage], length)]
            )
            is_match &= (
                sum_segments(is_same_word.astype(np.int64), length)
                == self.length[passage]
            )
        return windows[:, is_match]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping ``(item, start, end)`` spans for each item."""
    item, start, end = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_end = np.maximum.accumulate(item << 32 | end)
    group_starts = np.flatnonzero(
        (item << 32 | start) >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
