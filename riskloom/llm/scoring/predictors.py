"""Bit predictors conditioned on the previous one, two, three and five bytes, and on the current word.

Corpus counts are stored in a table with one row per distinct context, and each scoring task receives the
rows its texts need. A byte is predicted as two nibbles. For each nibble, a context has a *slot* of 16 cells,
one per nibble value. Each cell's count is replaced by the log-odds of its four bits along the nibble's
binary tree, so one lookup returns four predictions.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import union_all
from riskloom.llm.common.arrays import (
    GOLDEN_RATIO_64,
    SortedHashes,
    argsort_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_run_starts,
    hash_uint64,
)
from riskloom.llm.common.batches import map_texts, iter_text_chunks, to_uint64
from riskloom.llm.common.buckets import PACKED_BUCKET_SCHEMA, HashBuckets
from riskloom.llm.common.frames import find_count_threshold, materialize_alone
from riskloom.llm.common.words import ALPHABETIC_TABLE, SPACE, eight_byte_windows
from riskloom.session import ship_package

ORDERS = (1, 2, 3, 5)
N_CONTEXTS = len(ORDERS) + 1
HISTORY = 8
# Two bytes that never occur in UTF-8: the end-of-text marker, which is predicted, and padding, which is not.
END, FILL = b"\xff", b"\xfe"
PRIOR_COUNT = 0.4
# Log-odds are quantized to signed bytes with this step size.
LOG_ODDS_UNIT = 1 / 12
HASHED_AT_ONCE = 1 << 14
SORTED_AT_ONCE = 1 << 19
COUNTED_AT_ONCE = 1 << 22
HELD_ENTRIES = 3 << 19
REMEMBERED_CASES = 1 << 20
# Approximate number of text bytes per entry that a task shuffles.
BYTES_PER_ENTRY = 8
BROADCAST_CONTEXTS = 200_000
CONTEXTS_PER_RANGE = 1 << 19
MOST_PARTS, SHARDS_WORTH_A_PART = 3, 12
# A count key is a context hash with this many low bits replaced by the next byte and the SET_ASIDE flag.
FOLLOWER_BITS, SET_ASIDE = 9, 1 << 8
# Many slots hold a single value with a count below this limit. They are deduplicated by value and count.
SHARED_COUNTS = 64

_LISTED = (
    "key long, contexts array<long>, n_followers array<int>, followers array<long>"
)
_IS_LETTER = (np.frombuffer(ALPHABETIC_TABLE, np.uint8) != SPACE) & (
    np.arange(256) < ord(FILL)
)
_SALTS = hash_uint64(np.arange(N_CONTEXTS, dtype=np.uint64))
_BYTE_HASHES = hash_uint64(np.arange(256, dtype=np.uint64))
_FOLLOWER = np.uint64((1 << FOLLOWER_BITS) - 1)
# Bitmasks of the history bytes used by any context, indexed by position in the word.
_IN_CONTEXT = np.uint64(
    [
        2**64 - 256 ** (HISTORY - max(word_pos, ORDERS[-1]))
        for word_pos in range(HISTORY + 1)
    ]
)


def pad_texts(
    texts: list[bytes], block_size: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts, giving each a history prefix, an end marker and padding to a whole number of blocks.

    Return the bytes, the start offset of each text's history, and each text's block count.
    """
    padded = [
        FILL * HISTORY + text + END + FILL * (-(len(text) + 1) % block_size)
        for text in texts
    ]
    offsets = lengths_to_offsets([len(padded_text) for padded_text in padded])
    return (
        np.frombuffer(b"".join(padded), np.uint8),
        offsets[:-1],
        (np.diff(offsets) - HISTORY) // block_size,
    )


def get_word_positions(data: np.ndarray) -> np.ndarray:
    """Count the letters directly preceding each byte after the first ``HISTORY``, capped at ``HISTORY``."""
    is_letter = np.frombuffer(data.tobytes().translate(_IS_LETTER.tobytes()), np.uint8)
    word_pos = np.zeros(len(data) - HISTORY, np.uint8)
    for start in range(HISTORY):
        word_pos += 1
        word_pos *= is_letter[start : start + len(word_pos)]
    return word_pos


def extract_byte_histories(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the history, position in word and value of each byte after the first ``HISTORY``."""
    return eight_byte_windows(data)[:-1], get_word_positions(data), data[HISTORY:]


def _last_bytes(history: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    return history >> 64 - 8 * n_bytes


def _hash_contexts(suffixes: np.ndarray, kind: int) -> np.ndarray:
    """Hash contexts that belong to one of the ``N_CONTEXTS`` kinds."""
    return (suffixes + _SALTS[kind]) * GOLDEN_RATIO_64 & ~_FOLLOWER


@dataclass(frozen=True)
class Predictors:
    """Log-odds lookup table for a set of contexts. Slot 0 has zero log-odds, for padding and unseen contexts.

    ``slots`` holds the slot for each of the ``contexts``, followed by a 0 sentinel. ``low_slots`` maps each
    cell of those slots to the slot for the byte's low nibble. For both nibbles, the shared slots come first,
    ordered by count and value.
    """

    contexts: SortedHashes
    slots: np.ndarray
    low_slots: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, with_set_aside: bool = True) -> "Predictors":
        """Build predictors from :func:`count_contexts` rows, which may be in any order."""
        order = argsort_hashes(to_uint64(rows["context"]))
        contexts = SortedHashes(to_uint64(rows["context"]).take(order))
        followers = pc.list_flatten(rows["followers"]).to_numpy()
        lengths = pc.list_value_length(rows["followers"]).to_numpy()
        starts = lengths_to_offsets(lengths).take(order)
        lengths = lengths.take(order)

        def unpack_followers(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            values = followers.take(positions)
            counts = (values >> FOLLOWER_BITS) * (
                with_set_aside or values & SET_ASIDE == 0
            )
            return values.astype(np.uint8), counts

        values, counts = unpack_followers(starts)
        unshared = np.flatnonzero((lengths > 1) | (counts >= SHARED_COUNTS))
        slots = np.append(256 * counts + values, 0).astype(np.int32)
        shared = np.arange(256 * SHARED_COUNTS)
        slots[unshared] = len(shared) + np.arange(len(unshared))
        n_high = len(shared) + len(unshared)
        shared_low = np.arange(16 * SHARED_COUNTS)
        low_slots, cells = np.zeros(16 * n_high, np.int32), 16 * shared + (
            shared >> 4 & 15
        )
        low_slots[cells] = n_high + 16 * (shared >> 8) + (shared & 15)
        table = np.empty(16 * (n_high + len(shared_low)), np.uint32)
        _fill_slots(table[: 16 * len(shared)], cells, shared >> 8)
        _fill_slots(
            table[16 * n_high :], 16 * shared_low + (shared_low & 15), shared_low >> 4
        )
        for start in range(0, len(unshared), HASHED_AT_ONCE):
            chunk = unshared[start : start + HASHED_AT_ONCE]
            cell_offset = 16 * (len(shared) + start)
            values, counts = unpack_followers(ranges(starts[chunk], lengths[chunk]))
            cells, nibbles = (
                16 * lengths_to_segment_ids(lengths[chunk]) + (values >> 4),
                values & 15,
            )
            _fill_slots(
                table[cell_offset : cell_offset + 16 * len(chunk)], cells, counts
            )

            chunk_low_slots = low_slots[cell_offset:]
            n_slots = len(table) // 16
            is_shared = (np.bincount(cells).take(cells) == 1) & (counts < SHARED_COUNTS)
            chunk_low_slots[cells[is_shared]] = (n_high + 16 * counts + nibbles)[
                is_shared
            ]
            cells, nibbles, counts = (
                column.compress(~is_shared) for column in (cells, nibbles, counts)
            )
            unique_cells = _deduplicate_keys(cells.copy())
            chunk_low_slots[unique_cells] = n_slots + np.arange(len(unique_cells))
            # Resize in place to avoid holding two copies of the table in memory.
            table.resize(16 * (n_slots + len(unique_cells)), refcheck=False)
            _fill_slots(
                table[16 * n_slots :],
                16 * (chunk_low_slots.take(cells) - n_slots) + nibbles,
                counts,
            )
        return cls(contexts, slots, low_slots, table)

    def cells_of(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return cells by context and nibble, and position in word, for each byte after the first ``HISTORY``."""
        history, word_pos, current = extract_byte_histories(data)
        return self.cells_after(history, word_pos, current), word_pos

    def cells_after(
        self, history: np.ndarray, word_pos: np.ndarray, current: np.ndarray
    ) -> np.ndarray:
        """Return cell indices by context, byte and nibble, given each byte's history and position in word."""
        slots = np.empty((N_CONTEXTS, len(current)), np.int64)
        for kind, n_bytes in enumerate((*ORDERS, word_pos)):
            suffixes = _last_bytes(history, n_bytes)
            lookup = self._short_slots.get(kind)
            slots[kind] = (
                self._slots_of(suffixes, kind)
                if lookup is None
                else lookup.take(suffixes.view(np.int64))
            )
        high_cells = 16 * slots + (current >> 4).astype(np.int64)
        high_cells[:, np.flatnonzero(current == ord(FILL))] = 0
        low_cells = np.int64(16) * self.low_slots.take(high_cells)
        low_cells += (current & 15).astype(np.int64)
        return np.stack([high_cells, low_cells], axis=-1)

    @cached_property
    def _short_slots(self) -> dict[int, np.ndarray]:
        """Direct slot lookup tables that avoid a search for kinds with few enough contexts to enumerate."""
        low_orders = ((kind, order) for kind, order in enumerate(ORDERS) if order <= 2)
        return {
            kind: self._slots_of(np.arange(256**order, dtype=np.uint64), kind)
            for kind, order in low_orders
        }

    def _slots_of(self, suffixes: np.ndarray, kind: int) -> np.ndarray:
        return self.slots.take(self.contexts.find(_hash_contexts(suffixes, kind)))


class LogOddsCache:
    """Cache of log-odds, keyed by a byte and its longest context.

    The longest context determines all the others, so the predictors are queried only for new or evicted keys.
    An entry is identified by the offset of its key and log-odds. Entry 0 has zero log-odds.
    """

    _WIDTH = 1 + N_CONTEXTS

    def __init__(self, predictors: Predictors, n_bytes: int, max_batch_size: int):
        capacity = max(min(n_bytes, REMEMBERED_CASES), 2 * max_batch_size)
        index_bits = (2 * capacity - 1).bit_length()
        self._predictors = predictors
        self._shift = 64 - index_bits
        self._n_cases = 1
        self._by_leading_bits = np.zeros(1 << index_bits, np.int32)
        self._rows = np.zeros((capacity, self._WIDTH), np.uint64)

    def of(
        self, history: np.ndarray, word_pos: np.ndarray, current: np.ndarray
    ) -> np.ndarray:
        """Return each byte's cache entry, adding any that are missing. Entries are valid until the next call."""
        keys = _last_bytes(history, np.maximum(word_pos, ORDERS[-1]))
        keys += _BYTE_HASHES.take(current)
        keys *= GOLDEN_RATIO_64
        if self._n_cases + len(keys) > len(self._rows):
            # Evict the newer half, since the older half holds the frequent entries.
            self._n_cases = len(self._rows) // 2
            self._by_leading_bits *= self._by_leading_bits < self._WIDTH * self._n_cases
        buckets = (keys >> self._shift).view(np.int64)
        entries = self._by_leading_bits.take(buckets)
        misses = np.flatnonzero(self._rows.take(entries) != keys)

        # Deduplicate misses: one miss per bucket represents all the others with the same key.
        self._by_leading_bits[buckets.take(misses)] = misses
        canonical = self._by_leading_bits.take(buckets.take(misses))
        canonical = np.where(
            keys.take(canonical) == keys.take(misses), canonical, misses
        )
        new = misses.compress(canonical == misses)
        start = self._n_cases
        self._n_cases += len(new)
        entries[new] = self._by_leading_bits[buckets.take(new)] = (
            self._WIDTH * np.arange(start, self._n_cases)
        )
        entries[misses] = entries.take(canonical)

        cells = self._predictors.cells_after(
            history.take(new), word_pos.take(new), current.take(new)
        )
        self._rows[start : self._n_cases, 0] = keys.take(new)
        self._rows[start : self._n_cases, 1:] = (
            self._predictors.table.take(cells).view(np.uint64)[..., 0].T
        )
        return entries

    def log_odds(self, entries: np.ndarray) -> np.ndarray:
        """Return the log-odds for a matrix of cache entries, indexed by context, row, and then column and bit."""
        entries, result = entries.astype(np.int64), np.empty(
            (N_CONTEXTS, *entries.shape), np.uint64
        )
        for offset, context_result in enumerate(result, 1):
            self._rows.ravel()[offset:].take(entries, out=context_result, mode="clip")
        return result.view(np.int8)


def count_contexts(
    docs: DataFrame, held_out_docs: DataFrame, n_bytes: int
) -> DataFrame:
    """Return each ``context`` in the two DataFrames with its ``count`` and ``followers``.

    ``n_bytes`` is the approximate total text size. A follower packs the next byte, the ``SET_ASIDE`` flag for
    held-out texts, and the occurrence count in the remaining high bits.
    """
    buckets = HashBuckets(
        n_bytes // BYTES_PER_ENTRY, route=lambda entries: entries[0] >> FOLLOWER_BITS
    )

    def compute_partial_counts(df: DataFrame, flag: int) -> DataFrame:
        def count_partition(chunks: Iterator[list[bytes]]) -> Iterator[pa.RecordBatch]:
            return map(
                buckets.parcels,
                _merge_counts(
                    _count_ngrams(data, flag) for data in _iter_padded_chunks(chunks)
                ),
            )

        return map_texts(df, count_partition, PACKED_BUCKET_SCHEMA)

    def to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
        keys, counts = entries
        run_starts = find_run_starts(keys >> FOLLOWER_BITS)
        followers = (counts << FOLLOWER_BITS | keys & _FOLLOWER).view(np.int64)
        return pa.record_batch(
            {
                "context": (keys[run_starts] & ~_FOLLOWER).view(np.int64),
                "count": np.add.reduceat(counts, run_starts).view(np.int64),
                "followers": pa.ListArray.from_arrays(
                    np.int32(np.append(run_starts, len(keys))), followers
                ),
            }
        )

    partials_df = compute_partial_counts(docs, 0).union(
        compute_partial_counts(held_out_docs, SET_ASIDE)
    )
    return materialize_alone(
        buckets.reduce(
            partials_df,
            to_record_batch,
            "context long, count long, followers array<long>",
        )
    )


def map_shards(
    texts: DataFrame,
    contexts: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    n_shards: int,
    broadcast_contexts: int = BROADCAST_CONTEXTS,
) -> DataFrame:
    """Apply ``func`` to each ``shard`` of binary texts and the context rows those texts need.

    Up to ``broadcast_contexts`` of the most frequent contexts are broadcast. A shard requests each of its
    remaining contexts once, through a join. The result does not depend on the broadcast limit. Shards are
    numbered up to ``n_shards`` and processed in parts, so only one part's join output is on disk at a time.

    Shards request roughly one context per 20 bytes, which would be too many rows to sort. The join key is
    therefore a hash range, with all of a shard's requests or responses for that range packed into one row.
    """
    ship_package(texts.sparkSession)
    is_frequent = F.col("count") >= find_count_threshold(contexts, broadcast_contexts)
    frequent = contexts.where(is_frequent).drop("count").toArrow()
    broadcast = texts.sparkSession.sparkContext.broadcast
    broadcast_rows = broadcast(frequent)
    broadcast_keys = broadcast(np.sort(to_uint64(frequent["context"])))
    n_parts = min(n_shards // SHARDS_WORTH_A_PART + 1, MOST_PARTS)
    # Bound the contexts per range, and keep a range's output no larger than what one shard receives.
    n_ranges = max(contexts.count() // CONTEXTS_PER_RANGE, n_shards // n_parts) + 1

    def partition_by_range(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split hashes sorted in ascending order into ranges, returning the range ids and their offsets."""
        range_ids = ((hashes >> 32) * n_ranges >> 32).view(np.int64)
        run_starts = find_run_starts(range_ids)
        return range_ids[run_starts], np.append(run_starts, len(range_ids))

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rows = rows.take(argsort_hashes(to_uint64(rows["context"])))
            yield _pack_contexts(*partition_by_range(to_uint64(rows["context"])), rows)

    def build_requests(shard: pa.Table) -> pa.Table:
        chunks = (chunk for _, chunk in iter_text_chunks(shard["text"]))
        hashes = _deduplicate_keys(
            np.concatenate(
                [
                    hashes
                    for data in _iter_padded_chunks(chunks)
                    for hashes in _iter_contexts(data)
                ]
            )
        )
        hashes = hashes[SortedHashes(broadcast_keys.value).find(hashes) < 0]
        range_ids, offsets = partition_by_range(hashes)
        shard_ids = np.full(len(range_ids), shard["shard"][0].as_py())
        return pa.table(
            {
                "key": range_ids,
                "asker": shard_ids,
                "wanted": _build_list_array(offsets, hashes.view(np.int64)),
            }
        )

    def lookup_contexts(requests: pa.Table, packed: pa.Table) -> pa.Table:
        rows = _unpack_contexts(packed)
        rows = rows.take(argsort_hashes(to_uint64(rows["context"])))
        indices = SortedHashes(to_uint64(rows["context"])).find(
            _flatten(requests["wanted"]).view(np.uint64)
        )
        offsets = lengths_to_offsets(indices >= 0).take(
            lengths_to_offsets(pc.list_value_length(requests["wanted"]).to_numpy())
        )
        return pa.table(
            _pack_contexts(
                requests["asker"].to_numpy(), offsets, rows.take(indices[indices >= 0])
            )
        )

    def process_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        frequent_rows = broadcast_rows.value
        return func(
            shard,
            pa.concat_tables(
                [
                    frequent_rows,
                    pa.table(_unpack_contexts(responses)).cast(frequent_rows.schema),
                ]
            ),
        )

    def process_part(part: int) -> DataFrame:
        shards = texts.where(F.col("shard") % n_parts == part).groupBy("shard")
        requests_df = shards.applyInArrow(
            build_requests, "key long, asker long, wanted array<long>"
        )
        packed_df = (
            contexts.where(~is_frequent)
            .drop("count")
            .mapInArrow(pack_by_range, _LISTED)
        )
        responses_df = (
            requests_df.groupBy("key")
            .cogroup(packed_df.groupBy("key"))
            .applyInArrow(lookup_contexts, _LISTED)
        )
        return materialize_alone(
            shards.cogroup(responses_df.groupBy("key")).applyInArrow(
                process_shard, schema
            )
        )

    return union_all(map(process_part, range(n_parts)))


def _pack_contexts(
    keys: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Pack the contexts between consecutive offsets into one row per key, using the ``_LISTED`` schema."""
    lengths = pc.list_value_length(rows["followers"]).to_numpy()
    return pa.record_batch(
        {
            "key": keys,
            "contexts": _build_list_array(offsets, rows["context"]),
            "n_followers": _build_list_array(offsets, lengths),
            "followers": _build_list_array(
                lengths_to_offsets(lengths).take(offsets), _flatten(rows["followers"])
            ),
        }
    )


def _unpack_contexts(packed: pa.Table) -> pa.RecordBatch:
    """Explode rows with the ``_LISTED`` schema into one row per ``context`` with its ``followers``."""
    followers = _build_list_array(
        lengths_to_offsets(_flatten(packed["n_followers"])),
        _flatten(packed["followers"]),
    )
    return pa.record_batch(
        {"context": _flatten(packed["contexts"]), "followers": followers}
    )


def _build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _flatten(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _iter_padded_chunks(chunks: Iterable[list[bytes]]) -> Iterator[np.ndarray]:
    """Yield the padded texts in chunks of bounded size, each prefixed with its history bytes."""
    buffer = np.zeros(0, np.uint8)
    for texts in chunks:
        buffer = np.append(buffer, pad_texts(texts)[0])
        while len(buffer) > HISTORY + COUNTED_AT_ONCE:
            yield buffer[: HISTORY + COUNTED_AT_ONCE]
            buffer = buffer[COUNTED_AT_ONCE:]
    if len(buffer):
        yield buffer


def _extract_longest_contexts(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the highest-order context, word context hash and value of each non-padding byte."""
    is_text = data[HISTORY:] != ord(FILL)
    windows = eight_byte_windows(data)[:-1]
    word_pos = get_word_positions(data)
    current, n_written = data[HISTORY:][is_text], 0
    longest, word_keys = np.empty((2, len(current)), np.uint64)
    for start in range(0, len(word_pos), HASHED_AT_ONCE):
        chunk = slice(start, start + HASHED_AT_ONCE)
        history = windows[chunk][is_text[chunk]]
        out_slice = slice(n_written, n_written + len(history))
        n_written = n_written + len(history)
        longest[out_slice] = _last_bytes(history, ORDERS[-1])
        word_keys[out_slice] = _hash_contexts(
            _last_bytes(history, word_pos[chunk][is_text[chunk]]), len(ORDERS)
        )
    return longest, word_keys, current


def _iter_contexts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the distinct context hashes of each kind. Every context is a suffix of a byte's longest context."""
    windows = eight_byte_windows(data)[:-1]
    word_pos = get_word_positions(data)
    parts = []
    for start in range(0, len(word_pos), SORTED_AT_ONCE):
        chunk = slice(start, start + SORTED_AT_ONCE)
        history = _IN_CONTEXT.take(word_pos[chunk])
        history &= windows[chunk]
        parts.append(_deduplicate_keys(history[data[HISTORY:][chunk] != ord(FILL)]))
    history = _deduplicate_keys(np.concatenate(parts))
    for kind, order in enumerate(ORDERS):
        suffixes = _last_bytes(history, order)
        yield _hash_contexts(suffixes[find_run_starts(suffixes)], kind)
    word_pos = get_word_positions(np.append(history.view(np.uint8), np.uint8(0)))[
        ::HISTORY
    ]
    yield _deduplicate_keys(_hash_contexts(_last_bytes(history, word_pos), len(ORDERS)))


def _count_ngrams(data: np.ndarray, flag: int) -> np.ndarray:
    """Count (context, next byte) pairs. Keys are tagged with ``flag`` and sorted within each context kind.

    The highest-order n-grams are sorted by next byte, then by progressively older bytes, so each lower-order
    n-gram forms a contiguous run.
    """
    longest, word_keys, current = _extract_longest_contexts(data)
    longest.view(np.uint8)[ORDERS[-1] :: 8] = word_keys.view(np.uint8)[::8] = current
    (longest, counts), parts = _count_sorted_keys(longest), [
        np.stack(_count_sorted_keys(word_keys))
    ]
    for kind, order in enumerate(ORDERS):
        suffixes = longest >> 8 * (ORDERS[-1] - order)
        run_starts = find_run_starts(suffixes)
        suffixes = suffixes[run_starts]
        keys = (
            _hash_contexts(suffixes & (1 << 8 * order) - 1, kind)
            | suffixes >> 8 * order
        )
        parts.append(
            np.stack([keys, np.add.reduceat(counts, run_starts)]).take(
                argsort_hashes(keys), axis=1
            )
        )
    entries = np.concatenate(parts, axis=1)
    entries[0] |= flag
    return entries


def _count_sorted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys.sort()
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.diff(run_starts, append=len(keys)).view(np.uint64)


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[find_run_starts(keys)]


def _merge_counts(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Sum counts by key, flushing when the buffer fills. Inputs are sorted runs, so a stable sort just merges."""
    buffer = empty = np.zeros((2, 0), np.uint64)
    for part in parts:
        buffer = np.concatenate([buffer, part], axis=1)
        buffer = buffer.take(np.argsort(buffer[0], kind="stable"), axis=1)
        run_starts = find_run_starts(buffer[0])
        buffer = np.stack(
            [buffer[0][run_starts], np.add.reduceat(buffer[1], run_starts)]
        )
        if len(run_starts) > HELD_ENTRIES:
            yield buffer
            buffer = empty
    if buffer.size:
        yield buffer


def _fill_slots(slots: np.ndarray, cells: np.ndarray, counts: np.ndarray) -> None:
    """Fill ``slots`` in place with log-odds computed from sparse cell counts."""
    slots[:] = 0
    np.add.at(slots.view(np.float32), cells, counts.astype(np.float32))
    _to_log_odds(slots.view(np.float32))


def _to_log_odds(counts: np.ndarray) -> None:
    """Overwrite each cell's count with four signed bytes: the log-odds in favour of each of its bits."""
    slots = counts.reshape(-1, 16)
    for start in range(0, len(slots), 1 << 11):
        chunk = slots[start : start + (1 << 11)]
        bit_log_odds = []
        node_counts = chunk.T.copy()
        cells = np.zeros((1, len(chunk)), np.uint32)
        for _ in range(4):
            logs = np.log(node_counts + PRIOR_COUNT)
            bit_log_odds.append(
                np.rint((logs[::2] - logs[1::2]) / LOG_ODDS_UNIT)
                .clip(-127, 127)
                .astype(np.int8)
            )
            node_counts = node_counts[::2] + node_counts[1::2]
        for bit, log_odds in enumerate(reversed(bit_log_odds)):
            child_log_odds = (
                np.stack([log_odds, -log_odds], axis=1).view(np.uint8).astype(np.uint32)
                << 8 * bit
            )
            cells = (child_log_odds | cells[:, None]).reshape(-1, len(chunk))
        chunk.view(np.uint32)[:] = cells.T
