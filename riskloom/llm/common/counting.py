"""Count words in a corpus, and sum key weights per document from a lookup table of any size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import union_all
from riskloom.llm.common.arrays import (
    SortedHashes,
    argsort_hashes,
    lengths_to_segment_ids,
)
from riskloom.llm.common.batches import (
    CHUNK_BYTES,
    to_list_array,
    map_texts,
    to_uint64,
    with_batch_columns,
)
from riskloom.llm.common.buckets import (
    BUCKET_ENTRIES,
    PACKED_BUCKET_SCHEMA,
    HashBuckets,
    sorted_by_key,
)
from riskloom.llm.common.frames import (
    left_join_null_safe,
    find_count_threshold,
    materialize_alone,
    row_key,
)
from riskloom.llm.common.words import Words
from riskloom.sources.storage import materialize

BROADCAST_KEYS = 1_000_000
# Estimated bytes of text per distinct word within a task.
BYTES_PER_NEW_WORD = 16
# The Bloom filter is sized by its key count and capped at 32 MB.
KEYS_PER_FILTER_CELL = 4
MOST_FILTER_CELLS = 1 << 22
# Large key sets are joined in several passes, so only one pass's shuffle files are on disk at a time.
MOST_JOIN_PARTS = 4
KEYS_WORTH_A_PART = 2_000_000

KeyedBatchFunction = Callable[
    [list[bytes]], tuple[np.ndarray, Sequence[np.ndarray], Sequence]
]


def count_keys(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys and their counts as bucket entries."""
    distinct, counts = np.unique(keys, return_counts=True)
    return np.stack([distinct, counts.view(np.uint64)])


def count_words(docs: DataFrame, scratch_folder: str | None = None) -> DataFrame:
    """Return ``(key, count)`` for each whitespace-separated word in the corpus, with A-Z lower-cased.

    The result is materialized in the caller's ``scratch_folder`` if given, or else kept until the application ends.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = HashBuckets(n_bytes // BYTES_PER_NEW_WORD)

    def count_partition(chunks: Iterator[list[bytes]]) -> Iterator[pa.RecordBatch]:
        return buckets.send(count_keys(Words.of(texts).hashes) for texts in chunks)

    def to_batch(entries: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(entries.view(np.int64)), ["key", "count"])

    counts = buckets.reduce(
        map_texts(docs, count_partition, PACKED_BUCKET_SCHEMA),
        to_batch,
        "key long, count long",
    )
    return materialize_alone(counts, scratch_folder)


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter with three bits per key in one 64-bit cell. The cell count is a power of two."""

    cells: np.ndarray

    @classmethod
    def collect(cls, table: DataFrame) -> "_BloomFilter":
        n_keys = table.count()
        n_cells = min(
            1 << (n_keys // KEYS_PER_FILTER_CELL).bit_length(), MOST_FILTER_CELLS
        )
        cells = np.zeros(n_cells, np.uint64)
        if n_keys:
            mask_expr = " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
            by_cell = table.groupBy(
                F.expr(f"shiftright(key, 18) & {n_cells - 1}").alias("cell")
            )
            cell_masks = materialize_alone(
                by_cell.agg(F.expr(f"bit_or({mask_expr}) AS bits"))
            ).toArrow()
            cells[cell_masks["cell"].to_numpy()] = to_uint64(cell_masks["bits"])
        return cls(cells)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells.take((keys >> 18 & len(self.cells) - 1).view(np.int64))
        return (
            cells >> (keys & 63)
            & cells >> (keys >> 6 & 63)
            & cells >> (keys >> 12 & 63)
            & 1
            > 0
        )


@dataclass(frozen=True)
class _FrequentWeights:
    """The weights of the most frequent keys, the number of rare keys and a Bloom filter of rare phrases."""

    keys: SortedHashes
    weights: np.ndarray
    n_others: int
    other_phrases: _BloomFilter

    @classmethod
    def collect(cls, frequent: DataFrame, rare: DataFrame) -> "_FrequentWeights":
        rows = frequent.select("key", "weight").toArrow()
        order = np.argsort(to_uint64(rows["key"]))
        # Append a zero weight for missing keys, whose lookup returns index -1.
        weights = np.append(rows["weight"].to_numpy()[order], 0.0)
        phrase_filter = _BloomFilter.collect(rare.where("is_phrase"))
        return cls(
            SortedHashes(to_uint64(rows["key"])[order]),
            weights,
            rare.count(),
            phrase_filter,
        )

    def look_up(
        self, rows: np.ndarray, keys: Sequence[np.ndarray], n_rows: int
    ) -> tuple:
        """Return each row's sum of matched weights, match count and candidate rare keys."""
        sums = np.zeros(n_rows)
        n_found = np.zeros(n_rows, np.int64)
        rare_rows = []
        rare_keys = []
        positions = np.arange(len(rows))
        for context_length, ngram_keys in enumerate(keys):
            active_rows = rows.take(positions)
            active_keys = ngram_keys.take(positions)
            indices = self.keys.find(active_keys)
            is_candidate = indices >= 0
            misses = np.flatnonzero((indices < 0) & (self.n_others > 0))
            sums += np.bincount(active_rows, self.weights.take(indices), n_rows)
            n_found += np.bincount(active_rows.compress(is_candidate), minlength=n_rows)
            # Bloom-filter only phrases: the table contains nearly all of a text's words but few of its phrases.
            if context_length:
                misses = misses[self.other_phrases.may_have(active_keys.take(misses))]
            rare_rows.append(active_rows[misses])
            rare_keys.append(active_keys[misses].view(np.int64))
            is_candidate[misses] = True
            positions = positions.compress(is_candidate)
        rare_rows = np.concatenate(rare_rows)
        rare_keys = np.concatenate(rare_keys)
        order = np.argsort(rare_rows, kind="stable")
        return sums, n_found, to_list_array(rare_rows[order], n_rows, rare_keys[order])


def sum_weights(
    docs: DataFrame,
    weight_table: DataFrame,
    batch_fn: KeyedBatchFunction,
    schema: str,
    broadcast_keys: int = BROADCAST_KEYS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace each text with the ``weight_sum`` and ``n_found`` of its n-grams in ``weight_table``.

    The table needs ``key``, ``weight``, ``count`` and ``is_phrase``, and must contain every suffix of each phrase.
    For a chunk of texts, ``batch_fn`` returns each word's row index, the key arrays and the extra columns in
    ``schema``. The first key array holds the word hashes, and each later one the hashes of the n-grams that
    start one word earlier. Up to ``broadcast_keys`` keys with the highest ``count`` are broadcast for map-side
    lookup, and the rest go through a shuffle join. The result does not depend on that limit.
    """
    is_frequent = F.col("count") >= find_count_threshold(weight_table, broadcast_keys)
    rare = weight_table.where(~is_frequent)
    frequent = _FrequentWeights.collect(weight_table.where(is_frequent), rare)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(frequent)

    def lookup_chunk(texts: list[bytes]) -> list:
        rows, keys, columns = batch_fn(texts)
        return [*columns, *broadcast_weights.value.look_up(rows, keys, len(texts))]

    schema += ", weight_sum double, n_found long, rare_keys array<long>"
    keyed = docs.withColumn("row_key", row_key())
    rows = materialize(
        with_batch_columns(keyed, lookup_chunk, schema, chunk_bytes=chunk_bytes).drop(
            "text"
        )
    )
    if not frequent.n_others:
        return rows.drop("row_key", "rare_keys")
    totals = {
        "weight_sum": F.col("weight_sum") + F.zeroifnull("rare_sum"),
        "n_found": F.col("n_found") + F.zeroifnull("n_rare"),
    }
    joined = left_join_null_safe(
        rows.drop("rare_keys"),
        F.col("row_key"),
        _sum_weights_by_join(rows, rare, frequent.n_others),
    )
    return joined.withColumns(totals).drop("row_key", "rare_sum", "n_rare")


def _sum_weights_by_join(rows: DataFrame, rare: DataFrame, n_keys: int) -> DataFrame:
    """Join ``rare_keys`` to their weights and return the weight sum and match count per ``row_key``.

    Each shard of rows deduplicates its lookup keys to avoid skew. Requests and weights are co-partitioned into
    hash buckets as ``(key, shard, weight)`` entries, where shard 0 marks an entry from the weight table.
    """
    n_passes = min(n_keys // KEYS_WORTH_A_PART + 1, MOST_JOIN_PARTS)
    n_requests = rows.selectExpr("zeroifnull(sum(size(rare_keys)))").first()[0]
    buckets = HashBuckets((n_keys + n_requests) // n_passes, sorted_by_key)
    shard = (F.pmod("row_key", n_requests // n_passes // BUCKET_ENTRIES + 1) + 1).alias(
        "shard"
    )

    def pack_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (to_uint64(batch["key"]), to_uint64(batch["weight"])) for batch in batches
        )
        return buckets.send(
            np.stack([keys, np.zeros_like(keys), weights]) for keys, weights in columns
        )

    def pack_requests(shard_rows: pa.Table) -> pa.Table:
        keys, _ = count_keys(to_uint64(pc.list_flatten(shard_rows["keys"])))
        shard_ids = np.full_like(keys, shard_rows["shard"][0].as_py())
        return pa.table(
            buckets.parcels(np.stack([keys, shard_ids, np.zeros_like(keys)]))
        )

    def run_join_pass(pass_index: int) -> DataFrame:
        keys = F.filter(
            "rare_keys", lambda key: F.pmod(key, n_passes) == pass_index
        ).alias("keys")
        shards = rows.select(shard, "row_key", keys).repartition("shard")
        shards = shards.dropDuplicates(["shard", "row_key"]).groupBy("shard")
        key_weights = rare.where(F.pmod("key", n_passes) == pass_index).select(
            "key", "weight"
        )
        blocks = key_weights.mapInArrow(pack_weights, PACKED_BUCKET_SCHEMA).union(
            shards.applyInArrow(pack_requests, PACKED_BUCKET_SCHEMA)
        )
        matches = buckets.reduce(
            blocks,
            _lookup_bucket_weights,
            "asker long, found array<long>, weights array<double>",
        )
        cogrouped = shards.cogroup(matches.groupBy("asker"))
        return materialize_alone(
            cogrouped.applyInArrow(_sums, "row_key long, weight double, n_found long")
        )

    aggregations = F.sum("weight").alias("rare_sum"), F.sum("n_found").alias("n_rare")
    return (
        union_all(map(run_join_pass, range(n_passes)))
        .groupBy("row_key")
        .agg(*aggregations)
    )


def _lookup_bucket_weights(entries: np.ndarray) -> pa.RecordBatch:
    """Match a bucket's lookup requests to its weights, returning the matched keys and weights per shard."""
    keys, shard_ids, weights = entries
    is_weight_entry = shard_ids == 0
    indices = SortedHashes(keys[is_weight_entry]).find(keys)
    matches = np.flatnonzero(~is_weight_entry & (indices >= 0))
    matches = matches[np.argsort(shard_ids[matches], kind="stable")]
    shards, sizes = np.unique(shard_ids[matches].view(np.int64), return_counts=True)
    columns = keys[matches].view(np.int64), weights[is_weight_entry][
        indices[matches]
    ].view(np.float64)
    list_arrays = [
        to_list_array(lengths_to_segment_ids(sizes), len(shards), values)
        for values in columns
    ]
    return pa.record_batch([shards, *list_arrays], ["asker", "found", "weights"])


def _sums(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Compute the weight sum and match count for each row of a shard from its lookup results."""
    matched_keys = to_uint64(pc.list_flatten(answers["found"]))
    order = argsort_hashes(matched_keys)
    indices = SortedHashes(matched_keys[order]).find(
        to_uint64(pc.list_flatten(shard["keys"]))
    )
    rows = lengths_to_segment_ids(pc.list_value_length(shard["keys"]).to_numpy())[
        indices >= 0
    ]
    weights = pc.list_flatten(answers["weights"]).to_numpy()[
        order[indices[indices >= 0]]
    ]
    sums = np.bincount(rows, weights, len(shard))
    n_found = np.bincount(rows, minlength=len(shard))
    return pa.table(
        {"row_key": shard["row_key"], "weight": sums.astype(float), "n_found": n_found}
    )
