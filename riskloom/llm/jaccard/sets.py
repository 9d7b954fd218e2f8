"""Convert documents to distinct shingle sets, sorted in one global order with the rarest shingles first.

Two optimizations keep the sets small without changing any overlap. A shingle that occurs in only one
document counts towards its set's size but is otherwise dropped. Shingles that occur in exactly the same
documents are merged into one *token*, weighted by the number of shingles merged. The shingles unique to a
pair of near duplicates therefore become a single token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import to_aliased_columns
from riskloom.llm.common.arrays import (
    SortedHashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    ranges,
    find_run_starts,
    hash_uint64,
)
from riskloom.llm.common.batches import (
    to_list_array,
    iter_text_chunks,
    to_uint64,
    to_utf8_bytes,
    with_batch_columns,
)
from riskloom.llm.common.buckets import PACKED_BUCKET_SCHEMA, HashBuckets, sorted_by_key
from riskloom.llm.common.frames import (
    find_count_threshold,
    row_key,
    materialize_compacted,
)
from riskloom.llm.common.words import Words, hash_ngrams
from riskloom.sources.storage import materialize

# Sample one in this many shingle occurrences to detect hot shingles. This affects only load balancing.
DRAW_ONE_IN = 512
LEAST_HOT_DRAWS = 3
MAX_HOT_SHINGLES = 1_000_000
REMEMBERED_SETS = 100_000


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus, as three materialized DataFrames.

    ``rows`` contains each input row's ``doc_id``, ``row_key``, ``n_shingles`` and set ``fingerprint``.
    ``distinct`` contains each set's ``fingerprint``, ``set_id``, ``size``, ``copies`` and ``first_row``.
    ``ordered`` contains ``set_id``, ``size``, ``copies`` and ``tokens`` for sets with enough shared shingles
    to reach the threshold. A token's ``rest`` is the suffix sum of the weights, including its own.
    """

    rows: DataFrame
    distinct: DataFrame
    ordered: DataFrame
    threshold: Fraction
    has_unique_ids: bool

    @classmethod
    def of(cls, docs: DataFrame, width: int, threshold: Fraction) -> "ShingleSets":
        docs = docs.select("doc_id", "text", row_key().alias("row_key"))
        rows = _fingerprint_documents(docs, width)
        has_unique_ids, n_shingles = rows.selectExpr(
            "count(DISTINCT doc_id) = count(*)", "zeroifnull(sum(n_shingles))"
        ).first()
        # Use doc ids as set ids when they are unique, since ids of adjacent rows compress far better than fingerprints.
        distinct_sets = materialize_compacted(
            rows.where("n_shingles > 0")
            .groupBy("fingerprint", F.col("n_shingles").alias("size"))
            .agg(
                *to_aliased_columns(
                    {
                        "copies": "count(*)",
                        "first_row": "min(struct(isnull(doc_id), doc_id, row_key))",
                    }
                )
            )
            .withColumn(
                "set_id",
                F.col("first_row.doc_id" if has_unique_ids else "fingerprint").cast(
                    "long"
                ),
            )
        )
        tokens = _find_shared_tokens(
            docs, width, has_unique_ids, n_shingles, _find_hot_shingles(rows)
        )
        suffix_window = Window.partitionBy("set_id").orderBy(
            F.desc("rank"), F.desc("token")
        )
        ordered_sets = (
            tokens.repartition("set_id")
            .groupBy("set_id", "rank", "token")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("rest", F.sum("weight").over(suffix_window))
            .groupBy("set_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(rank, token, weight, rest))) AS tokens"
                )
            )
            .join(distinct_sets.select("set_id", "size", "copies"), "set_id")
            .where(
                f"tokens[0].rest * {threshold.denominator} >= size * {threshold.numerator}"
            )
        )
        return cls(
            rows.drop("drawn"),
            distinct_sets,
            materialize_compacted(ordered_sets),
            threshold,
            has_unique_ids,
        )


def _build_shingle_sets(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text in one flat array, plus each set's size and fingerprint."""
    words = Words.of(texts)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows = lengths_to_segment_ids(counts)
    shingle_starts = ranges(words.offsets[:-1], counts)
    shingles = np.empty(len(shingle_starts), np.uint64)
    for shingle_width in np.unique(widths[widths > 0]):
        width_mask = np.repeat(widths == shingle_width, counts)
        shingles[width_mask] = hash_ngrams(
            words.hashes, shingle_starts[width_mask], shingle_width
        )
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    unique_idx = find_run_starts(rows, shingles)
    shingles = shingles[unique_idx]
    sizes = np.bincount(rows[unique_idx], minlength=len(texts))
    return shingles, sizes, sum_segments(shingles, sizes)


def _fingerprint_documents(docs: DataFrame, width: int) -> DataFrame:
    def fingerprint_batch(texts: list[bytes]) -> tuple:
        shingles, sizes, fingerprints = _build_shingle_sets(texts, width)
        rows = lengths_to_segment_ids(sizes)
        sampled = np.flatnonzero(
            hash_uint64(shingles + fingerprints[rows]) % DRAW_ONE_IN == 0
        )
        sampled = to_list_array(
            rows[sampled], len(texts), shingles[sampled].view(np.int64)
        )
        return sizes, fingerprints.view(np.int64), sampled

    fingerprinted = with_batch_columns(
        docs, fingerprint_batch, "n_shingles long, fingerprint long, drawn array<long>"
    )
    return materialize(fingerprinted.drop("text"))


def _find_hot_shingles(rows: DataFrame) -> tuple[SortedHashes, np.ndarray]:
    """Return a bounded number of the most frequent shingles and their estimated document frequencies."""
    sample_counts = (
        rows.select(F.explode("drawn").alias("shingle")).groupBy("shingle").count()
    )
    sample_counts = materialize_compacted(
        sample_counts.where(F.col("count") >= LEAST_HOT_DRAWS)
    )
    hot = sample_counts.where(
        F.col("count") >= find_count_threshold(sample_counts, MAX_HOT_SHINGLES)
    ).toArrow()
    order = np.argsort(to_uint64(hot["shingle"]))
    return (
        SortedHashes(to_uint64(hot["shingle"])[order]),
        hot["count"].to_numpy()[order] * DRAW_ONE_IN,
    )


def _find_shared_tokens(
    docs: DataFrame,
    width: int,
    use_doc_ids: bool,
    n_shingles: int,
    hot: tuple[SortedHashes, np.ndarray],
) -> DataFrame:
    """Return each set's tokens with a partial ``weight`` and a ``rank`` (approximate document frequency).

    Occurrences are bucketed by shingle, and a shingle's token is a hash of the ids of the sets containing it.
    To avoid skew, hot shingles are bucketed by set id instead, and each becomes its own token.
    """
    broadcast_hot = docs.sparkSession.sparkContext.broadcast(hot)

    def get_bucket_keys(entries: np.ndarray) -> np.ndarray:
        return np.where(
            broadcast_hot.value[0].find(entries[0]) < 0, entries[0], entries[1]
        )

    buckets = HashBuckets(n_shingles, sorted_by_key, get_bucket_keys)

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        min_emitted_ids: dict[int, int] = {}
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                shingles, sizes, fingerprints = _build_shingle_sets(texts, width)
                set_ids = (
                    batch["doc_id"][rows].to_numpy()
                    if use_doc_ids
                    else fingerprints.view(np.int64)
                )
                if len(min_emitted_ids) > REMEMBERED_SETS:
                    min_emitted_ids.clear()
                # Among duplicate sets, only the one with the minimum id needs to be emitted.
                should_emit = np.zeros(len(texts), bool)
                for row, (fingerprint, set_id) in enumerate(
                    zip(fingerprints.tolist(), set_ids.tolist())
                ):
                    if set_id < min_emitted_ids.get(fingerprint, np.inf):
                        min_emitted_ids[fingerprint], should_emit[row] = set_id, True
                shingle_set_ids = np.repeat(
                    set_ids[should_emit], sizes[should_emit]
                ).view(np.uint64)
                yield np.stack(
                    [shingles[np.repeat(should_emit, sizes)], shingle_set_ids]
                )

    def compute_token_weights(entries: np.ndarray) -> pa.RecordBatch:
        if not use_doc_ids:
            entries = entries.take(np.lexsort(entries[::-1]), axis=1)
            entries = entries.take(find_run_starts(*entries), axis=1)
        shingles, set_ids = entries
        run_starts = find_run_starts(shingles)
        n_sets = np.diff(run_starts, append=len(shingles))
        ranks, tokens = n_sets.copy(), np.add.reduceat(hash_uint64(set_ids), run_starts)
        hot_shingles, hot_counts = broadcast_hot.value
        hot_idx = hot_shingles.find(shingles[run_starts])
        is_hot = hot_idx >= 0
        ranks[is_hot], tokens[is_hot] = (
            hot_counts[hot_idx[is_hot]],
            shingles[run_starts[is_hot]],
        )
        is_shared = ranks > 1
        set_ids = set_ids[np.repeat(is_shared, n_sets)]
        ranks, tokens = (
            np.repeat(values[is_shared], n_sets[is_shared])
            for values in (ranks, tokens)
        )
        order = np.lexsort((tokens, set_ids))
        run_starts = find_run_starts(set_ids[order], tokens[order])
        columns = [
            values[order[run_starts]].view(np.int64)
            for values in (set_ids, ranks, tokens)
        ]
        weights = np.diff(run_starts, append=len(order))
        return pa.record_batch(
            [*columns, weights], ["set_id", "rank", "token", "weight"]
        )

    texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    packed_buckets = texts.mapInArrow(
        lambda batches: buckets.send(iter_occurrences(batches)), PACKED_BUCKET_SCHEMA
    )
    return buckets.reduce(
        packed_buckets,
        compute_token_weights,
        "set_id long, rank long, token long, weight long",
    )
