"""Test tokenization, hash buckets, weight lookups and connected components against pure-Python references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.common import buckets, counting
from riskloom.llm.common.arrays import SortedHashes, argsort_hashes
from riskloom.llm.common.batches import map_texts
from riskloom.llm.common.components import connected_components
from riskloom.llm.common.counting import count_words, count_keys
from riskloom.llm.common.frames import find_count_threshold
from riskloom.llm.common.words import Words
from tests.llm.support import reference_connected_components, generate_text, words_of
from tests.support import collect_sorted_rows


@given(st.lists(st.text("aAbÉé\0 \t\n\x0b\x1c\xa0", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.of([text.encode() for text in texts])
    expected = list(map(words_of, texts))
    assert actual.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_sorted_hashes_find_returns_index_or_minus_one(hashes, probe_keys):
    hashes = sorted(hashes)
    indices = SortedHashes(np.array(hashes, np.uint64)).find(
        np.array(hashes + probe_keys, np.uint64)
    )
    assert indices.tolist() == [
        hashes.index(key) if key in hashes else -1 for key in hashes + probe_keys
    ]


def test_counts_words_across_partitions(documents):
    texts = [generate_text(n, 300) for n in range(30)] + [None, "", "Ta TA " * 500]
    counts = Counter(word for text in texts for word in words_of(text))
    assert sorted(
        count for _, count in count_words(documents(texts, 5)).collect()
    ) == sorted(counts.values())


@pytest.mark.parametrize("fan_out", [3, 4096])
def test_routes_entries_to_buckets_with_single_or_multi_stage_shuffle(
    documents, fan_out
):
    texts = [generate_text(n, 300) for n in range(30)]
    hash_buckets = buckets.HashBuckets(19 * buckets.BUCKET_ENTRIES, fan_out=fan_out)
    packed_df = map_texts(
        documents(texts, 5),
        lambda chunks: hash_buckets.send(
            count_keys(Words.of(chunk).hashes) for chunk in chunks
        ),
        buckets.PACKED_BUCKET_SCHEMA,
    )
    sums_df = hash_buckets.reduce(
        packed_df,
        lambda entries: pa.record_batch({"n": [entries[1].tolist()]}),
        "n array<long>",
    )
    bucket_counts = [counts for (counts,) in sums_df.collect()]
    assert len(bucket_counts) == 20
    assert sorted(sum(bucket_counts, [])) == sorted(
        Counter(" ".join(texts).split()).values()
    )


def test_count_threshold_respects_row_limit(table):
    counts_df = table("count long", [1] * 50 + [2] * 20 + [900, 5000])
    assert [find_count_threshold(counts_df, limit) for limit in (0, 1, 21, 22, 72)] == [
        5001,
        901,
        3,
        2,
        0,
    ]


def test_connected_components_on_chain_star_and_random_graphs(table, many_tasks):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((3000, n) for n in range(2000, 2500)),
        (7000, 7000),
    ]
    edges += [(rng.randint(-150, 150), rng.randint(-150, 150)) for _ in range(150)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert sorted(
        collect_sorted_rows(connected_components(table("node long, root long", edges)))
    ) == sorted(expected)


def test_argsort_orders_hashes_differing_only_in_low_bits():
    rng = np.random.default_rng(4)
    hashes = rng.integers(2**63, size=40, dtype=np.uint64).repeat(25)
    hashes += rng.integers(9, size=1000, dtype=np.uint64)
    for subset in (hashes, hashes[::25], hashes[:0]):
        np.testing.assert_array_equal(
            argsort_hashes(subset), np.argsort(subset, kind="stable")
        )


def test_sum_weights_does_not_explode_non_broadcast_words(
    documents, many_tasks, monkeypatch
):
    def extract_features(texts):
        words = Words.of(texts)
        return words.rows, [words.hashes], [words.counts]

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    weights_df = count_words(documents(["a b b"])).selectExpr(
        "*", "count / 4 AS weight", "false AS is_phrase"
    )
    original_materialize = counting.materialize_alone
    plans = []
    monkeypatch.setattr(counting, "materialize_alone", record_plan_and_materialize)
    monkeypatch.setattr(counting, "BUCKET_ENTRIES", 10)
    docs_df = documents(
        [(1, "a b new " * 500), (2, "b"), (2, "b"), (3, "new"), (None, None)]
    )
    result_df = counting.sum_weights(
        docs_df, weights_df, extract_features, "n_words long", broadcast_keys=0
    )
    expected = [(1, 375, 1000), (2, 0.5, 1), (2, 0.5, 1), (3, 0, 0), (None, 0, 0)]
    assert Counter(
        collect_sorted_rows(result_df, "doc_id", "weight_sum", "n_found")
    ) == Counter(expected)
    assert plans and not any("Generate" in plan for plan in plans)
