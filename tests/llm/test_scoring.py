"""Tests for the adaptive byte model's probabilities, and for the unigram baseline against reference counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.scoring import mixer, models, predictors
from riskloom.llm.scoring.models import ContextMixingModel, UnigramModel, score_texts
from tests.llm.support import (
    generate_text,
    read_stored_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    to_pandas,
    collect_sorted_rows,
)

TEXTS = [generate_text(n, 150) for n in range(60)]
BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


@pytest.fixture(scope="module")
def model(documents):
    return ContextMixingModel.fit(documents(TEXTS), tune_on_one_in=4)


def baseline_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*words_of(text), " end"]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words_of(text), " end"]]
        score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def build_predictors(model):
    return predictors.Predictors.of(model.contexts.toArrow())


def compute_bits_sequentially(model, text):
    """Compute the code length bit by bit, asserting that each bit's two values have opposite log-odds."""
    data, *_ = predictors.pad_texts([text])
    predictor_set = build_predictors(model)
    cells, positions = predictor_set.cells_of(data)
    table = predictor_set.table.view(np.int8).reshape(-1, 4) * predictors.LOG_ODDS_UNIT
    state, bits = [
        model.mixer.weights.astype(float),
        model.mixer.corrections.astype(float),
    ], 0
    for offset in range(0, len(positions), mixer.BLOCK_BYTES):
        updates = [np.zeros_like(values) for values in state]
        for byte, bit in np.ndindex(min(mixer.BLOCK_BYTES, len(positions) - offset), 8):
            cell = cells[:, offset + byte, bit // 4]
            gate = min(positions[offset + byte], mixer.N_GATES - 1)
            inputs = table[cell, bit % 4]
            assert (table[cell ^ (15 >> bit % 4), bit % 4] == -inputs).all()
            logit = np.clip(
                state[0][:, gate, bit] @ inputs, -mixer.MAX_LOG_ODDS, mixer.MAX_LOG_ODDS
            )
            sign = np.sign(round(logit))
            confidence = abs(round(logit)) - 1
            probability = 1 / (1 + math.exp(-logit - sign * state[1][confidence]))
            bits -= math.log2(probability)
            updates[0][:, gate, bit] += mixer.MIXER_RATE * (1 - probability) * inputs
            updates[1][confidence] += mixer.MAP_RATE * (1 - probability) * sign
        state = [
            values + update.clip(-mixer.MAX_STEP, mixer.MAX_STEP)
            for values, update in zip(state, updates)
        ]
    return bits


def test_batched_code_lengths_match_sequential_reference(model):
    texts = [
        text.encode()
        for text in ("", "x" * 255, generate_text(99, 200), "Größe 字 " * 40, "x" * 256)
    ]
    expected = [compute_bits_sequentially(model, text) for text in texts]
    assert model.mixer.code_lengths(texts, build_predictors(model)) == pytest.approx(
        expected, rel=2e-3
    )


def test_mixer_compresses_in_domain_text_and_adapts_to_out_of_domain_text(model):
    in_domain = generate_text(99, 500).encode()
    out_of_domain = generate_text(99, 500, "at ok im en ur os").encode()
    bits = model.mixer.code_lengths(
        [in_domain, out_of_domain, out_of_domain * 2], build_predictors(model)
    )
    assert bits[0] / len(in_domain) < 2 < bits[1] / len(out_of_domain)
    assert bits[2] - bits[1] < 0.95 * bits[1]


def test_model_is_independent_of_partitioning(model, documents):
    repartitioned_model = ContextMixingModel.fit(
        documents(TEXTS[::-1], 5), tune_on_one_in=4
    )
    np.testing.assert_equal(
        build_predictors(repartitioned_model).table, build_predictors(model).table
    )
    np.testing.assert_equal(repartitioned_model.mixer.weights, model.mixer.weights)


def test_unrelated_contexts_do_not_collide(documents):
    # Synthetic noise: random letters that yield hundreds of thousands of contexts and contain no digits.
    letters = np.random.default_rng(3).integers(97, 123, (100, 3000), np.uint8)
    noise = [row.tobytes().decode() for row in letters]
    digits = "0123456789" * 20
    data, *_ = predictors.pad_texts([digits.encode()])

    def fit_log_odds(texts):
        predictor_set = build_predictors(ContextMixingModel.fit(documents(texts)))
        return (
            len(predictor_set.contexts),
            predictor_set.table[
                predictor_set.cells_of(data)[0][: len(predictors.ORDERS), 1:]
            ],
        )

    (_, without_noise), (n_contexts, with_noise) = fit_log_odds([digits]), fit_log_odds(
        [digits, *noise]
    )
    np.testing.assert_equal(with_noise, without_noise)
    histories = [
        text[max(n - 8, 0) : n]
        for text in [digits, *noise]
        for n in range(len(text) + 1)
    ]
    n_ngram_contexts = sum(
        len({history[-order:] for history in histories}) for order in predictors.ORDERS
    )
    assert n_contexts == n_ngram_contexts + len(
        {history for history in histories if not history.isdigit()}
    )


@pytest.mark.parametrize("broadcast_contexts", [0, 200, 10**6])
def test_context_join_matches_full_table_lookup(model, documents, broadcast_contexts):
    texts = [*TEXTS[:3], generate_text(99, 200), "Größe 字 " * 40, ""]
    expected = model.mixer.code_lengths(
        [text.encode() for text in texts], build_predictors(model)
    )
    actual = collect_sorted_rows(
        model.code_lengths(documents(texts), broadcast_contexts), "bits"
    )
    assert sorted(bits for (bits,) in actual) == pytest.approx(
        sorted(expected), rel=1e-6
    )


def test_handles_edge_case_rows_and_column_collisions(model, documents, many_tasks):
    rows = [
        (1, None),
        (2, ""),
        (3, "TA ko\tnew"),
        (3, "TA ko\tnew"),
        (3, "mi"),
        (None, generate_text(1, 40_000)),
    ]
    docs_df = with_clashing_columns(documents(rows))
    scored_df = score_texts(
        docs_df, model, UnigramModel.fit(documents(TEXTS)), broadcast_keys=3
    )
    assert_same_rows(
        collect_sorted_rows(scored_df, *BASELINE_COLUMNS), baseline_scores(TEXTS, rows)
    )
    assert len(set(collect_sorted_rows(scored_df.where("score < 0"), "score"))) == 4

    empty_df = documents([])
    untrained_models = ContextMixingModel.fit(empty_df), UnigramModel.fit(empty_df)
    uniform_scores = collect_sorted_rows(
        score_texts(docs_df, *untrained_models),
        "n_known",
        "base_score",
        "bits_per_byte",
    )
    assert_same_rows(uniform_scores, [(0, 0.0, 8.0)] * len(rows), 1e-5)
    assert score_texts(empty_df, *untrained_models).collect() == []


def test_corpus_scores_use_only_training_split(spark):
    scored_df = queries.language_model_scores(spark, get_data_folder("sf0.001"))
    stored_rows = read_stored_rows("documents", "doc_id", "text")
    train_texts = [
        text for doc_id, text in stored_rows if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    assert_same_rows(
        collect_sorted_rows(scored_df, *BASELINE_COLUMNS),
        baseline_scores(train_texts, stored_rows),
    )
    scored_df = to_pandas(scored_df)
    assert set(scored_df.train_tokens) == {
        scored_df.n_tokens[~scored_df.held_out].sum()
    }
    medians = scored_df.groupby("held_out").bits_per_byte.median()
    assert medians[False] < medians[True] < 3


def test_scoring_shards_in_batches_preserves_code_lengths(
    model, documents, monkeypatch
):
    def spy_materialize(df):
        batches.append(original_materialize(df))
        return batches[-1]

    original_materialize = predictors.materialize_alone
    batches = []
    monkeypatch.setattr(predictors, "materialize_alone", spy_materialize)
    monkeypatch.setattr(models, "SCORING_SHARD_BYTES", 1000)
    actual = collect_sorted_rows(model.code_lengths(documents(TEXTS), 200), "bits")
    expected = model.mixer.code_lengths(
        [text.encode() for text in TEXTS], build_predictors(model)
    )
    assert sorted(bits for (bits,) in actual) == pytest.approx(
        sorted(expected), rel=1e-6
    )
    assert len(batches) == 3 and all(0 < batch_df.count() < 40 for batch_df in batches)


def test_lower_order_ngram_counts_are_exact_across_chunks(monkeypatch):
    monkeypatch.setattr(predictors, "COUNTED_AT_ONCE", 100)
    texts = [generate_text(1, 90).encode(), b"", "Größenordnungen 字\0 ".encode() * 9]
    expected_counts = Counter()
    for text in texts:
        padded = predictors.FILL * 8 + text + predictors.END
        for end in range(8, len(padded)):
            word = re.search(rb"[A-Za-z\x80-\xFD]*\Z", padded[end - 8 : end])[0]
            contexts = [
                *(padded[end - order : end] for order in predictors.ORDERS),
                word,
            ]
            expected_counts.update(
                (kind, context, padded[end]) for kind, context in enumerate(contexts)
            )
    chunks = predictors._iter_padded_chunks([texts[:1], texts[1:]])
    ((_, counts),) = predictors._merge_counts(
        predictors._count_ngrams(data, 0) for data in chunks
    )
    assert sorted(counts) == sorted(expected_counts.values())


def make_context_table(followers):
    """Build a table in hash order with one context per list of ``(byte, count, held_out)`` entries."""
    packed = [
        [count << 9 | held_out << 8 | byte for byte, count, held_out in entries]
        for entries in followers
    ]
    return pa.table(
        {
            "context": np.arange(len(packed)) * (2**63 // len(packed)),
            "followers": packed,
        }
    )


def test_contexts_with_one_rare_next_byte_use_no_extra_table_memory():
    def get_table_bytes(n_contexts):
        context_table = make_context_table(
            [(n % 256, n % 7 + 1, False)] for n in range(n_contexts)
        )
        predictor_set = predictors.Predictors.of(context_table)
        return predictor_set.table.nbytes + predictor_set.low_slots.nbytes

    assert get_table_bytes(100_000) == get_table_bytes(10) < 3 << 20


@pytest.mark.parametrize("with_set_aside", [False, True])
def test_shared_and_dedicated_slots_match_reference_log_odds(
    monkeypatch, with_set_aside
):
    monkeypatch.setattr(predictors, "HASHED_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    alphabet = [0, 65, 66, 97, 255]
    field_choices = [alphabet, [1, 2, 63, 64, 5000], [0, 0, 1]]
    followers = [
        [[*map(int, map(rng.choice, field_choices))] for _ in range(n % 4 + 1)]
        for n in range(100)
    ]
    predictor_set = predictors.Predictors.of(
        make_context_table(followers).take(rng.permutation(100)), with_set_aside
    )
    for slot, entries in zip(predictor_set.slots, followers):
        byte_counts = [
            (f"{byte:08b}", count)
            for byte, count, held_out in entries
            if with_set_aside or not held_out
        ]
        for byte in alphabet:
            prefix_counts = [
                sum(n for bits, n in byte_counts if bits[:end] == f"{byte:08b}"[:end])
                for end in range(9)
            ]
            odds = np.add(prefix_counts[1:], predictors.PRIOR_COUNT) / (
                predictors.PRIOR_COUNT - np.diff(prefix_counts)
            )
            cell = 16 * slot + (byte >> 4)
            actual = predictor_set.table[
                [cell, 16 * predictor_set.low_slots[cell] + (byte & 15)]
            ].view(np.int8)
            np.testing.assert_equal(
                actual, np.rint(np.log(odds) / predictors.LOG_ODDS_UNIT)
            )


def test_shard_lookup_contexts_match_counted_contexts(monkeypatch):
    monkeypatch.setattr(predictors, "SORTED_AT_ONCE", 50)
    data, *_ = predictors.pad_texts(
        [
            generate_text(1, 90).encode(),
            b"",
            "Größenordnungen 字\0\0abcde ".encode() * 9,
        ]
    )
    counted_contexts = (
        predictors._count_ngrams(data, 0)[0]
        >> predictors.FOLLOWER_BITS
        << predictors.FOLLOWER_BITS
    )
    assert sorted(np.concatenate(list(predictors._iter_contexts(data)))) == sorted(
        set(counted_contexts)
    )


def test_cache_avoids_repeated_lookups_across_blocks(model, monkeypatch):
    def spy_find(hashes, keys):
        lookup_sizes.append(len(keys))
        return original_find(hashes, keys)

    def count_lookups(n_texts):
        lookup_sizes.clear()
        model.mixer.code_lengths(
            [f"{n % 2} {TEXTS[0]}".encode() for n in range(n_texts)], predictor_set
        )
        return sum(lookup_sizes)

    predictor_set = build_predictors(model)
    original_find = predictors.SortedHashes.find
    lookup_sizes = []
    model.mixer.code_lengths([b""], predictor_set)
    monkeypatch.setattr(predictors.SortedHashes, "find", spy_find)
    monkeypatch.setattr(mixer, "BLOCKS_PREDICTED_AT_ONCE", mixer.TEXTS_IN_STEP)
    assert count_lookups(10 * mixer.TEXTS_IN_STEP) < 1.1 * count_lookups(
        mixer.TEXTS_IN_STEP
    )


def test_cache_eviction_preserves_log_odds(model, monkeypatch):
    monkeypatch.setattr(predictors, "REMEMBERED_CASES", 200)
    data, *_ = predictors.pad_texts(
        [text.encode() for text in [*TEXTS[:9], "Größe 字\0 " * 40, ""]]
    )
    predictor_set = build_predictors(model)
    columns = predictors.extract_byte_histories(data)
    expected = predictor_set.table[predictor_set.cells_of(data)[0]]
    cache = predictors.LogOddsCache(predictor_set, len(data), 100)
    for start in range(0, len(columns[0]), 100):
        batch = slice(start, start + 100)
        actual = cache.log_odds(
            cache.of(*(column[batch] for column in columns))[:, None]
        )
        np.testing.assert_equal(actual, expected[:, batch].view(np.int8))


@pytest.mark.parametrize("contexts_per_range", [3, 10**6])
def test_joining_contexts_by_range_preserves_code_lengths(
    model, documents, monkeypatch, contexts_per_range
):
    monkeypatch.setattr(predictors, "CONTEXTS_PER_RANGE", contexts_per_range)
    monkeypatch.setattr(models, "SCORING_SHARD_BYTES", 1000)
    texts = [*TEXTS[:5], "Größe 字 " * 40, ""]
    expected = model.mixer.code_lengths(
        [text.encode() for text in texts], build_predictors(model)
    )
    actual = collect_sorted_rows(model.code_lengths(documents(texts), 200), "bits")
    assert sorted(bits for (bits,) in actual) == pytest.approx(
        sorted(expected), rel=1e-6
    )


def test_colocates_similar_texts_in_balanced_shards_and_preserves_code_lengths(
    model, documents, monkeypatch
):
    def spy_map_shards(texts_df, *args):
        assignments.extend(collect_sorted_rows(texts_df, "shard", "text"))
        return predictors.map_shards(texts_df, *args)

    texts = [f"{'aaaaaabc'[n % 8]} {TEXTS[n % 60][:97]}" for n in range(400)]
    assignments = []
    docs_df = documents(texts).selectExpr(
        "doc_id", "text", "nullif(left(text, 1), 'c') AS kind"
    )
    monkeypatch.setattr(models, "SCORING_SHARD_BYTES", 5001)
    monkeypatch.setattr(models, "map_shards", spy_map_shards)
    actual = collect_sorted_rows(
        model.code_lengths(docs_df, 200, similar_by="kind"), "bits"
    )
    expected = model.mixer.code_lengths(
        [text.encode() for text in texts], build_predictors(model)
    )
    assert sorted(bits for (bits,) in actual) == pytest.approx(
        sorted(expected), rel=1e-6
    )
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(shard_sizes) == list(range(8)) and max(shard_sizes.values()) < 75
    assert len({(shard, text[0]) for shard, text in assignments}) <= 8 + 2
