"""Test the prefix-filtered containment join against a brute-force comparison of all windows and passages."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.decontamination import find_benchmark_matches, count_matched_words
from tests.llm.support import (
    generate_text,
    word_ngrams,
    read_stored_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    get_physical_plan,
    collect_sorted_rows,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_matches(text, items, passage_words, containment):
    """Return ``(item_id, word position)`` pairs for all windows that meet a passage's containment threshold."""
    words = words_of(text, WORD_PATTERN)
    matches = set()
    for item_id, item_text in items:
        for passage in word_ngrams(
            words_of(item_text, WORD_PATTERN), passage_words or 10**9
        ):
            ngram_size = min(3, len(passage))
            passage_ngrams = set(word_ngrams(passage, ngram_size))
            for start, window in enumerate(word_ngrams(words, len(passage))):
                if (
                    len(passage_ngrams & set(word_ngrams(window, ngram_size)))
                    >= containment * len(passage_ngrams) - 1e-9
                ):
                    matches |= {(str(item_id), start + n) for n in range(len(window))}
    return matches


@pytest.mark.parametrize(
    ("passage_words", "containment", "shard_bytes"), [(None, 0.6, 10**6), (8, 0.8, 300)]
)
def test_pruned_search_matches_brute_force(
    documents, table, passage_words, containment, shard_bytes
):
    rng = random.Random(4)
    items = [
        (n, generate_text(n, size, "a b"))
        for n, size in enumerate([1, 2, 3, 5, 9, 14, 20, 25, 30, 40])
    ]

    def make_contaminated_text(item_text):
        words = [word for word in item_text.split() if rng.random() < 0.93]
        prefix = generate_text(rng.random(), rng.randint(0, 9), "a b")
        suffix = generate_text(1, rng.randint(0, 1))
        return " ".join([prefix, *words, suffix])

    texts = [make_contaminated_text(rng.choice(items)[1]) for _ in range(120)]
    benchmark_df = table("item_id long, text string", items)
    settings = {
        "passage_words": passage_words,
        "containment": containment,
        "shard_bytes": shard_bytes,
    }
    matches_df = find_benchmark_matches(documents(texts), benchmark_df, **settings)
    for row in matches_df.withColumn(
        "n_hit", count_matched_words(F.col("matches"))
    ).collect():
        expected = brute_force_matches(row.text, items, passage_words, containment)
        assert {
            (item_id, n)
            for start, end, item_id in row.matches
            for n in range(start, end)
        } == expected
        assert row.n_hit == len({n for _, n in expected})


def test_verbatim_matching_handles_edge_cases_and_column_collisions(documents, table):
    items = [(1, "a b a b c a b")] * 2 + [
        (None, "Café"),
        (2, None),
        (3, "?!"),
        (4, "z " * 3000),
    ]
    cases = [
        ("x, A-b a_b c a b!", 8, [(1, 8, "1")]),
        ("x, A-b a_b c a b!", 8, [(1, 8, "1")]),
        ("a b c a b a b", 7, []),
        ("CAFÉ CAFé", 2, [(1, 2, None)]),
        ("z " * 100_000, 100_000, [(0, 100_000, "4")]),
        ("z " * 9, 9, []),
        ("", 0, []),
        (None, 0, []),
    ]
    docs_df = with_clashing_columns(documents([(None, text) for text, *_ in cases]))
    benchmark_df = table("item_id long, text string", items)
    matches_df = find_benchmark_matches(docs_df, benchmark_df, 10, verbatim=True)
    assert_same_rows(
        collect_sorted_rows(matches_df, "text", "n_words", "matches"), cases
    )
    assert find_benchmark_matches(docs_df, benchmark_df.limit(0)).where(
        "size(matches) = 0"
    ).count() == len(cases)
    assert find_benchmark_matches(documents([]), benchmark_df).collect() == []


def test_benchmark_contamination_finds_exact_ten_word_overlaps(spark):
    ngram_index = {}
    for item_id, text in read_stored_rows(
        "benchmark", "item_id", "text", size="sf0.01"
    ):
        for ngram in word_ngrams(words_of(text, WORD_PATTERN), 10):
            ngram_index.setdefault(ngram, set()).add(str(item_id))
    expected = []
    for doc_id, text in read_stored_rows("documents", "doc_id", "text", size="sf0.01"):
        words = words_of(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for ngram_size in {len(ngram) for ngram in ngram_index}:
            for start, window in enumerate(word_ngrams(words, ngram_size)):
                if window in ngram_index:
                    hit_positions = hit_positions | set(
                        range(start, start + len(window))
                    )
                    item_ids = item_ids | ngram_index[window]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    contamination_df = queries.benchmark_contamination(spark, get_data_folder("sf0.01"))
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        contamination_df
    )
    assert_same_rows(contamination_df, expected)
