"""Tests for the prefix-tree Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from riskloom.llm import queries
from riskloom.llm.jaccard import drop_near_duplicates, link_documents, sets, tiles
from tests.llm.support import (
    reference_connected_components,
    generate_text,
    word_ngrams,
    read_stored_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows


def brute_force_clusters(rows, shingle_size=5, threshold=Fraction(3, 4)):
    tokenized_docs = [words_of(text) for _, text in rows]
    shingles = [set(word_ngrams(words, shingle_size)) for words in tokenized_docs]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingles), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    roots = reference_connected_components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    ids_by_root = {}
    for node, (doc_id, _) in enumerate(rows):
        ids_by_root.setdefault(roots.get(node, node), set()).add(doc_id)
    return [
        (
            doc_id,
            len(shingles[node]),
            min(ids_by_root[roots.get(node, node)] - {None}, default=None),
            degrees[node],
        )
        for node, (doc_id, _) in enumerate(rows)
    ]


def generate_near_duplicates(seed, n_texts, n_words=60):
    """Generate near-duplicate clusters with random IDs by applying small edits to earlier texts."""
    rng = random.Random(seed)
    texts = [generate_text(seed + n, n_words).split() for n in range(4)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts[: rng.choice([1, len(texts)])]))
        for _ in range(rng.randint(0, 2)):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 3)] = generate_text(
                rng.random(), rng.randint(0, 2)
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), n_texts), map(" ".join, texts)))


@pytest.mark.parametrize(
    "settings", [(5, 0.75, 1 << 18), (5, 0.75, 3000), (2, 0.9, 8000)], ids=str
)
def test_finds_all_links_regardless_of_trie_partitioning(
    documents, many_tasks, monkeypatch, settings
):
    shingle_size, threshold, trie_tokens = settings
    monkeypatch.setattr(sets, "LEAST_HOT_DRAWS", 1)
    rows = generate_near_duplicates(shingle_size, 400)
    expected = brute_force_clusters(rows, shingle_size, Fraction(str(threshold)))
    assert 10 < len({component for _, _, component, _ in expected}) < 300
    assert_same_rows(
        link_documents(documents(rows, 3), shingle_size, threshold, trie_tokens),
        expected,
    )


def test_deduplication_keeps_one_document_per_cluster(documents, many_tasks):
    rows = generate_near_duplicates(9, 400)
    deduplicated_df = drop_near_duplicates(documents(rows, 3), trie_tokens=3000)
    components = {(component,) for _, _, component, _ in brute_force_clusters(rows)}
    assert_same_rows(collect_sorted_rows(deduplicated_df, "doc_id"), components)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(
    documents, monkeypatch
):
    def fail_on_join(*args):
        raise AssertionError("a tile was joined")

    monkeypatch.setattr(tiles, "join_tile", fail_on_join)
    words = generate_text(1, 150).split()
    texts = [
        " ".join([*words[: n % 150], f"edit{n // 2}", *words[n % 150 :]])
        for n in range(3000)
    ]
    linked_df = link_documents(documents(texts + texts[:10]))
    assert set(collect_sorted_rows(linked_df, "component_id", "n_links")) == {(0, 3009)}


def test_handles_edge_case_rows_and_column_collisions(documents):
    long_text = generate_text(1, 60_000)
    rows = [
        (9, "a b c d e f g"),
        (8, "A  b\tc\nd e f g h"),
        (7, "a b c d e f g x y"),
        (6, "É b"),
        (5, "é b"),
        (5, "é B"),
        (5, "another text under the same id"),
        (4, "repeated row"),
        (4, "repeated row"),
        (None, "repeated  row"),
        (None, "no id"),
        (3, None),
        (2, " "),
        (1, " "),
        (11, long_text),
        (10, long_text + " end"),
    ]
    docs_df = with_clashing_columns(documents(rows))
    assert_same_rows(link_documents(docs_df), brute_force_clusters(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id"),
        zip([8, 7, 6, 5, 5, 4, None, 3, 2, 1, 10]),
    )


def test_empty_input_returns_no_rows(documents):
    assert link_documents(documents([])).collect() == []


def test_corpus_links_match_brute_force(spark):
    expected = brute_force_clusters(
        read_stored_rows("documents", "doc_id", "text", size="sf0.01")
    )
    assert_same_rows(
        queries.similar_documents(spark, get_data_folder("sf0.01")), expected
    )
