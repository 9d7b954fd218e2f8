"""Tests for cross-site boilerplate removal against exact distinct site counts."""

from collections import defaultdict

from riskloom.llm import line_dedup, queries
from riskloom.llm.line_dedup import BLANKS, count_sites_per_line, remove_boilerplate
from tests.llm.support import read_stored_rows, with_clashing_columns
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows


def brute_force_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(BLANKS)].add(site)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if line.strip(BLANKS) not in boilerplate
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines)


def test_corpus_boilerplate_removal_matches_brute_force(spark):
    expected = list(
        brute_force_line_dedup(
            read_stored_rows("documents", "doc_id", "text", "source"), 5
        )
    )
    assert any(n_removed for *_, n_removed in expected)
    assert_same_rows(
        queries.texts_without_boilerplate(spark, get_data_folder("sf0.001")), expected
    )


def test_uses_exact_counts_for_lines_near_threshold(documents, many_tasks, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_LINES", 3)
    site_counts = [*range(190, 211), 240, 600]
    rows = [
        (
            n,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if n < n_sites),
            f"site {n}",
        )
        for n in range(600)
    ]
    rows.append((600, "one site's refrain\n" * 5000, "site 0"))
    docs_df = documents([(doc_id, text, "en", site) for doc_id, text, site in rows])
    cleaned_df = remove_boilerplate(docs_df, min_sites=200, sketch_bits=8)
    assert_same_rows(
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines_removed"),
        brute_force_line_dedup(rows, 200),
    )
    site_counts_df = count_sites_per_line(docs_df, min_sites=200, sketch_bits=8)
    assert collect_sorted_rows(site_counts_df.where("NOT is_exact"), "count") == [
        (5000,),
        (600,),
    ]
    assert site_counts_df.where("is_exact AND n_sites <> count").isEmpty()


def test_handles_edge_case_rows_and_column_collisions(documents):
    rows = [
        (1, "menu\r\nfirst\n\n  menu", "a"),
        (1, "menu\r\nfirst\n\n  menu", "a"),
        (1, "other\n\nmenu", "b"),
        (None, "menu", None),
        (None, "first", None),
        (2, None, "c"),
        (3, "", "c"),
        (4, "menu\nlong\n" * 50_000, "c"),
    ]
    docs_df = with_clashing_columns(
        documents([(doc_id, text, None, site) for doc_id, text, site in rows])
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=2)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines_removed"),
        brute_force_line_dedup(rows, 2),
    )
    assert remove_boilerplate(documents([])).count() == 0
